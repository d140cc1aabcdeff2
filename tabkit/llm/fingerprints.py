"""Fingerprints of documents that add up from their paragraphs.

Every paragraph is hashed to a wide vector and the vectors are added lane by
lane, each lane modulo 2^32. The order of the paragraphs has no influence, and a
paragraph put in or taken out is one addition or subtraction: no other part of
the document has to be read again.

The first eight lanes are the SHA-256 of the whole paragraph; they tell whether
two documents hold the same paragraphs. The others come from its runs of three
words: every run adds one or nothing to each lane, by a bit of its hash, and
the last lane counts the runs. The difference of two such sums estimates how
many runs two documents don't share, and so how alike they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_LANES = 8
LIKENESS_LANES = 128  # an estimate is off by about sqrt(2 / lanes) times the share of runs that differ
MODULUS = 1 << 32
#: A run of up to three words, found again at the start of every word.
_RUNS = r"(?<![^ \t\x0B\f\r])(?=([^ \t\x0B\f\r]+(?:[ \t\x0B\f\r]+[^ \t\x0B\f\r]+){2}))"
_LOW = 0x0000000100000001  # the lowest bit of both halves of a long


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The columns ``keys`` of every row and the ``fingerprint`` of its ``text``, an array of lanes.

    Paragraphs are what line feeds separate, the empty ones included, so that a
    null text, which counts as empty, has one. Rows stay apart even when they
    are equal, and null keys are kept. An empty table gives an empty one.
    Columns that aren't named in ``keys`` are left out, whatever their names.
    """
    row, part = "fingerprint row", "fingerprint part"
    rows = docs.select(F.monotonically_increasing_id().alias(row), F.struct(*keys).alias("keys"),
                       F.coalesce(text, F.lit("")).alias(part))
    paragraphs = rows.select(row, "keys", F.explode(F.split(part, "\n")).alias(part))
    runs = F.regexp_extract_all(part, F.lit(_RUNS), F.lit(1))
    # What is taken from a whole paragraph has to stand below the explode, which would repeat it for every run.
    pieces = (paragraphs.select(row, "keys", F.sha2(part, 256).alias("digest"), runs.alias("runs"), part)
              .select(row, "keys", "digest", F.when(F.size("runs") > 0, F.col("runs")).otherwise(F.array(part)).alias("runs"))
              .select(row, "keys", "digest", F.posexplode("runs"))
              .select(row, "keys", "pos", "digest", F.xxhash64("col").alias("h1"),
                      F.xxhash64("col", F.lit(1)).alias("h2")))
    digest = [F.sum(F.when(F.col("pos") == 0, F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long")))
              .alias(f"d{k}") for k in range(DIGEST_LANES)]
    # Two lanes are added at a time, one in each half of a long.
    double = [F.sum(F.shiftright(h, k).bitwiseAND(F.lit(_LOW))).alias(f"{h}_{k}")
              for h in ("h1", "h2") for k in range(LIKENESS_LANES // 4)]
    sums = pieces.groupBy(row, "keys").agg(*digest, *double, F.count("*").alias("runs"))
    halves = [half for h in ("h1", "h2") for k in range(LIKENESS_LANES // 4) for half in
              (F.col(f"{h}_{k}").bitwiseAND(F.lit(MODULUS - 1)), F.shiftrightunsigned(f"{h}_{k}", 32))]
    lanes = [*(F.col(f"d{k}") % MODULUS for k in range(DIGEST_LANES)), *halves, F.col("runs") % MODULUS]
    return sums.select("keys.*", F.array(*lanes).alias("fingerprint"))


def with_paragraphs(fingerprint: Column, added: Column) -> Column:
    """Fingerprint of a document to which the paragraphs of another fingerprint are added."""
    return F.zip_with(fingerprint, added, lambda a, b: (a + b) % MODULUS)


def without_paragraphs(fingerprint: Column, removed: Column) -> Column:
    """Fingerprint of a document from which the paragraphs of another fingerprint are taken out."""
    return F.zip_with(fingerprint, removed, lambda a, b: (a - b + MODULUS) % MODULUS)


def written(fingerprint: Column) -> Column:
    """The lanes as one string of hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda lane: F.lpad(F.hex(lane), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are, from 0 to 1: the share of runs of words that they have in common.

    Exactly 1 when they hold the same paragraphs; otherwise an estimate.
    """
    def signed(lanes: Column) -> Column:
        """Every lane as a sum of plus and minus one, from the number of ones and of runs."""
        runs = F.element_at(lanes, -1)
        return F.transform(F.slice(lanes, DIGEST_LANES + 1, LIKENESS_LANES), lambda lane: (2 * lane - runs).cast("double"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda sum_, value: sum_ + value)

    shared = total(F.zip_with(signed(a), signed(b), lambda x, y: x * y))
    sizes = total(F.zip_with(signed(a), signed(b), lambda x, y: (x * x + y * y) / 2))
    estimate = F.when(sizes > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared / sizes))).otherwise(0.0)
    return F.when(F.slice(a, 1, DIGEST_LANES) == F.slice(b, 1, DIGEST_LANES), 1.0).otherwise(estimate)
