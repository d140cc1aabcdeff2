"""Near-duplicate documents through weighted MinHash signatures.

A document is the set of its five-word shingles, each weighted by how often
it occurs. The shingles' points arrive in a Poisson process at a rate equal
to their weight; every register of the signature keeps the shingle that hits
it first, and a document's process ends once no later point can be the first
in any register. Two signatures agree in a register with the probability
Jaccard similarity of their documents. Groups of registers (bands) that agree
name candidates, and the exact similarity of the shingle sets decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.llm.components import connected_components
from tabkit.llm.text import map_rows, mix, saved, shingles

BANDS, ROWS = 24, 6
SIMILARITY = 0.8
ATTEMPTS = 2  # cheap rounds of comparisons; what they leave in different classes is searched completely
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """First element to arrive in each of ``size`` registers. ``elements`` are distinct hashes."""
    first, owner = np.full(size, np.inf), np.zeros(size, dtype=np.uint64)
    clock, arrived = np.zeros(len(elements)), 0
    active = np.arange(len(elements))
    while len(active):
        rounds = max(1, -(-4 * size // len(active)))  # points drawn at once for each active element
        number = np.arange(arrived + 1, arrived + rounds + 1, dtype=np.uint64)
        draw = mix(elements[active][:, None] + number * _STEP)
        gaps = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights[active][:, None]
        times = clock[active][:, None] + np.cumsum(gaps, axis=1)
        register = (mix(draw) % np.uint64(size)).astype(np.int64)
        in_time = times < first.max()
        t, r = times[in_time], register[in_time]
        who = np.broadcast_to(elements[active][:, None], times.shape)[in_time]
        latest_first = np.argsort(-t, kind="stable")
        best, best_owner = np.full(size, np.inf), np.zeros(size, dtype=np.uint64)
        best[r[latest_first]], best_owner[r[latest_first]] = t[latest_first], who[latest_first]
        sooner = best < first
        first[sooner], owner[sooner] = best[sooner], best_owner[sooner]
        clock[active] = times[:, -1]
        active, arrived = active[times[:, -1] < first.max()], arrived + rounds
    return owner


def bands(text: str | None) -> list[int]:
    """Hash of each band of the text's signature; none for a text without words."""
    elements, counts = np.unique(shingles(text), return_counts=True)
    if not len(elements):
        return []
    rows = signature(elements, 1 + np.log(counts), BANDS * ROWS).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in range(ROWS):
        key = mix(key * _STEP + rows[:, column])
    return key.view(np.int64).tolist()


def similarity(a: str, b: str) -> float:
    """Jaccard similarity of the sets of five-word shingles."""
    x, y = np.unique(shingles(a)), np.unique(shingles(b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / max(1, len(x) + len(y) - common)


def _with_ends(buckets: DataFrame, order: Column, group: str = "first_id") -> DataFrame:
    """Distinct pairs (a, b), a < b, of each member of a band's bucket with the bucket's first and last by ``order``.

    Members with the same ``group`` are not paired.
    """
    member = F.struct(order.alias("place"), F.col("first_id").alias("id"), F.col(group).alias("group"))
    members = buckets.select("band", member.alias("m"))
    ends = (members.groupBy("band").agg(F.min("m").alias("low"), F.max("m").alias("high"))
            .where("low.id <> high.id"))
    return (members.join(ends, "band").select("m", F.explode(F.array("low", "high")).alias("end"))
            .where("m.group <> end.group")
            .select(F.least("m.id", "end.id").alias("a"), F.greatest("m.id", "end.id").alias("b")).distinct())


def _similar_pairs(texts: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose texts have a similarity of ``least`` or more."""
    def compare(a: int, b: int, text: str, other: str) -> Iterator[tuple]:
        if similarity(text, other) >= least:
            yield a, b

    # Both joins read the texts by doc_id, so Spark shuffles them once.
    first = texts.join(pairs.withColumnRenamed("a", "doc_id"), "doc_id").withColumnRenamed("doc_id", "a")
    second = (texts.join(pairs.select(F.col("b").alias("doc_id")).distinct(), "doc_id")
              .select(F.col("doc_id").alias("b"), F.col("text").alias("other")))
    return map_rows(first.join(second, "b").select("a", "b", "text", "other"), compare, "a bigint, b bigint")


def _split_members(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``buckets`` in bands whose members are in several classes, with the root of each."""
    placed = buckets.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left").withColumn(
        "root", F.coalesce("root", "first_id"))
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(split.select("band"), "band", "left_semi")


def _pairs_across(texts: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of ``members`` (doc_id, root) with different roots that can have a similarity of ``least``.

    Two such texts have one of their rarest shingles in common, if each lists
    so many that the others are less than ``least`` of its set.
    """
    def listed(doc_id: int, root: int, text: str) -> Iterator[tuple]:
        found = np.unique(shingles(text))
        yield doc_id, root, len(found), found.view(np.int64)

    sets = saved(map_rows(texts.join(members, "doc_id").select("doc_id", "root", "text").distinct(), listed,
                          "doc_id bigint, root bigint, size int, shingle array<bigint>")
                 .withColumn("key", F.xxhash64("doc_id", "shingle")))
    rows = sets.select("key", F.explode("shingle").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    known = (rows.join(common, "shingle").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("known"))
             .join(sets.select("key", "doc_id", "root", "size"), "key"))
    # Shingles of a single text are its rarest.
    listing = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1 - (F.col("size") - F.size("known"))
    place = F.posexplode(F.slice("known", F.lit(1), F.col("listing")))
    rare = saved(known.withColumn("listing", listing.cast("int")).where("listing > 0")
                 .select("doc_id", "root", "size", F.size("known").alias("left"), place.alias("place", "s"))
                 .select("doc_id", "root", "size", (F.col("left") - F.col("place")).alias("left"), "s.shingle"))
    # Of two roots, one is not the main one of the shingle, so members of the main one needn't meet each other.
    main = (rare.groupBy("shingle", "root").count().groupBy("shingle")
            .agg(F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1"))
    minor = rare.join(main, "shingle").where("root <> main.root").select(
        "shingle", *(F.col(name).alias(f"other_{name}") for name in ("doc_id", "root", "size", "left")))
    # From the rarest common shingle on, both must have enough left for the similarity.
    possible = F.least("left", "other_left") * (1 + least) >= (F.col("size") + F.col("other_size")) * least - 1e-6
    return (rare.join(minor, "shingle").where((F.col("root") != F.col("other_root")) & possible)
            .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for each document; class_id is the smallest doc_id of its class.

    Documents are in one class if a chain of pairs with a similarity of
    ``least`` or more, or of equal texts, joins them. Texts that agree in a
    band with one of another class are compared with all that can be near
    them; a pair in which no band agrees (at a similarity of 0.8, fewer than
    one in a thousand) is missed if it stands alone. Equal texts (empty ones
    too) are compared once. A null text or a null id makes a class of its
    own. Repeated rows give repeated results. Only doc_id and text are read.
    """
    def row(doc_id: int, text: str) -> Iterator[tuple]:
        yield doc_id, hashlib.md5(text.encode("utf-8", "surrogatepass")).digest(), bands(text)

    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id is not null and text is not null")
    prints = saved(map_rows(known, row, "doc_id bigint, digest binary, bands array<bigint>"))
    copies = prints.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.min("bands").alias("bands"))
    buckets = copies.select("first_id", F.explode("bands").alias("band"))
    pairs = saved(_with_ends(buckets, F.col("first_id")))
    links = saved(_similar_pairs(known, pairs, least))
    roots = connected_components(links)
    for attempt in range(1, ATTEMPTS):
        # Members that the ends of a bucket didn't join meet others, in an order of the bucket's own.
        apart = _split_members(buckets, roots)
        more = saved(_with_ends(apart, F.xxhash64("first_id", "band", F.lit(attempt)), "root").join(pairs, ["a", "b"], "left_anti"))
        pairs = pairs.unionByName(more)
        links = links.unionByName(saved(_similar_pairs(known, more, least)))
        roots = connected_components(links)
    members = saved(_split_members(buckets, roots).select(F.col("first_id").alias("doc_id"), "root").distinct())
    rest = saved(_pairs_across(known, members, least).join(pairs, ["a", "b"], "left_anti"))
    roots = connected_components(links.unionByName(saved(_similar_pairs(known, rest, least))))
    classes = (copies.select("digest", "first_id").join(roots, F.col("first_id") == F.col("node"), "left")
               .select("digest", F.coalesce("root", "first_id").alias("class_id")))
    alone = texts.where("doc_id is null or text is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return prints.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id").unionByName(alone)
