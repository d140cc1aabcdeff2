"""Words that stand together more often than chance has them.

Phrases are counted as stripes: a prefix keys a counter of the words that
follow it. The empty prefix counts words, prefixes of one and two words count
phrases of two and three. Tasks count stripes over blocks of text, the shuffle
brings the stripes of a prefix together, and they are merged word by word. An
entry of a stripe is the frequency of its phrase, and so the total of the
prefix that is one word longer.

A phrase is only counted where both phrases inside it that are one word
shorter are frequent, which a bitmap of fixed size tells; its false hits cost
time, not correctness. The stripe of a frequent prefix is dealt over many
tasks by its next words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.llm.text import map_rows, mix, saved, word_hashes

BLOCK = 1 << 23  # bytes of text counted at a time; only a longer piece without any break is taken whole
STRIPE_ROW = 64  # next words in one row of a stripe; longer stripes take several rows
MERGE_ROWS = 1 << 19  # entries of stripes merged at a time
RANKING_SLICES = 64  # of a group's candidates, ranked on their own before the best of each are ranked together
BITMAP_BITS = 1 << 25  # 4 MB, however many phrases are frequent
SEGMENT_BITS = 1 << 17  # of the bitmap, built by one task
PROBES = 3
_BREAKS = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" \n\n\n\n\n\n\n\n\n")
_KEYS = ["lang", "prefix", "part"]


def _blocks(text: str) -> Iterator[bytes]:
    """The text with letters A-Z in lower case and every break a line feed, cut between pieces."""
    data = text.encode("utf-8", "replace").lower().translate(_BREAKS)
    start = 0
    while len(data) - start > BLOCK:
        end = data.rfind(b"\n", start, start + BLOCK)
        if end <= start:
            end = data.find(b"\n", start + BLOCK)
        if end < 0:
            break
        yield data[start:end]
        start = end + 1
    yield data[start:]


def _phrase_hashes(words: np.ndarray) -> np.ndarray:
    """One hash per row of word hashes."""
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(words.shape[1]):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[:, k]
    return mix(total)


def _bits(hashes: np.ndarray) -> list[np.ndarray]:
    """The bits of a bitmap that stand for each hash."""
    return [((hashes >> np.uint64(18 * k)) % np.uint64(BITMAP_BITS)).astype(np.int64) for k in range(PROBES)]


def bitmap(phrases: DataFrame) -> np.ndarray:
    """Bitmap, one byte for eight bits, with the bits of every value of ``hash``.

    Tasks build segments of it, so that the driver gets its bytes and nothing else.
    """
    def bits(value: int) -> Iterator[tuple]:
        for bit in _bits(np.array([value], dtype=np.int64).view(np.uint64)):
            yield int(bit[0]) // SEGMENT_BITS, int(bit[0]) % SEGMENT_BITS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = defaultdict(lambda: np.zeros(SEGMENT_BITS, dtype=bool))
        for batch in batches:
            numbers, bits = (column.to_numpy() for column in batch.columns)
            for number in np.unique(numbers):
                segments[number][bits[numbers == number]] = True
        if segments:
            yield pa.RecordBatch.from_pydict({"segment": pa.array([*segments], pa.int32()), "bits": pa.array(
                [np.packbits(s).tobytes() for s in segments.values()], pa.binary())})

    out = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    spread = map_rows(phrases.select("hash"), bits, "segment int, bit int").repartition("segment")
    for segment, held in spread.mapInArrow(build, "segment int, bits binary").collect():
        start = segment * SEGMENT_BITS // 8
        out[start:start + len(held)] = np.frombuffer(held, dtype=np.uint8)
    return out


@dataclass
class Stripes:
    """How tasks count the stripes of prefixes of ``size`` words."""

    size: int
    #: Bitmap of the frequent phrases of ``size`` words.
    known: np.ndarray | None = None
    #: Share of all words that a frequent word has.
    shares: dict[str, float] = field(default_factory=dict)
    #: Tasks that share a prefix which holds all words.
    parts: int = 1

    def count(self, data: bytes) -> dict[str, pa.Array] | None:
        """Stripes of one block of text; None when it has no such phrase."""
        number = defaultdict(lambda: len(number))
        number[b"\n"]
        ids = np.fromiter((number[w] for w in data.replace(b"\n", b" \n ").split(b" ") if w), dtype=np.int64)
        words = [*number]
        hashes = np.concatenate((np.zeros(1, np.uint64), word_hashes(b" ".join(words[1:]).decode())))
        columns = [ids[k:len(ids) - self.size + k] for k in range(self.size + 1)]
        phrases = np.stack(columns, axis=1) if len(ids) > self.size else np.empty((0, self.size + 1), np.int64)
        phrases = phrases[(phrases > 0).all(axis=1)]
        for side in (slice(0, self.size), slice(1, None)) if self.size else ():
            bits = _bits(_phrase_hashes(hashes[phrases[:, side]]))
            held = [self.known[b >> 3] >> (7 - (b & 7)).astype(np.uint8) & 1 for b in bits]
            phrases = phrases[np.all(held, axis=0)]
        if not len(phrases):
            return None

        if self.size == 2:
            pairs, prefix = np.unique(phrases[:, 0] * len(words) + phrases[:, 1], return_inverse=True)
            prefixes = np.stack((pairs // len(words), pairs % len(words)), axis=1)
        elif self.size == 1:
            prefixes, prefix = np.arange(len(words))[:, None], phrases[:, 0]
        else:
            prefixes, prefix = np.empty((1, 0), np.int64), np.zeros(len(phrases), np.int64)
        share = np.array([self.shares.get(w.decode(), 0.0) for w in words]) if self.size else np.ones(1)
        tasks = 1 + (self.parts * (share[prefixes].min(axis=1) if self.size else share)).astype(np.int64)
        part = (hashes[phrases[:, -1]] % tasks[prefix].astype(np.uint64)).astype(np.int64)
        keys, times = np.unique((prefix * tasks.max() + part) * len(words) + phrases[:, -1], return_counts=True)
        stripe, following = keys // len(words), keys % len(words)
        first = np.flatnonzero(np.diff(stripe, prepend=-1))
        within = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
        rows = np.flatnonzero(within % STRIPE_ROW == 0)
        written = pa.array(words, pa.binary())
        shown = [written.take(pa.array(column)) for column in prefixes[stripe[rows] // tasks.max()].T]
        prefix_text = (pc.binary_join_element_wise(*shown, b" ") if len(shown) > 1 else
                       shown[0] if shown else pa.array([b""] * len(rows), pa.binary()))
        offsets = pa.array(np.append(rows, len(keys)).astype(np.int32))
        return {"prefix": prefix_text.cast(pa.string()), "part": pa.array((stripe[rows] % tasks.max()).astype(np.int32)),
                "next": pa.ListArray.from_arrays(offsets, written.take(pa.array(following)).cast(pa.string())),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64)))}

    def map(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stripes of the texts of a task, counted over blocks of each language."""
        held, size = defaultdict(list), 0

        def stripes() -> Iterator[pa.RecordBatch]:
            for lang, blocks in held.items():
                if not (found := self.count(b"\n".join(blocks))):
                    continue
                rows = pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found["prefix"]), pa.string()), **found})
                yield from (rows.slice(start, 10_000) for start in range(0, len(rows), 10_000))

        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                for block in _blocks(text or ""):
                    held[lang].append(block)
                    size += len(block)
                    if size >= BLOCK:
                        yield from stripes()
                        held, size = defaultdict(list), 0
        yield from stripes()


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up the stripes of each prefix, which follow each other, and keep phrases found ``least`` times."""
    held, limit = None, MERGE_ROWS

    def added(entries: pa.Table) -> pa.Table:
        return (entries.group_by([*_KEYS, "next"], use_threads=False).aggregate([("times", "sum")])
                .rename_columns([*_KEYS, "next", "times"]))

    def finished(entries: pa.Table) -> Iterator[pa.RecordBatch]:
        entries = entries.filter(pc.greater_equal(entries["times"], least))
        phrase = pc.binary_join_element_wise(entries["prefix"], entries["next"], " ")
        phrase = pc.if_else(pc.equal(entries["prefix"], ""), entries["next"], phrase)
        if len(entries):
            words = word_hashes(" ".join(phrase.to_pylist())).reshape(len(entries), -1)
            yield from pa.table({"lang": entries["lang"], "prefix": entries["prefix"], "next": entries["next"],
                                 "phrase": phrase, "times": entries["times"],
                                 "hash": _phrase_hashes(words).view(np.int64)}).to_batches(10_000)

    for batch in batches:
        row = pc.list_parent_indices(batch["next"])
        entries = pa.table({**{key: batch[key].take(row) for key in _KEYS}, "next": pc.list_flatten(batch["next"]),
                            "times": pc.list_flatten(batch["times"])})
        held = pa.concat_tables([held, entries]) if held else entries
        if len(held) >= limit:
            held = added(held)
            last = pc.and_(*(pc.equal(held[key], held[key][-1]) for key in ("prefix", "part")))
            last = pc.and_(last, pc.equal(held["lang"], held["lang"][-1]))
            yield from finished(held.filter(pc.invert(last)))
            held = held.filter(last)  # more of this stripe may follow
            limit = max(MERGE_ROWS, 2 * len(held))
    if held:
        yield from finished(added(held))


def count_phrases(docs: DataFrame, stripes: Stripes, least: int) -> DataFrame:
    """Phrases one word longer than the prefixes, found at least ``least`` times in a language.

    ``docs`` has the columns lang, without nulls, and text.
    """
    counted = docs.select("lang", "text").mapInArrow(
        stripes.map, "lang string, prefix string, part int, next array<string>, times array<bigint>")
    together = counted.repartition(*_KEYS).sortWithinPartitions(*_KEYS)
    return saved(together.mapInArrow(
        lambda batches: _merge(batches, least),
        "lang string, prefix string, next string, phrase string, times bigint, hash bigint"))


def _cuts() -> Column:
    """Both ways to cut a phrase of three words, or the one way for two."""
    first, second = F.split("prefix", " ")[0], F.substring_index("prefix", " ", -1)
    late = F.struct(F.size(F.split("prefix", " ")).alias("after"), F.col("prefix").alias("left"),
                    F.col("next").alias("right"))
    early = F.struct(F.lit(1).alias("after"), first.alias("left"), F.concat_ws(" ", second, "next").alias("right"))
    return F.when(F.contains("prefix", F.lit(" ")), F.array(early, late)).otherwise(F.array(late))


def collocations(docs: DataFrame, top: int, least: int = 10, subsumed: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words of every language, by how much they exceed chance.

    ``docs`` has the columns lang and text; others are ignored. Letters A-Z
    are lowered, a phrase doesn't reach over ``.,;:!?`` or a line break, and
    words are what spaces and tabs separate. A null lang is ``und``; a null or
    empty text has no words; repeated rows count again; an empty table has no
    phrases.

    A phrase found a >= ``least`` times, whose parts are found l and r times,
    scores floor(1000000 a^2 / (l r)), the least over its cuts. It is left out
    when a longer phrase around it is found in ``subsumed`` percent of its
    places. Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = count_phrases(docs, Stripes(0, parts=parts), least=1)
    total = words.agg(F.sum("times")).first()[0] or 0
    # At most as many words as partitions have a partition's share or more.
    shares = {row.phrase: row.times / total for row in
              words.where(F.col("times") * parts >= total).select("phrase", "times").collect()}
    singles = words.where(F.col("times") >= least)
    pairs = count_phrases(docs, Stripes(1, bitmap(singles), shares, parts), least)
    triples = count_phrases(docs, Stripes(2, bitmap(pairs), shares, parts), least)

    found = pairs.unionAll(triples)
    totals = singles.unionAll(found).select("lang", "phrase", "times")
    exact = "decimal(15,0)"
    a, l, r = (F.col(name).cast(exact) for name in ("times", "l", "r"))
    scored = (found.select("lang", "phrase", "times", F.explode(_cuts()).alias("cut")).select("*", "cut.*")
              .join(totals.toDF("lang", "left", "l"), ["lang", "left"])
              .join(totals.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r))
              .groupBy("lang", "phrase", "times").agg(F.min(F.struct("score", "after", "l", "r")).alias("cut")))
    inside = F.explode(F.array("prefix", F.concat_ws(" ", F.substring_index("prefix", " ", -1), "next")))
    longer = triples.select("lang", inside.alias("phrase"), "times").groupBy("lang", "phrase").agg(
        F.max("times").alias("longer"))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < subsumed * F.col("times"), F.lit(True)))
            .select("lang", "phrase", F.col("times").alias("a"), "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    within = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SLICES))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (ranked.where(F.col("rank") <= top).join(words.groupBy("lang").agg(F.sum("times").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
