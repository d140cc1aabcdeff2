"""Removal of every byte that lies in a passage which also starts elsewhere.

A passage is a string of a fixed number of bytes. The smallest hash of a
shorter string inside it (its anchor) is the same wherever the passage
stands, so only stretches of text with a common anchor can repeat each
other. Equal stretches are counted at once. The different ones of an anchor
have their suffixes sorted, and neighbours in that order with a common
prefix as long as a passage are repeats; the bytes confirm it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.suffixes import MAX_BUFFER, HashedBuffer, sort_suffixes
from tabkit.llm.text import map_rows, saved

LENGTH = 400
ANCHOR = 128
MAX_SORTED = 2000  # different stretches of an anchor sorted in one task; more are compared by a shuffle
_BLOCK = 1 << 20
_SORTED_BYTES = 1 << 18  # small groups are sorted together up to this size


def smallest_neighbours(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    rows = -(-len(hashes) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(hashes)] = hashes
    padded = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(hashes) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(data: bytes, length: int, anchor: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor hash, digest, start, passages, place of the anchor) of the passages around each anchor of a text.

    The passages of a stretch start at ``passages`` neighbouring bytes from ``start`` on.
    """
    width = length - anchor + 1
    for begin in range(0, len(data) - length + 1, _BLOCK):
        block = data[begin:begin + _BLOCK + length - 1]
        hashes = HashedBuffer(block).hashes(anchor)
        least = smallest_neighbours(hashes, width)
        new = np.ones(len(least), dtype=bool)  # the anchor changes, or the one before has just been left behind
        new[1:] = (least[1:] != least[:-1]) | (hashes[:len(least) - 1] == least[:-1])
        starts = np.flatnonzero(new)
        counts = np.diff(starts, append=len(least))
        for start, count, value in zip(starts.tolist(), counts.tolist(), least[starts]):
            digest = hashlib.blake2b(block[start:start + count - 1 + length], digest_size=8).digest()
            yield (int(value.view(np.int64)), int.from_bytes(digest, "big", signed=True), begin + start, count,
                   int((hashes[start:start + width] == value).argmax()))


def _joined(found: Iterator[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Stretches with equal neighbours, as in periodic text, joined to one row; the last value tells how many."""
    out: list[tuple] = []
    for value, digest, start, count, place in found:
        if out and out[-1][:2] == (value, digest) and out[-1][2] + count * out[-1][5] == start:
            out[-1] = (*out[-1][:5], out[-1][5] + 1)
        else:
            out.append((value, digest, start, count, place, 1))
    return out


def repeats_within(groups: np.ndarray, anchors: np.ndarray, texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, which of its passages also stand in another stretch of the same group."""
    buffer = HashedBuffer(b"".join(texts))
    sizes = np.array([len(text) for text in texts])
    counts = sizes - length + 1
    stretch = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[stretch] + within
    offset = anchors[stretch] - within  # equal passages have their anchor at the same place
    order = np.lexsort((offset, groups[stretch]))
    keys = np.stack((groups[stretch][order], offset[order]))
    group = np.cumsum(np.any(np.diff(keys, prepend=keys[:, :1]) != 0, axis=0))
    order = order[sort_suffixes(buffer, at[order], group, length)]
    pair = np.flatnonzero(group[1:] == group[:-1])
    a, b = at[order[pair]], at[order[pair + 1]]
    same = buffer.common(a, b, length) == length
    pair = pair[same][buffer.equal(a[same], b[same], length)]
    repeated = np.zeros(len(at), dtype=bool)
    repeated[order[pair]] = repeated[order[pair + 1]] = True
    return np.split(repeated, np.cumsum(counts)[:-1])


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _sorted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """(key, text_id, start, end) of the repeated bytes of the stretches in ``pieces``."""
    half_full = []

    def row(anchor: int, key: int, text_id: int, start: int, place: int, alone: bool, text: bytes) -> Iterator[tuple]:
        if half_full and half_full[-1][0] != anchor and sum(len(p[-1]) for p in half_full) > _SORTED_BYTES:
            yield from finish()
        half_full.append((anchor, key, text_id, start, place, alone, text))

    def finish() -> Iterator[tuple]:
        if half_full:
            anchors, keys, text_ids, starts, places, alone, texts = zip(*half_full)
            found = repeats_within(np.array(anchors), np.array(places), list(texts), length)
            for key, text_id, start, single, flags in zip(keys, text_ids, starts, alone, found):
                if single:  # the others are repeated as a whole
                    yield from ((key, text_id, start + a, start + b - 1 + length) for a, b in _runs(flags))
            half_full.clear()

    near = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return map_rows(near, row, "key bigint, text_id bigint, start int, end int", finish)


def _counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many stretches to sort in one task: each passage is counted by its digest."""
    def row(key: int, text_id: int, start: int, text: bytes) -> Iterator[tuple]:
        for at in range(len(text) - length + 1):
            yield key, text_id, start + at, hashlib.blake2b(text[at:at + length], digest_size=16).digest()

    passages = map_rows(pieces.select("key", "text_id", "start", "text"), row,
                        "key bigint, text_id bigint, start int, digest binary")
    common = passages.groupBy("digest").count().where("count > 1").select("digest")
    return passages.join(common, "digest", "left_semi").select(
        "key", "text_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """(key, text_id, spans) of the documents with repeated passages; ``docs`` has key, text_id and text."""
    def row(key: int, text_id: int, text: str) -> Iterator[tuple]:
        if found := _joined(stretches(text.encode("utf-8"), length, anchor)):
            yield key, text_id, *map(list, zip(*found))

    names = ["anchor", "digest", "start", "passages", "place", "times"]
    listed = saved(map_rows(docs.select("key", "text_id", "text"), row,
                            "key bigint, text_id bigint, anchor array<bigint>, digest array<bigint>, "
                            "start array<int>, passages array<int>, place array<int>, times array<int>"))
    every = listed.select("key", "text_id", F.explode(F.arrays_zip(*names)).alias("s")).select("key", "text_id", "s.*")
    shared = every.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    every = saved(every.join(shared, "anchor", "left_semi"))

    kinds = saved(every.groupBy("anchor", "digest").agg(
        F.sum("times").alias("copies"), F.min(F.struct("key", "text_id", "start", "passages", "place")).alias("first")))
    whole = (every.join(kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
             .select("key", "text_id", "start", (F.col("start") + F.col("passages") * F.col("times") - 1 + length).alias("end")))

    most = min(MAX_SORTED, (MAX_BUFFER - _SORTED_BYTES) // (2 * length))
    sizes = kinds.groupBy("anchor").agg(F.count("*").alias("stretches"), F.min("copies").alias("fewest"))
    wanted = (kinds.join(sizes.where("stretches > 1 and fewest = 1"), "anchor")
              .select("first.key", "first.text_id", F.struct(
                  "anchor", "first.start", "first.passages", "first.place", (F.col("copies") == 1).alias("alone"),
                  (F.col("stretches") > most).alias("many")).alias("s"))
              .groupBy("key", "text_id").agg(F.collect_list("s").alias("wanted")))

    def cut(key: int, text_id: int, text: str, wanted: list[dict]) -> Iterator[tuple]:
        data = text.encode("utf-8")
        for s in wanted:
            yield (s["anchor"], key, text_id, s["start"], s["place"], s["alone"],
                   data[s["start"]:s["start"] + s["passages"] - 1 + length], s["many"])

    pieces = saved(map_rows(docs.join(wanted, ["key", "text_id"]).select("key", "text_id", "text", "wanted"), cut,
                            "anchor bigint, key bigint, text_id bigint, start int, place int, alone boolean, "
                            "text binary, many boolean").dropDuplicates(["anchor", "key", "text_id", "start"]))
    spans = (whole.unionByName(_sorted_repeats(pieces.where("not many").drop("many"), length))
             .unionByName(_counted_repeats(pieces.where("many"), length)))
    return spans.groupBy("key", "text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for each row of ``docs`` (doc_id, text).

    ``spans`` are the maximal runs of bytes (UTF-8, end exclusive) covered by
    a string of ``length`` bytes that also starts elsewhere in the same or in
    another row; ``kept`` are the other bytes. Null texts count as empty, and
    repeated rows repeat each other.
    """
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_id", F.xxhash64("text"))
    spans = saved(repeated_spans(keyed, length, anchor))

    def row(doc_id: int, text: str, spans: list[dict] | None) -> Iterator[tuple]:
        data, runs = text.encode("utf-8"), []
        for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
            if runs and start <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
            else:
                runs.append((start, end))
        edges = [0, *(edge for run in runs for edge in run), len(data)]
        yield (doc_id, len(data), [{"start": a, "end": b} for a, b in runs],
               b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))

    return map_rows(keyed.join(spans, ["key", "text_id"], "left").select("doc_id", "text", "spans"), row,
                    "doc_id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary")
