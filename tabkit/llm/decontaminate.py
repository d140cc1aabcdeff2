"""Benchmark passages inside training documents, found despite changed words.

Spaced seeds hash only some positions of a short window of words, so a hit
survives substitutions at the ignored positions. Training windows whose hash
may be in the benchmark (a bitmap of fixed size tells) are joined with the
benchmark's hashes; around each hit the document and the benchmark item are
laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.text import map_rows, mix, saved, word_hashes

#: 1: the position is hashed, 0: it is ignored.
MASKS = ("1111011", "110110011", "1011001101", "111111")
MIN_WORDS = 13  # of an overlap shorter than the benchmark item
EQUAL_SHARE = 0.8
BITMAP_BITS = 1 << 25  # 4 MB, whatever the size of the benchmark
PROBES = 3


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every masked window."""
    hashes, starts = [], []
    for number, mask in enumerate(MASKS, 1):
        n = len(words) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, number, dtype=np.uint64)
        for offset, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(0xD6E8FEB86659FD93) + words[offset:offset + n]
        hashes.append(mix(total))
        starts.append(np.arange(n))
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def _bits(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(20 * k)) ^ (hashes << np.uint64(7 * k))) % np.uint64(BITMAP_BITS)
            for k in range(PROBES)]


def bitmap(hashes: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with the bits of every hash in column ``hash``."""
    def row(value: int) -> Iterator[tuple]:
        for bits in _bits(np.array([value], dtype=np.int64).view(np.uint64)):
            yield int(bits[0]) >> 5, 1 << (int(bits[0]) & 31)

    words = map_rows(hashes.select("hash").distinct(), row, "at int, bit bigint")
    out = np.zeros(BITMAP_BITS >> 5, dtype=np.uint32)
    found = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()  # a row per bitmap word at most
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """(start in doc, length, equal words) of the overlap with item word 0 at doc word ``shift``; None if too small."""
    low, high = max(0, shift), min(len(doc), shift + len(item))
    equal = doc[low:high] == item[low - shift:high - shift]
    if equal.sum() >= EQUAL_SHARE * len(item):
        return low, high - low, int(equal.sum())
    # The stretch with the highest score has at least EQUAL_SHARE equal words.
    score = np.concatenate(([0.0], np.cumsum(np.where(equal, 1.0, -EQUAL_SHARE / (1 - EQUAL_SHARE)))))
    gain = score - np.minimum.accumulate(score)
    end = int(gain.argmax())
    start = int(score[:end + 1].argmin())
    if end - start < MIN_WORDS:
        return None
    return low + start, end - start, int(equal[start:end].sum())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, n_equal): the largest overlap of each document with each item.

    An overlap has at least 80 % equal words, case and punctuation aside, and
    covers the whole item or 13 words. Clean documents have no row. Null ids,
    null texts and texts shorter than a mask (six words) match nothing; rows
    that repeat a doc_id count as one document. ``docs`` needs doc_id and
    text, ``benchmark`` item_id and text.
    """
    def item_seeds(item_id: int, text: str) -> Iterator[tuple]:
        for value, start in zip(*seeds(word_hashes(text, fold=True))):
            yield item_id, int(value.view(np.int64)), int(start)

    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    indexed = saved(map_rows(items, item_seeds, "item_id bigint, hash bigint, item_start int"))
    known = bitmap(indexed)

    def doc_hits(doc_id: int, text: str) -> Iterator[tuple]:
        words = word_hashes(text, fold=True)
        hashes, starts = seeds(words)
        hit = np.ones(len(hashes), dtype=bool)
        for bits in _bits(hashes):
            hit &= (known[(bits >> np.uint64(5)).astype(np.int64)] >> (bits & np.uint64(31)).astype(np.uint32)) & 1 == 1
        if hit.any():
            yield doc_id, words.tobytes(), hashes[hit].view(np.int64).tolist(), starts[hit].tolist()

    hits = saved(map_rows(docs.where("doc_id is not null and text is not null").select("doc_id", "text"), doc_hits,
                          "doc_id bigint, words binary, hashes array<bigint>, starts array<int>"))
    candidates = (hits.select("doc_id", F.explode(F.arrays_zip("hashes", "starts")).alias("hit"))
                  .select("doc_id", F.col("hit.hashes").alias("hash"), F.col("hit.starts").alias("start"))
                  .join(indexed, "hash")
                  .select("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("shift")).distinct())

    def compare(doc_id: int, item_id: int, shift: int, words: bytes, text: str) -> Iterator[tuple]:
        found = overlap(np.frombuffer(words, dtype=np.uint64), word_hashes(text, fold=True), shift)
        if found:
            yield doc_id, item_id, *found

    found = map_rows(candidates.join(hits.select("doc_id", "words"), "doc_id").join(items, "item_id")
                     .select("doc_id", "item_id", "shift", "words", "text"), compare,
                     "doc_id bigint, item_id bigint, start_word int, n_words int, n_equal int")
    best = F.max(F.struct("n_equal", "n_words", "start_word")).alias("best")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.start_word", "best.n_words", "best.n_equal"))
