"""Words of a text as 64-bit hashes, and small helpers shared by the text operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Hashes depend on the bytes of the word alone,
so every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabkit.session import checkpoint_dir

SEPARATORS = b" \t\n\x0b\x0c\r"
BLOCK = 1 << 20  # bytes of text hashed at a time; bounds the memory of very long texts
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_WEIGHTS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blocks(data: bytes) -> Iterator[bytes]:
    """Cut a text into blocks that end between words."""
    start = 0
    while len(data) - start > BLOCK:
        end = max(data.rfind(s, start, start + BLOCK) for s in (b" ", b"\n", b"\t"))
        if end <= start:  # one word longer than a block
            ends = [e for s in (b" ", b"\n", b"\t") if (e := data.find(s, start + BLOCK)) > 0]
            end = min(ends, default=len(data))
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str | None, fold: bool = False, stem: int | None = None) -> np.ndarray:
    """One 64-bit hash per word, in order.

    ``fold`` ignores ASCII case and punctuation, ``stem`` all but the first bytes of each word.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if fold:
        data = data.lower().translate(None, _PUNCTUATION)
    out = []
    for block in _blocks(data):
        codes = np.frombuffer(block, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_IS_WORD[codes], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        lengths = ends - starts
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        within = np.arange(lengths.sum()) - np.repeat(first, lengths)
        weights = _WEIGHTS[within & 0xFFFF] * ((within >> 16 << 1) + 1).astype(np.uint64)
        letters = codes[_IS_WORD[codes]].astype(np.uint64) + np.uint64(1)
        if stem:
            letters[within >= stem] = 0
        out.append(mix(np.add.reduceat(letters * weights, first)))
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; empty when there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return mix(total)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text with words is one shingle."""
    words = word_hashes(text)
    return window_hashes(words, min(size, len(words)) or 1)


def map_rows(df: DataFrame, function: Callable[..., Iterator[tuple]], schema: str,
             finish: Callable[[], Iterator[tuple]] = lambda: iter(())) -> DataFrame:
    """Apply ``function(*row)``, which yields result tuples, to every row in Arrow batches.

    Arrays of integers come as NumPy arrays, other values as Python objects.
    ``finish()`` yields what is left at the end of a partition.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(column_values(c) for c in batch.columns)):
                rows.extend(function(*row))
                if len(rows) >= 2000:
                    yield as_batch(rows)
                    rows = []
        rows.extend(finish())
        if rows:
            yield as_batch(rows)

    def column_values(column: pa.Array) -> Iterator:
        if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
            return (value.values.to_numpy() if value.is_valid else None for value in column)
        return (value.as_py() for value in column)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, type=field.type) for values, field in zip(zip(*rows), arrow_schema)]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
