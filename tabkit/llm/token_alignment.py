"""Tokens of two tokenizers laid side by side.

Both tokenizers cut the same bytes, a space and the text. Wherever a token of
A and a token of B end at the same byte the two are linked, and everything
since the previous such byte forms a group: the smallest stretch that both
tokenizers cover with whole tokens.

The sorted token ends of A and B are merged by merge paths. Diagonals at equal
distances cut the merge of a batch of documents into pieces of equal work, a
binary search finds where the path crosses each diagonal, and all pieces are
merged at the same time, one step of every piece per NumPy operation. A piece
that starts between two equal ends looks back at the last end before it, which
stitches its first group to the piece before. Documents of any length therefore
cost the same per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabkit.session import fresh_dir

PIECE_STEPS = 64  # tokens merged by one piece
BATCH_BYTES = 1 << 19  # of text encoded and merged at a time, ended by whole texts
#: How byte-level vocabularies cut a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS = "tokens struct<a: array<int>, b: array<int>, a_ends: array<int>, b_ends: array<int>>"


class Tokenizer:
    """Ids of texts, and the bytes that every id stands for."""

    def __init__(self, bytes_of: list[bytes]):
        self._bytes_of = bytes_of
        self.lengths = np.array([len(entry) for entry in bytes_of])

    def _encode(self, text: str) -> list[int]:
        raise NotImplementedError

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a space and the text; None when the tokens spell another text."""
        ids = self._encode(text)
        if b"".join([self._bytes_of[n] for n in ids]) != (" " + text).encode("utf-8", "surrogatepass"):
            return None
        return np.array(ids, dtype=np.int32)


class ByteTokenizer(Tokenizer):
    """Byte-level BPE from the vocabulary of a ``tokenizers`` file, encoded through ``tiktoken``."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer as File

        file = File.from_file(path)
        special = {token.content for token in file.get_added_tokens_decoder().values()}
        # Printable bytes are written as themselves, the others as the code points from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - printable))}
        ranks = {bytes(byte_of[c] for c in entry): number for entry, number in file.get_vocab().items()
                 if entry not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})
        entry_of = {number: entry for entry, number in ranks.items()}
        super().__init__([entry_of.get(n, b"") for n in range(max(entry_of) + 1)])

    def _encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)


class PieceTokenizer(Tokenizer):
    """A ``sentencepiece`` model, which puts a space before every text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        super().__init__([self._written(n) for n in range(self._model.get_piece_size())])

    def _written(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(number) else piece.replace("▁", " ").encode()

    def _encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, kept for the tasks that follow in the same Python worker."""
    return ByteTokenizer(path) if path.endswith(".json") else PieceTokenizer(path)


def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` ends of the merged order come from ``a``, for every diagonal ``d``.

    Equal ends of ``a`` come before those of ``b``.
    """
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        # a[middle] belongs to the first d when it is not above the last end of b that would be taken instead.
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low = np.where(taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    return low


def shared_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the ascending arrays ``a`` and ``b`` of all values that both hold."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    starts = np.arange(0, total, steps)
    i = crossings(a, b, starts)
    j = starts - i
    found_a, found_b = [], []
    for step in range(steps):
        if step and starts[-1] + step >= total:  # the last piece is shorter
            i, j, starts = i[:-1], j[:-1], starts[:-1]
            if not len(starts):
                break
            total = starts[-1] + steps
        next_a, next_b = a[np.minimum(i, len(a) - 1)], b[np.minimum(j, len(b) - 1)]
        from_a = (j == len(b)) | ((i < len(a)) & (next_a <= next_b))
        meets = ~from_a & (i > 0) & (a[i - 1] == next_b)
        found_a.append(i[meets] - 1)
        found_b.append(j[meets])
        i, j = i + from_a, j + ~from_a
    in_a, in_b = np.concatenate(found_a), np.concatenate(found_b)
    order = np.argsort(in_b)
    return in_a[order], in_b[order]


def align(texts: list[str | None], a: Tokenizer,
          b: Tokenizer) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For every text the ids of A and B, and how many of each lie before the end of every group."""
    ids, ends, counts = ([], []), ([], []), ([], [])
    begin = 0
    for text in texts:
        both = [t.encode(text) if text else None for t in (a, b)]
        if any(found is None for found in both):
            both = [np.empty(0, dtype=np.int32)] * 2
        for side, t in enumerate((a, b)):
            ids[side].append(both[side])
            ends[side].append(begin + np.cumsum(t.lengths[both[side]]))
            counts[side].append(len(both[side]))
        begin = int(ends[0][-1][-1]) if counts[0][-1] else begin
    in_a, in_b = shared_ends(np.concatenate(ends[0]), np.concatenate(ends[1]))
    first_a, first_b = (np.concatenate(([0], np.cumsum(c))) for c in counts)
    cuts = np.searchsorted(in_a, first_a)
    for n in range(len(texts)):
        own = slice(cuts[n], cuts[n + 1])
        yield (ids[0][n], ids[1][n], (in_a[own] - first_a[n] + 1).astype(np.int32),
               (in_b[own] - first_b[n] + 1).astype(np.int32))


def align_tokens(docs: DataFrame, a_file: str, b_file: str, text: str = "text") -> DataFrame:
    """``docs`` with its column ``text`` replaced by the aligned tokens of both tokenizers.

    The new column ``tokens`` holds the ids ``a`` and ``b`` in text order, and
    per group the number of ids up to its end, ``a_ends`` and ``b_ends``; the
    last ids of a group are linked. A null or empty text, or one that a
    tokenizer changes before it cuts it, has no tokens. Rows keep all other
    columns; repeated rows stay, and an empty table gives an empty one. A
    column of ``docs`` called ``tokens`` is replaced.

    ``a_file`` and ``b_file`` are a ``tokenizers`` file (.json) or a
    ``sentencepiece`` model that every executor can read.
    """
    kept = [name for name in docs.columns if name not in (text, "tokens")]
    rows = docs.select(text, *kept)
    schema = StructType([*(rows.schema[name] for name in kept), *StructType.fromDDL(TOKENS)])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, aligned in _aligned(batches, a_file, b_file):
            tokens = pa.StructArray.from_arrays([_lists(c) for c in zip(*aligned)],
                                                fields=list(arrow_schema.field("tokens").type))
            yield pa.RecordBatch.from_arrays([*others, tokens], schema=arrow_schema)

    return rows.mapInArrow(run, schema)


def _aligned(batches: Iterator[pa.RecordBatch], a_file: str,
             b_file: str) -> Iterator[tuple[list[pa.Array], list[tuple[np.ndarray, ...]]]]:
    """The first column of the batches aligned, with the other columns, about ``BATCH_BYTES`` of text at a time."""
    a, b = tokenizer(a_file), tokenizer(b_file)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                part = batch.slice(start, end - start)
                yield part.columns[1:], list(align(part.column(0).to_pylist(), a, b))


def _lists(arrays: tuple[np.ndarray, ...]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def digest_tokens(docs: DataFrame, a_file: str, b_file: str, key: str, text: str = "text") -> DataFrame:
    """Column ``key`` with counts, a digest of the groups of :func:`align_tokens`, and the linked ids.

    The digest is the SHA-256 of the groups, written ``a1,a2|b1;a3|b2``, and
    empty without tokens. ``linked_a`` and ``linked_b`` hold the last ids of every group.
    """
    written: list[bytes] = []  # of id n: n with a comma, a bar and a semicolon at 3n, 3n + 1 and 3n + 2

    def digest(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> str:
        for n in range(len(written) // 3, int(max(a.max(), b.max())) + 1):
            written.extend((b"%d," % n, b"%d|" % n, b"%d;" % n))
        a_starts, b_starts = (np.concatenate(([0], ends[:-1])) for ends in (a_ends, b_ends))
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + np.repeat(b_starts, a_ends - a_starts)] = a.astype(np.int64) * 3
        codes[np.arange(len(b)) + np.repeat(a_ends, b_ends - b_starts)] = b.astype(np.int64) * 3
        codes[a_ends + b_starts - 1] += 1
        codes[a_ends + b_ends - 1] += 2
        return sha256(b"".join([written[n] for n in codes])[:-1]).hexdigest()

    rows = docs.select(text, key)
    schema = StructType([rows.schema[key], *StructType.fromDDL(
        "n_a long, n_b long, n_groups long, groups_sha256 string, linked_a array<int>, linked_b array<int>")])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, aligned in _aligned(batches, a_file, b_file):
            out = [(len(a), len(b), len(a_ends), digest(a, b, a_ends, b_ends) if len(a) else "",
                    a[a_ends - 1], b[b_ends - 1]) for a, b, a_ends, b_ends in aligned]
            *plain, linked_a, linked_b = zip(*out)
            yield pa.RecordBatch.from_arrays([*others, *(pa.array(c) for c in plain), _lists(linked_a),
                                              _lists(linked_b)], schema=arrow_schema)

    return rows.mapInArrow(run, schema)


def link_strengths(digests: DataFrame) -> DataFrame:
    """Rows of :func:`digest_tokens` with how common their links are among all documents.

    The count of a pair of ids is the number of links in the table that hold
    it. ``count_sum`` adds the counts of a row's links, ``n_best`` counts those
    whose pair is the most frequent one of its id of B, ties included.

    Of two linked tokens the shorter is the end of the longer, so there are at
    most as many pairs as the tokens of both vocabularies have bytes, whatever
    the number of documents: the table of pairs can be broadcast.
    """
    spark = digests.sparkSession
    path = fresh_dir(spark, "token-links")
    # Written once: encoding is by far the dearest step, and the row numbers must not change.
    digests.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("row", F.explode(F.arrays_zip("linked_a", "linked_b")).alias("link")).select("row", "link.*")
    pairs = links.groupBy("linked_a", "linked_b").agg(F.count("*").alias("times"))
    highest = pairs.groupBy("linked_b").agg(F.max("times").alias("highest"))
    pairs = pairs.join(highest, "linked_b")
    sums = (links.join(F.broadcast(pairs), ["linked_a", "linked_b"]).groupBy("row")
            .agg(F.count("*").alias("n_links"), F.count_if(F.col("times") == F.col("highest")).alias("n_best"),
                 F.sum("times").alias("count_sum")))
    return (rows.drop("linked_a", "linked_b").join(sums, "row", "left").drop("row")
            .fillna(0, ["n_links", "n_best", "count_sum"]))
