"""Aligned tokens against the tokenizers' own encoding of whole texts and a plain count of links."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tabkit.llm.token_alignment import align_tokens, crossings, digest_tokens, link_strengths, shared_ends

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def test_merge_path_finds_all_shared_ends():
    random.seed(3)
    for _ in range(2000):
        a, b = (np.array(sorted(random.sample(range(50), random.randint(0, 40))), dtype=np.int64) for _ in "ab")
        in_a, in_b = shared_ends(a, b, random.choice([1, 2, 3, 7, 64]))
        both = sorted({*a.tolist()} & {*b.tolist()})
        assert a[in_a].tolist() == both == b[in_b].tolist()
    a, b = np.arange(0, 1000, 2), np.arange(0, 1000, 3)
    merged = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
    diagonals = np.arange(0, len(merged), 10)
    assert crossings(a, b, diagonals).tolist() == [sum(s == 0 for _, s in merged[:d]) for d in diagonals]


def plain_groups(texts):
    """Per text its groups of ids from the files' own libraries; none when the tokens spell another text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_tok, b_tok = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    a_tok.encode_special_tokens = True

    def groups(text):
        if not text:
            return []
        data = (" " + text).encode()
        a_ids = a_tok.encode(" " + text, add_special_tokens=False).ids
        a_ends, end = [], 0
        for n in a_ids:  # the written form has one character per byte
            end += len(a_tok.id_to_token(n))
            a_ends.append(end)
        b_ids, b_ends, spelt = b_tok.encode(text), [], b""
        for n in b_ids:
            piece = b_tok.id_to_piece(n)
            spelt += bytes([int(piece[3:5], 16)]) if b_tok.is_byte(n) else piece.replace("▁", " ").encode()
            b_ends.append(len(spelt))
        if spelt != data or end != len(data):
            return []
        out, start = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            out.append(tuple([n for n, e in zip(ids, ends) if start < e <= end]
                             for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))))
            start = end
        return out

    return [groups(text) for text in texts]


@pytest.fixture(scope="module")
def texts():
    random.seed(8)  # made-up texts with odd characters
    parts = ["the ", "ing", " a", "é", "\n", "\t", "  ", "x1", "23", "<|endoftext|>", "</s>", "\x00", "\x85",
             "\xa0", "▁", "日本", "😀", "ﬁ", "...", "\r\n", "unalign", "able"]
    made = ["".join(random.choices(parts, k=random.randint(1, 30))) for _ in range(150)]
    return [None, "", " ", "a", "a b " * 600, "z" * 1_500, made[0], made[0], *made]


def test_digests_and_counts_equal_a_plain_count(spark, texts):
    rows = [(n if n != 7 else None, text, "kept") for n, text in enumerate(texts)] + [(3, "a", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    aligned = align_tokens(docs, A_FILE, B_FILE)
    assert aligned.columns == ["doc_id", "row", "tokens"]
    for row in aligned.where("size(tokens.a) > 0").collect():
        assert row.tokens.a_ends[-1] == len(row.tokens.a) and row.tokens.b_ends[-1] == len(row.tokens.b)
    groups = plain_groups([text for _, text, _ in rows])
    links = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    highest = Counter()
    for (_, b), times in links.items():
        highest[b] = max(highest[b], times)
    expected = []
    for (doc_id, _, _), found in zip(rows, groups):
        ends = [(a[-1], b[-1]) for a, b in found]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        expected.append((doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
                         sum(links[e] == highest[e[1]] for e in ends), sum(links[e] for e in ends),
                         sha256(written.encode()).hexdigest() if found else ""))
    result = link_strengths(digest_tokens(docs, A_FILE, B_FILE, "doc_id")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)
    assert link_strengths(digest_tokens(docs.limit(0), A_FILE, B_FILE, "doc_id")).count() == 0
