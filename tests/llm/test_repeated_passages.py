"""Removal of repeated passages against a count of all strings of the length."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tabkit.llm import repeated_passages
from tabkit.llm.suffixes import HashedBuffer, sort_suffixes
from tabkit.llm.repeated_passages import remove_repeats


def expected(texts, length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[n:n + length] for text in texts for n in range(len(text) - length + 1))
    for text in texts:
        gone = set()
        for n in range(len(text) - length + 1):
            if counts[text[n:n + length]] > 1:
                gone.update(range(n, n + length))
        yield bytes(b for n, b in enumerate(text) if n not in gone)


def made_up_texts():
    """Random letters with planted repeats of many lengths, periodic texts and odd rows."""
    random.seed(11)
    word = lambda n, letters="abcdé": "".join(random.choices(letters, k=n))
    shared = [word(n) for n in (30, 39, 40, 41, 60, 200)]
    texts = [None, "", "a", "a" * 300, "ab" * 100, word(300, "ab"), word(39)]
    for _ in range(80):
        parts = random.choices(shared, k=random.randint(0, 3)) + [word(random.randint(0, 60)) for _ in range(3)]
        random.shuffle(parts)
        texts.append("".join(parts))
    return texts + texts[10:14]


def check(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(n if n % 9 else None, t, n) for n, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = remove_repeats(docs, length=40, anchor=16).collect()
    assert sorted((r.n_bytes, bytes(r.kept)) for r in found) == sorted(
        (len((t or "").encode()), kept) for t, kept in zip(texts, expected(texts, 40)))
    for r in found:
        assert r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans)


def test_removed_bytes_equal_a_count_of_all_strings(spark):
    check(spark)


def test_anchors_with_very_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MAX_SORTED", 2)
    check(spark)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order():
    random.seed(2)
    data = bytes(random.choices(b"ab", k=700)) + b"a" * 60
    at = np.arange(700)
    group = np.sort(at % 3)
    order = sort_suffixes(HashedBuffer(data), at, group, 50)
    for g in range(3):
        rows = [int(n) for n in order[group == g]]
        assert sorted(rows) == np.flatnonzero(group == g).tolist()
        assert [data[n:n + 50] for n in rows] == sorted(data[n:n + 50] for n in rows)
