"""Collocations against a plain count of all phrases, on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabkit.llm import collocations as C


def plain(rows, top, least):
    counts, lang_words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            lang_words[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for key, a in counts.items():
        if len(key) < 3 or a < least:
            continue
        lang, *words = key
        cuts = [(1000000 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]]
        found[key] = min(cuts)
    out = []
    for lang in lang_words:
        own = []
        for key, (score, _, l, r) in found.items():
            around = [counts[k] for k in found if len(k) == 4 and k[0] == key[0] and key[1:] in (k[1:3], k[2:])]
            if key[0] == lang and (len(key) == 4 or 100 * max(around, default=0) < 50 * counts[key]):
                own.append((-score, -counts[key], " ".join(key[1:]).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, lang_words[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [C.BLOCK, 500])
def test_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK", block)
    random.seed(4)
    vocabulary = ["the", "The", "of", "É", "é", "\x85", "a", "b", "new york city", "x.", "y,", "z!", "\n", "\t", "\r", "w\x0b",
                  "日本", "q\x1cq", "“"]
    rows = [(random.choice(["en", "en", "de", None]), " ".join(random.choices(vocabulary, k=random.randint(0, 60))))
            for _ in range(300)]
    rows += [("en", None), (None, ""), ("en", rows[0][1]), ("fr", "too few words"), ("en", "long text " * 3000)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string")
    for top in (5, 2000):
        found = sorted(map(tuple, C.collocations(docs, top).collect()))
        assert found == plain(rows, top, 10)


def test_no_documents_have_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string"), 10).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 900_000_000_007, 900_000_000_011, 999_999_999_989
    exact = "decimal(15,0)"
    row = spark.sql(f"SELECT (1000000bd * (cast({a} AS {exact}) * cast({a} AS {exact}))) div "
                    f"(cast({l} AS {exact}) * cast({r} AS {exact})) AS score").first()
    assert row.score == 1000000 * a * a // (l * r)
