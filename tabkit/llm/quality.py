"""Quality rules whose cutoffs follow each language and source.

Text measures (symbols, repeated lines, repeated passages, word length) are
summarised in mergeable quantile sketches per language and source. A document
is rejected where a measure lies far above what its own group shows. Groups
with few documents take the merged sketch of their language, and languages
with few documents the merged sketch of all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.llm.text import map_rows, saved, window_hashes, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]")
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Measure per document and the distance above its group's upper quartile that is always tolerated.
MEASURES = {"symbols_per_word": 0.1, "duplicate_line_share": 0.4, "repeated_word_share": 0.25,
            "word_length": 2.0}
SPREAD = 3.0  # further tolerance, in interquartile ranges
MIN_GROUP = 100  # documents that a group needs for limits of its own
SKETCH_SIZE = 400

MEASURED = ("doc_id bigint, lang string, source string, n_words bigint, word_chars bigint, "
            "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint")


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows, lines with a word."""
    text = text or ""
    words = word_hashes(text)
    chars = len(text) - sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = 0
    windows = window_hashes(words, WINDOW)
    if len(windows) > 1:
        _, index, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[index] > 1)
        cover = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
        repeated = int(np.count_nonzero(np.cumsum(cover)))
    return (len(words), chars, sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of ``measure_text`` for each document; a null text counts as empty."""
    def row(doc_id: int, lang: str, source: str, text: str) -> Iterator[tuple]:
        yield doc_id, lang, source, *measure_text(text)

    return map_rows(docs.select("doc_id", "lang", "source", "text"), row, MEASURED)


def _measures() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeated_word_share": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words}


def group_limits(measured: DataFrame) -> DataFrame:
    """Highest accepted value of each measure per (lang, source), from merged quantile sketches."""
    sketches = measured.withColumns(_measures()).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES))
    sketches = saved(sketches)

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias(f"{prefix}n"),
            *(F.kll_merge_agg_double(m, F.lit(SKETCH_SIZE)).alias(f"{prefix}{m}") for m in MEASURES))

    by_lang = merged(["lang"], "lang_").withColumnRenamed("lang", "of_lang")
    overall = merged([], "all_")
    joined = (sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
              .join(F.broadcast(overall)))  # one row
    limits = []
    for name, margin in MEASURES.items():
        sketch = (F.when(F.col("n") >= MIN_GROUP, F.col(name))
                  .when(F.col("lang_n") >= MIN_GROUP, F.col(f"lang_{name}")).otherwise(F.col(f"all_{name}")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75))
        limits.append((high + SPREAD * (high - low) + margin).alias(f"max_{name}"))
    return joined.select("lang", "source", *limits)


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    Needs doc_id, text, lang and source; other columns are ignored. Null
    languages and sources form groups of their own. Texts of under 20 words,
    null and empty ones included, and texts with over 30 % of their words in
    repeated windows fail the base rules. Repeated rows are judged one by
    one; an empty table gives an empty result.
    """
    measured = saved(measure(docs))
    limits = group_limits(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")), "left")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = F.lit(True)
    for name, value in _measures().items():
        within &= value <= F.col(f"max_{name}")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & within).alias("kept"))
