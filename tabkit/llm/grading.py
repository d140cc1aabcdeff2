"""Expected grade of a text by ordinal regression on hashed text features.

Graded ratings (0, 1, 2, ...) are fitted with a cumulative-link model: all
grades share one weight per hashed feature, and ordered thresholds on the
weighted sum separate them. Each document gets its expected grade and the
probability of the top grades, by which it is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.llm.text import map_rows, mix, word_hashes

FEATURES = 1 << 18
MAX_RATED = 20_000  # ratings that a fit uses at most, drawn by a hash of the id
_STEM = 5  # bytes
_LETTERS = (ascii_letters + digits).encode() + bytes(range(128, 256))


def features(text: str | None) -> np.ndarray:
    """Sorted distinct features of a text: its words, their beginnings, its marks, and traits of style."""
    text = text or ""
    words, stems = word_hashes(text, fold=True), word_hashes(text, fold=True, stem=_STEM)
    marks = word_hashes(text.encode("utf-8", "surrogatepass").translate(None, _LETTERS).decode())
    found = np.zeros(FEATURES, dtype=bool)
    for hashes in (words, mix(stems + np.uint64(1)), mix(marks + np.uint64(2))):
        found[(hashes % np.uint64(FEATURES)).astype(np.int64)] = True
    n = max(1, len(words))
    traits = [np.count_nonzero(words[1:] == words[:-1]) / n, np.count_nonzero(found) / n**0.8 / 3,
              sum(map(text.count, ascii_uppercase)) / max(1, len(text))]
    style = [16 * k + min(15, int(np.ceil(20 * trait))) for k, trait in enumerate(traits)] + [100 + n.bit_length()]
    found[(mix(np.array(style, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int64)] = True
    return np.flatnonzero(found).astype(np.int32)


@dataclass(frozen=True)
class GradeModel:
    """Shared feature weights and the increasing thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, found: np.ndarray) -> np.ndarray:
        """Probabilities of grade 1 or more, 2 or more, and so on."""
        return _logistic(self.weights[found].sum() - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_grades(texts: list[np.ndarray], grades: np.ndarray, epochs: int = 8, batch: int = 256,
               step: float = 0.1, decay: float = 1e-5) -> GradeModel:
    """Maximum likelihood by mini-batches with a step size per weight (AdaGrad).

    ``texts`` holds the features of each text, ``grades`` integers from 0.
    """
    top = int(grades.max(initial=1))
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-2)
    shares = np.array([(grades < k + 1).mean() if len(grades) else 0.5 for k in range(top)]).clip(0.01, 0.99)
    first, gaps = np.log(shares / (1 - shares))[0], np.log(np.diff(np.log(shares / (1 - shares))).clip(0.1))
    random = np.random.default_rng(0)
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            found, lengths = np.concatenate([texts[r] for r in rows]), np.array([len(texts[r]) for r in rows])
            owner = np.repeat(np.arange(len(rows)), lengths)
            score = np.bincount(owner, weights[found], len(rows))
            limits = np.concatenate(([-np.inf], first + np.concatenate(([0], np.cumsum(np.exp(gaps)))), [np.inf]))
            below, upto = (_logistic(limits[grades[rows] + k] - score) for k in (0, 1))
            below[grades[rows] == 0], upto[grades[rows] == top] = 0, 1
            slope = np.bincount(found, (1 - below - upto)[owner], FEATURES)  # of the loss, by weight
            used = np.flatnonzero(slope)
            change = slope[used] / len(rows) + decay * weights[used]
            squares[used] += change**2
            weights[used] -= step * change / np.sqrt(squares[used])
            chance = np.maximum(upto - below, 1e-9)
            pull = np.zeros(top)
            np.add.at(pull, np.minimum(grades[rows], top - 1), -(upto * (1 - upto) / chance))
            np.add.at(pull, np.maximum(grades[rows] - 1, 0), below * (1 - below) / chance)
            pull /= len(rows)
            first -= step * pull.sum()
            gaps -= step * np.cumsum(pull[::-1])[::-1][1:] * np.exp(gaps)
    return GradeModel(weights.astype(np.float32), first + np.concatenate(([0], np.cumsum(np.exp(gaps)))))


def fit_ratings(docs: DataFrame, ratings: DataFrame, grade: Column, max_rated: int = MAX_RATED) -> GradeModel:
    """Model of ``grade`` (an expression over ``ratings``) for the texts of ``docs``, joined by doc_id.

    Ratings without an id or a grade are left out. Of more than ``max_rated``
    ratings, those with the smallest hashed id are used.
    """
    drawn = (ratings.select("doc_id", grade.cast("int").alias("grade")).where("doc_id is not null and grade >= 0")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rated))

    def row(value: int, text: str) -> Iterator[tuple]:
        yield value, features(text).tobytes()

    rated = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("grade", "text")
    rows = map_rows(rated, row, "grade int, features binary").toPandas()
    rows = rows.sort_values(["grade", "features"])  # the fit doesn't depend on the order of the rows
    return fit_grades([np.frombuffer(f, dtype=np.int32) for f in rows["features"]],
                      rows["grade"].to_numpy(dtype=np.int64))


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int, least: float = 0.5) -> DataFrame:
    """(doc_id, expected_grade, tail_probability, kept) for each row of ``docs`` (doc_id, text).

    ``tail_probability`` is that of grade ``wanted`` or more; documents where
    it reaches ``least`` are kept. Null texts are graded like empty ones, and
    repeated rows one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB of weights, whatever the input

    def row(doc_id: int, text: str) -> Iterator[tuple]:
        chances = shared.value.at_least(features(text))
        tail = float(chances[wanted - 1])
        yield doc_id, float(chances.sum()), tail, tail >= least

    return map_rows(docs.select("doc_id", "text"), row,
                    "doc_id bigint, expected_grade double, tail_probability double, kept boolean")
