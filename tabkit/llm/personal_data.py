"""Personal data in texts: fixed formats, and credentials judged by weak supervision.

E-mail and IP addresses, card and phone numbers are found by their formats
and checks. Credentials have no fixed format. Every run of letters mixed with
digits is a candidate; labelers (regular expressions, a gazetteer of names,
the surroundings) vote on it or abstain. Expectation maximisation estimates
how reliable each labeler is from how they agree over all documents. The
resulting probabilities train a logistic classifier on the candidate's votes
and shape, which decides. Only counts per combination of votes and shape, a
few thousand rows at most, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.llm.text import saved

#: The look-behinds start a match only where the run of characters starts, so long runs take linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CREDENTIAL = r"\b(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_NAMES = r"(?i)(?:password|passwd|pwd|secret|token|credential|api.?key|access.?key|auth|bearer)[^A-Za-z0-9]{0,4}$"
_SPAN = "array<struct<start:int,end:int,text:string,before:string>>"
ABSTAIN, YES, NO = 0, 1, 2


def _placed(found: str, around: str) -> Column:
    """Matches with start and end (code points) and the end of the text before them."""
    pairs = F.zip_with(found, F.slice(around, F.lit(1), F.size(found)), lambda m, b: F.struct(m.alias("m"), b.alias("b")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["b"])
        end = start + F.length(pair["m"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["m"].alias("text"),
                        F.right(pair["b"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")), add,
                       lambda state: state["spans"])


def _luhn(number: Column) -> Column:
    """Whether the digits of ``number`` pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.rlike(text, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    if kind == "card":
        return _luhn(text)
    if kind == "phone":
        return F.length(F.regexp_replace(text, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def _votes(span: Column) -> dict[str, Column]:
    """Vote of each labeler on a candidate."""
    text, before = span["text"], span["before"]
    says = lambda yes: F.when(yes, YES).otherwise(ABSTAIN)
    return {
        "key_format": says(F.rlike(text, F.lit("^(?:AKIA|ASIA)[0-9A-Z]{16}$"))),
        "hexadecimal": says(F.rlike(text, F.lit("^[0-9a-f]{16,}$|^[0-9A-F]{16,}$"))),
        "gazetteer": says(F.rlike(before, F.lit(_NAMES))),
        "assigned": says(F.rlike(before, F.lit("[=:] ?[\"']?$"))),
        "mixed": says(F.rlike(text, F.lit("(?:[0-9]+[A-Za-z]+){3}"))),
        "wordlike": F.when(F.rlike(text, F.lit("[a-z]{6}")), NO).otherwise(ABSTAIN),
    }


def _shape(span: Column) -> dict[str, Column]:
    """Traits of a candidate that no labeler votes on."""
    return {"size": F.least(F.length(span["text"]) / 8, F.lit(5)).cast("int"),
            "capitals": F.rlike(span["text"], F.lit("^[0-9A-Z]+$")).cast("int")}


def vote_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each combination of votes marks a true span, by expectation maximisation.

    Each labeler has its own rates of yes and no on true and on false
    candidates, with as many imagined votes as real ones, three in four of them
    right; abstentions say nothing, and true and false are equally likely
    beforehand. The majority of the votes cast is the first guess.
    """
    majority = (votes == YES).sum(axis=1) - (votes == NO).sum(axis=1)
    true = 1 / (1 + np.exp(-1.5 * majority))
    for _ in range(rounds):
        logs = []
        for share, imagined in ((true, [0, 0.75, 0.25]), (1 - true, [0, 0.25, 0.75])):
            weight = counts * share
            log = np.zeros(len(votes))
            for labeler in votes.T:
                votes_cast = counts[labeler != ABSTAIN].sum()
                cast = np.bincount(labeler, weight, 3) + np.array(imagined) * (1 + votes_cast)
                log += np.where(labeler == ABSTAIN, 0, np.log(np.maximum(cast, 1e-9) / cast[1:].sum())[labeler])
            logs.append(log)
        true = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return true


def fit_classifier(traits: np.ndarray, chance: np.ndarray, counts: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights (bias first) of a logistic regression on probabilities, by Newton's method."""
    inputs = np.column_stack([np.ones(len(traits)), traits])
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        fitted = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (chance - fitted)) - weights
        bend = (inputs * (counts * fitted * (1 - fitted))[:, None]).T @ inputs + np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def _one_hot(names: list[str], rows: np.ndarray) -> tuple[list[tuple[str, int]], np.ndarray]:
    levels = [(name, value) for name, column in zip(names, rows.T) for value in np.unique(column)[1:].tolist()]
    columns = [rows[:, names.index(name)] == value for name, value in levels]
    return levels, np.array(columns, dtype=float).reshape(len(levels), len(rows)).T


def fit_credentials(candidates: DataFrame, votes: list[str], shape: list[str]) -> Callable[[Column], Column]:
    """Chance that a candidate (a struct with its votes and shape) is a credential, as a function of its column."""
    names = votes + shape
    counted = candidates.groupBy(*names).count().collect()
    if not counted:
        return lambda span: F.lit(0.0)
    rows = np.array(sorted(map(tuple, counted)), dtype=np.int64)
    counts = rows[:, -1].astype(float)
    levels, traits = _one_hot(names, rows[:, :-1])
    weights = fit_classifier(traits, vote_posteriors(rows[:, :len(votes)], counts), counts).tolist()

    def chance(span: Column) -> Column:
        total = F.lit(weights[0])
        for (name, value), weight in zip(levels, weights[1:]):
            total += F.when(span[name] == value, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    return chance


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, email, ip, card, phone, credential) for each row of ``docs`` (doc_id, text).

    Each kind is an array of (start, end) in code points, end exclusive, in
    order. A credential inside an e-mail address is left out. Null texts
    count as empty; repeated rows are searched one by one.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = FORMATS | {"credential": CREDENTIAL}
    matches = {kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()}
    nothing = F.array().cast("array<string>")
    matches["email"] = F.when(F.contains(text, F.lit("@")), matches["email"]).otherwise(nothing)
    raw = docs.select("doc_id", text.alias("text"), *(found.alias(f"found_{kind}") for kind, found in matches.items()))
    raw = raw.select("*", *(F.when(F.size(f"found_{kind}") > 0, F.split("text", pattern, -1)).otherwise(nothing)
                            .alias(f"around_{kind}") for kind, pattern in patterns.items()))
    placed = raw.select("doc_id", *(_placed(f"found_{kind}", f"around_{kind}").alias(kind) for kind in patterns))
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    traits = lambda s: {name: c.cast("int") for name, c in (_votes(s) | _shape(s)).items()}
    marked = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                *(c.alias(name) for name, c in traits(s).items()))
    apart = lambda s: ~F.exists("email", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    passing = lambda kind: F.transform(F.filter(kind, lambda s: _valid(kind, s["text"])), place).alias(kind)
    found = saved(placed.select("doc_id", *map(passing, FORMATS),
                                F.transform(F.filter("credential", apart), marked).alias("credential")))
    candidates = found.select(F.explode("credential").alias("span")).select("span.*")
    some = F.struct(F.lit("").alias("text"), F.lit("").alias("before"))
    chance = fit_credentials(candidates, list(_votes(some)), list(_shape(some)))
    sure = F.transform(F.filter("credential", lambda s: chance(s) >= least), place)
    return found.withColumn("credential", sure)
