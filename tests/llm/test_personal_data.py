"""Personal data against plain regular expressions; credentials on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from tabkit.llm.personal_data import find_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def by_hand(kind, text):
    return [m.span() for m in re.finditer(PLAIN[kind], text or "") if passes(kind, m[0])]


def made_up_texts():
    """Invented texts full of things that look like personal data."""
    random.seed(5)
    parts = ["a.b@c.de", "x@y", "@", ".", "-", " ", " ", "_", "é", "😀", "+1 (555) 010-9999", "10.0.0.1", "300.1.1.1", "1.2",
             "4111 1111 1111 1111", "4111111111111111", "4111-1111 11111112", "+", "(", "7", "12", "0255", ".01", "\n", "word"]
    yield from (None, "", "a@b.c_x@d.e", "a@b@c.d", "1" * 5000, "a" * 5000 + "@b.c", "a." * 3000, "+" + "1 " * 3000, "a@" + "b." * 3000 + "c")
    for _ in range(600):
        yield "".join(random.choices(parts, k=random.randint(1, 25)))


def test_formats_equal_plain_regular_expressions(spark):
    texts = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(n, t, "x") for n, t in texts], "doc_id long, text string, email string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for n, text in texts:
        for kind in PLAIN:
            assert [tuple(s) for s in found[n][kind]] == by_hand(kind, text), (kind, text)


def test_credentials_are_told_from_other_tokens(spark):
    hexes = [hashlib.sha256(str(n).encode()).hexdigest() for n in range(60)]  # made-up secrets
    secret = [f"and the password={h[:18]} of it" for h in hexes[:20]] + [f"a token = \"{h[:40]}\" x" for h in hexes[20:40]]
    secret += [f"key AKIA{h[:16].upper()} there" for h in hexes[40:]]
    plain = [f"see chapter{n}section and model{n}extended there" for n in range(100, 160)]
    docs = spark.createDataFrame(list(enumerate(secret + plain)), "doc_id long, text string")
    found = {r.doc_id: [docs_text[s.start:s.end] for s in r.credential]
             for r in find_personal_data(docs).collect() for docs_text in [(secret + plain)[r.doc_id]]}
    assert [len(found[n]) for n in range(len(secret))] == [1] * len(secret)
    assert not any(found[n] for n in range(len(secret), len(secret + plain)))
    assert found[0] == [hexes[0][:18]]


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert find_personal_data(docs.where("false")).count() == 0
    assert find_personal_data(docs).count() == 2
