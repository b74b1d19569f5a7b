"""The filter audit against filters that are really run in every order."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations, permutations
from math import factorial

from tradewell.llm.filter_audit import audit_filters, shapley_weights


def made_up_documents() -> tuple[list[tuple], list[tuple]]:
    """Texts made up for the test: each filter fails some, copies cross languages, odd rows."""
    rng = random.Random(5)
    docs = []
    for k in range(160):
        words = [f"w{rng.randint(0, rng.choice([60, 5000]))}" for _ in range(rng.choice([0, 1, 99, 100, 130]))]
        if rng.random() < 0.3:
            words = [w.upper() + "ABC" for w in words]
        if words and rng.random() < 0.2:
            words[0] += rng.choice("#$%&*|")
        docs.append((k, rng.choice([" ", "\t\n", "  "]).join(words), rng.choice(["en", "de", None, ""]), k))
    docs += [(200 + k, docs[rng.randrange(40)][1], "en" if k % 3 else "fr", 0) for k in range(60)]
    docs += [(3, docs[3][1], docs[3][2], 0), (3, docs[3][1], docs[3][2], 0), (None, docs[5][1], "en", 0), (None, "only here", "en", 0),
             (900, None, "en", 0), (901, "", "xx", 0), (902, "Ab " * 100_000, "en", 0)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "n") for k in range(0, 260, 2)] + [(4, 1, 0, "n"), (None, 1, 1, "n")]
    return docs, labels


def fails(docs: list[tuple]) -> list[str]:
    least: dict = {}
    key = lambda i: (i is None, i or 0)
    for i, text, *_ in docs:
        least[text or ""] = min(least.get(text or "", key(i)), key(i))
    out = []
    for i, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), key(i) > least[text]]
        out.append("".join(c for c, t in zip("ABCDE", tests) if t))
    return out


def test_every_order_as_if_run(spark):
    docs, labels = made_up_documents()
    got = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string, part long"),
                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string")).collect()
    good, bad = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    rows = [(i, f, lang or "") for (i, _, lang, _), f in zip(docs, fails(docs))]
    expected, total = {}, {}
    for part in {lang for _, _, lang in rows}:
        here = [(i, f) for i, f, lang in rows if lang == part]
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[part, name] = total.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in here) - len(gone), sum(f == name for _, f in here),
                    sum(i in good for i, _ in gone), sum(i in bad for i, _ in gone))
    assert len(got) == len(expected)
    for r in got:
        assert tuple(r)[3:9] == expected[tuple(r)[:3]], r
        assert r.shapley == total[r.part, r.filter_order[r.step - 1]]


def test_weights_give_shapley_values():
    """Against the definition, for games of three and four players."""
    rng = random.Random(1)
    for n in (3, 4):
        v = [0] + [rng.randint(0, 99) for _ in range((1 << n) - 1)]
        for i, row in enumerate(shapley_weights(n)):
            others = [k for k in range(n) if k != i]
            mean = sum(Fraction(factorial(s) * factorial(n - s - 1), factorial(n)) * (v[b | 1 << i] - v[b])
                       for s in range(n) for c in combinations(others, s) for b in [sum(1 << k for k in c)])
            assert sum(x * y for x, y in zip(row, v)) == mean * factorial(n)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
