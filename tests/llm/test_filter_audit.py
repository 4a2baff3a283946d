"""The filter audit on small made-up documents, against removing them order by order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from cairn.llm import filter_audit

DOCS = "doc_id long, text string, lang string, failed string, n long"
LABELS = "doc_id long, quality int, toxic int"


def _documents():
    """Made-up texts around every limit, with copies across languages, blank and null ones."""
    draw = np.random.default_rng(11)
    rows = []
    for i in range(160):
        n = int(draw.choice([3, 199, 200, 230]))
        words = [f"w{k}" for k in draw.integers(0, draw.choice([n // 3 + 1, 9 * n]), n)]
        capitals = "X" * int(draw.integers(0, 3 * len(" ".join(words)) // 50 + 1))
        rows.append((i, " ".join(words) + capitals + str(draw.choice(["", "", "|", "é"])), ["en", "de", None, ""][i % 4]))
    rows += [(200 + i, rows[draw.integers(0, 160)][1], "en") for i in range(60)]
    rows += [(300, None, "en"), (301, "", None), (302, " \n", "fr"), (303, "z " * 40_000, "fr")]
    return [(*r, "clash", 1) for r in rows]


def _failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    yield "A", len(words) < 200
    yield "B", 100 * len(set(words)) < 50 * len(words)
    yield "C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
    yield "D", bool(re.search("[#$%&*|]", text))


def _expected(rows, labels):
    first, parts = {}, {}
    for doc_id, text, lang, *_ in rows:
        failed = {k for k, bad in _failed(text or "") if bad}
        if first.setdefault(text or "", doc_id) != doc_id:
            failed.add("E")
        parts.setdefault(lang or "", []).append((failed, *labels.get(doc_id, (0, 0))))
    for part, docs in parts.items():
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                fails = sum(letter in d[0] for d in docs)
                shapley[letter] += len(gone)
                lost = sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)
                steps.append((part, order, step, len(left), len(gone), fails - len(gone), sum(d[0] == {letter} for d in docs), *lost))
        yield from ((*s, shapley[s[1][s[2] - 1]]) for s in steps)


def test_audit_equals_filtering_in_every_order(spark):
    rows = _documents()
    labels = {i: (int(i % 3 > 0), int(i % 5 == 0)) for i in range(0, 260, 2)}
    counts = filter_audit.failure_counts(
        spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], LABELS)
    )
    assert sorted(map(tuple, filter_audit.audit_filters(counts).collect())) == sorted(_expected(rows, labels))


def test_repeated_rows_count_as_copies(spark):
    # Made-up rows: one document twice, and two without an id.
    docs = spark.createDataFrame([(1, "a b", "en"), (1, "a b", "en"), (None, "c", "en"), (None, "c", "en")], "doc_id long, text string, lang string")
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([(1, 1, 0), (1, 0, None)], LABELS))
    row = filter_audit.audit_filters(counts).where("filter_order = 'EABCD' AND step = 1").collect()[0]
    assert (row["kept"], row["removed"], row["good_lost"], row["toxic_lost"]) == (2, 2, 1, 0)


@pytest.mark.parametrize("n", [1, 2, 4])
def test_shares_equal_the_mean_over_all_orders(n):
    draw = np.random.default_rng(n)
    values = [0, *draw.integers(0, 1000, 2**n - 1).tolist()]
    shares = [0] * n
    for order in permutations(range(n)):
        before = 0
        for i in order:
            shares[i] += values[before | 1 << i] - values[before]
            before |= 1 << i
    assert [sum(w * v for w, v in zip(weights, values)) for weights in filter_audit.shapley_weights(n)] == shares


def test_no_documents(spark):
    counts = filter_audit.failure_counts(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.audit_filters(counts).count() == 0
