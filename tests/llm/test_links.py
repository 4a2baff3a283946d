"""Vector search and tool-call linking on small made-up rows."""

from __future__ import annotations

import json

import numpy as np
import pytest

from cairn.llm import vector_search
from cairn.llm.tool_calls import link_tool_calls
from cairn.llm.vector_search import highest_products


@pytest.mark.parametrize("scale", [1, 300_000])
def test_search_equals_brute_force(spark, scale):
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.normal(size=(300, 6)), np.tile(draw.normal(size=6), (90, 1))])
    vectors[7::50, 4:] = 0
    vectors *= scale
    # Some vectors are shorter by components that are 0.
    rows = [(i, v[: 4 if i % 50 == 7 else 6].tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6)]
    found = highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole, expected = np.floor(64 * vectors).astype(int), []
    for q in range(0, len(vectors), 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(vectors)) if i != q)[:20]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_clustered_vectors_need_few_comparisons(monkeypatch):
    draw = np.random.default_rng(8)
    centres = 5_000 * np.eye(12)
    data = (centres[draw.integers(0, 12, 12_000)] + draw.normal(size=(12_000, 12)) * 20).astype(np.int64)
    queries, compared, plain = data[::20], [], vector_search.products
    monkeypatch.setattr(vector_search, "products", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    query, place, score = vector_search.search_pair(queries, np.full(len(queries), -1), data, np.arange(len(data)))
    assert sum(compared) < 0.3 * len(queries) * len(data)
    exact = queries @ data.T
    assert (score.reshape(-1, 20) == -np.sort(-exact, axis=1)[:, :20]).all() and (exact[query, place] == score).all()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain, a circle, a wrong type, an unknown tool, a repeated row.
    calls = [
        (1, "a", 1, "add", '{"y": 2, "x": 1}', None), (1, "b", 3, "add", '{"x":1}', "a"), (1, "c", 5, "add", '{"x":"1"}', "b"),
        (1, "d", 7, "add", '{"x":1}', "e"), (1, "e", 9, "add", '{"x":1}', "d"), (1, "f", 9, "nothing", "{}", "gone"),
        (1, "a", 1, "add", '{"y": 2, "x": 1}', None), (2, None, 1, "add", "{}", None),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, uses string")
    results = spark.createDataFrame([(1, "a", 2, "3"), (1, "z", 2, "?")], "conv_id long, call_id string, turn long, content string")
    tools = spark.sql(
        "SELECT 'add' AS name, array(struct('x' AS name, 'integer' AS type, true AS required),"
        " struct('y' AS name, 'number' AS type, false AS required)) AS parameters"
    )
    found = {r["call_id"]: r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: (r["step"], r["status"]) for k, r in found.items()} == {
        "a": (0, "ok"), "b": (1, "no_result"), "c": (2, "invalid_arguments"),
        "d": (None, "circular"), "e": (None, "circular"), "f": (0, "unknown_tool"),
    }
    assert found["a"]["record"].startswith('{"arguments":{"x":1,"y":2},"call_id":"a"')
    assert json.loads(found["a"]["record"])["result"] == "3"
