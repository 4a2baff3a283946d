"""Exact search for the vectors with the highest inner products, by two cover trees.

Vectors are cut into blocks. For each pair of a query block and a data block, both are indexed
as cover trees: each node is a centre and a radius that covers its vectors. From centres and
radii follows the highest inner product any two vectors of a node pair can have; pairs below
the worst score still needed by every query of the node are pruned with all that they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.hard_negatives import padded_matrix
from cairn.tables import read_table

TOP = 20
SCALE = 64
QUERY_STEP = 20
# Vectors in a data block and queries in a query block.
DATA_BLOCK = 32_768
QUERY_BLOCK = 4_096
LEAF = 256
MAX_CHILDREN = 64
# Queries compared at a time, with eight times as many vectors.
PIECE = 512


@dataclass
class Node:
    """A node of a cover tree: positions of its vectors, their centre and covering radius."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> Node:
    """A tree over all ``vectors`` in which radii at least halve from level to level.

    A node stays a leaf if it has ``LEAF`` vectors at most, or if ``MAX_CHILDREN`` centres don't
    cover it at half its radius: then it has no structure that pruning could use.
    """

    def cover(rows: np.ndarray, centre: np.ndarray, distance: np.ndarray) -> Node:
        node = Node(rows, centre, float(distance.max(initial=0)))
        if len(rows) <= LEAF or node.radius == 0:
            return node
        # Farthest-first centres; each vector goes to the nearest.
        inside, best, owner, centres = vectors[rows], distance, np.zeros(len(rows), dtype=np.int64), [centre]
        while best.max() > node.radius / 2:
            if len(centres) > MAX_CHILDREN:
                return node
            centres.append(inside[best.argmax()])
            new = np.linalg.norm(inside - centres[-1], axis=1)
            owner[new < best] = len(centres) - 1
            best = np.minimum(best, new)
        parts = [(each, owner == i) for i, each in enumerate(centres)]
        node.children = [cover(rows[part], each, best[part]) for each, part in parts if part.any()]
        return node

    centre = vectors.mean(axis=0)
    return cover(np.arange(len(vectors)), centre, np.linalg.norm(vectors - centre, axis=1))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors: by floating point where that is exact."""
    most = left.shape[1] * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    if most < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def search_pair(queries: np.ndarray, own: np.ndarray, data: np.ndarray, ids: np.ndarray, top: int = TOP) -> np.ndarray:
    """``(query position, data position, score)`` of the ``top`` highest inner products of each
    query; of equal ones those with the smaller data position. ``own`` are the queries' ids,
    which don't match in ``ids``."""
    width = min(queries.shape[1], data.shape[1])
    queries, data = queries[:, :width], data[:, :width]
    lowest = np.iinfo(np.int64).min
    # Scores and positions held for each query, the best first.
    held = np.full((len(queries), top), lowest)
    places = np.full((len(queries), top), len(data))

    def highest(q: Node, d: Node) -> float:
        gap = np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius
        bound = float(q.centre @ d.centre) + gap + q.radius * d.radius
        # Some slack for rounding.
        return bound + 0.5 + 1e-9 * abs(bound)

    def compare(asked: np.ndarray, rows: np.ndarray) -> None:
        new = products(queries[asked], data[rows])
        new[own[asked][:, None] == ids[rows]] = lowest
        limit = held[asked, -1]
        if len(rows) > top:
            limit = np.maximum(limit, np.partition(new, len(rows) - top, axis=1)[:, -top])
        query, column = np.nonzero((new >= limit[:, None]) & (new > lowest))
        query = np.concatenate([np.repeat(np.arange(len(asked)), top), query])
        score = np.concatenate([held[asked].ravel(), new[query[len(asked) * top :], column]])
        place = np.concatenate([places[asked].ravel(), rows[column]])
        order = np.lexsort((place, ~score, query))
        best = order[np.searchsorted(query[order], np.arange(len(asked)))[:, None] + np.arange(top)]
        held[asked], places[asked] = score[best], place[best]

    def visit(q: Node, d: Node, bound: float) -> None:
        worst = held[q.rows, -1].min()
        if worst > lowest and bound < worst:
            return
        if not q.children and not d.children:
            for i in range(0, len(q.rows), PIECE):
                for j in range(0, len(d.rows), 8 * PIECE):
                    compare(q.rows[i : i + PIECE], d.rows[j : j + 8 * PIECE])
            return
        split_query = bool(q.children) and (not d.children or q.radius > d.radius)
        pairs = [(c, d) for c in q.children] if split_query else [(q, c) for c in d.children]
        for high, i in sorted(((highest(*pair), i) for i, pair in enumerate(pairs)), reverse=True):
            visit(*pairs[i], high)

    roots = cover_tree(queries.astype(np.float64)), cover_tree(data.astype(np.float64))
    visit(*roots, highest(*roots))
    query, rank = np.nonzero(held > lowest)
    return np.stack([query, places[query, rank], held[query, rank]])


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)``: components times ``SCALE``, rounded down. Vectors that are null, or
    have a null or non-finite component, are left out."""
    real = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(real, lambda x: F.floor(x * SCALE).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), scaled.alias("v")
    )


def _blocks(vectors: DataFrame, count: int, size: int, names: tuple[str, str, str]) -> DataFrame:
    """Vectors packed into blocks of about ``size``: block number, ids and vectors."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(count // size + 1))
    packed = vectors.groupBy(block.alias(names[0])).agg(F.collect_list(F.struct("vec_id", "v")).alias("all"))
    return packed.select(names[0], F.col("all.vec_id").alias(names[1]), F.col("all.v").alias(names[2]))


def highest_products(vectors: DataFrame, step: int = QUERY_STEP, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every vector whose id is divisible by ``step``
    the ``top`` others with the highest inner product, all if there are fewer.

    A component that a shorter vector lacks counts as 0. A repeated id never matches itself; an empty table gives an empty
    result; columns other than ``vec_id`` and ``embedding`` are not read.
    """
    whole = whole_vectors(vectors)
    queries = whole.where(F.col("vec_id") % step == 0)
    n, n_queries = whole.count(), queries.count()
    data = _blocks(whole, n, DATA_BLOCK, ("block", "ids", "data"))
    asked = _blocks(queries, n_queries, QUERY_BLOCK, ("query_block", "own", "queries"))
    # Every query block goes to every data block.
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n // DATA_BLOCK).cast("long"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, asked, ids, data in zip(*(batch.column(i) for i in range(4))):
                own, ids = own.values.to_numpy(), ids.values.to_numpy()
                order = np.argsort(ids, kind="stable")
                query, position, score = search_pair(padded_matrix(asked.values), own, padded_matrix(data.values)[order], ids[order], top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[query]), pa.array(ids[order][position]), pa.array(score)], names=["query_id", "vec_id", "score"]
                )

    pairs = asked.join(data, "block").select("own", "queries", "ids", "data")
    best = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Highest inner products among the embeddings of a dataset folder."""
    return highest_products(read_table(spark, root, "embeddings"))
