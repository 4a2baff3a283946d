"""Hard negatives for training embeddings: rows of another label that score close to a positive.

Scores are inner products of whole numbers and are computed exactly. The same component of many
candidates lies in separate fields of one wide integer; a multiplication by the anchor's component
multiplies them all, and the sum over components holds every candidate's score in its field.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
ANCHOR_STEP = 100
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
# Candidates that a task holds at a time; each anchor comes by once for each such block.
BLOCK = 16_384


class PackedVectors:
    """Whole-number vectors, packed to be multiplied by one anchor after the other."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._bias = -min(int(vectors.min(initial=0)), 0)
        self._most = int(vectors.max(initial=0)) + self._bias
        self._packed: dict[int, list[int]] = {}

    def _fields(self, width: int) -> list[int]:
        """One wide integer for each component, in which each vector has ``width`` bytes, and last
        one that holds 1 for each vector."""
        if width not in self._packed:
            word = np.dtype("<u4" if width == 4 else "<u8")
            wide = np.zeros((self._vectors.shape[1] + 1, len(self._vectors), width // word.itemsize), dtype=word)
            wide[:-1, :, 0] = self._vectors.T.astype(np.uint64) + np.uint64(self._bias)
            wide[-1, :, 0] = 1
            self._packed[width] = [int.from_bytes(row.tobytes(), "little") for row in wide]
        return self._packed[width]

    def scores(self, anchor: list[int]) -> np.ndarray:
        """Inner product of ``anchor`` with every vector; components that either lacks count as 0.
        Exact if it fits into 64 bits, whatever the size of the components."""
        anchor = anchor[: self._vectors.shape[1]]
        # No field may fall below 0 or flow over into the next.
        shift = self._most * sum(map(abs, anchor))
        bits = (2 * shift).bit_length()
        width = 4 if bits <= 32 else 8 * -(-bits // 64)
        *fields, ones = self._fields(width)
        total = shift * ones
        for component, field in zip(anchor, fields):
            total += component * field
        low = np.frombuffer(total.to_bytes(width * len(self._vectors), "little"), dtype="<u4" if width == 4 else "<u8")
        low = low[:: max(width // 8, 1)].astype(np.uint64)
        return (low - np.uint64((shift + self._bias * sum(anchor)) % 2**64)).view(np.int64)


def highest(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` positions with the highest scores where ``among`` holds, best first; of equal
    scores the first positions."""
    places = np.flatnonzero(among)
    found = scores[places]
    if len(found) > count:
        limit = np.partition(found, len(found) - count)[len(found) - count]
        above = np.flatnonzero(found > limit)
        chosen = np.concatenate([above, np.flatnonzero(found == limit)[: count - len(above)]])
        places, found = places[chosen], found[chosen]
    return places[np.lexsort((places, ~found))]


def padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, v)``: components times :data:`SCALE`, rounded down. Rows without an id, a
    label or a vector, or with a null or non-finite component, are left out."""
    real = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(real, lambda x: F.floor(x * SCALE).cast("long")).alias("v"),
    )


def _compare(rows: DataFrame, anchors: DataFrame, blocks: int, choose: Callable, schema: str) -> DataFrame:
    """``choose(anchor, scores, labels, ids)`` for each anchor and each block of ``rows``.

    A task gets the rows of a block, in the order of their ids, and then all anchors, a batch at a
    time. ``choose`` returns rows of ``schema``. Of rows that repeat an id, the one with the largest
    label and vector counts.
    """
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = rows.select(block.alias("block"), F.lit(False).alias("asks"), "*").withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    asked = anchors.select(every.alias("block"), F.lit(True).alias("asks"), "vec_id", "label", "v", "positives")
    dealt = held.unionByName(asked).repartitionById(blocks, "block")
    dealt = dealt.sortWithinPartitions("block", "asks", "vec_id", F.desc("label"), F.desc("v"))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, kept, packed, previous = None, [], None, None
        for batch in batches:
            number, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            ends = np.append(np.flatnonzero((np.diff(number) != 0) | (asks[1:] != asks[:-1])) + 1, len(number))
            for start, end in zip(np.append(0, ends[:-1]), ends):
                part = batch.slice(start, end - start)
                if number[start] != at:
                    at, kept, packed, previous = number[start], [], None, None
                if not asks[start]:
                    kept.append(part)
                    continue
                if packed is None and kept:
                    table = pa.Table.from_batches(kept).combine_chunks()
                    ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
                    labels = table["label"].to_numpy()[first]
                    packed, kept = PackedVectors(padded_matrix(table["v"].chunk(0))[first]), []
                if packed is None:
                    continue
                found = []
                for anchor in part.to_pylist():
                    if anchor["vec_id"] != previous:
                        previous = anchor["vec_id"]
                        found += choose(anchor, packed.scores(anchor["v"]), labels, ids)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

    return dealt.mapInArrow(run, schema)


def _ranked(found: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(keys).orderBy(F.desc(score), name))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor_step: int = ANCHOR_STEP,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    block: int = BLOCK,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows whose ``vec_id`` is divisible by ``anchor_step``. An anchor's positives are
    the ``positives`` other rows of its label with the highest scores; for each of them follow the
    ``negatives`` highest rows of other labels that score no more than the positive and at least
    ``least_percent`` of it. Of equal scores the smaller id comes first; there may be fewer rows. A
    component that a shorter vector lacks counts as 0; an empty table gives an empty result; columns
    other than ``vec_id``, ``label`` and ``embedding`` are not read.
    """
    rows = whole_vectors(vectors)
    blocks = rows.count() // block + 1
    anchors = rows.where(F.col("vec_id") % anchor_step == 0)

    def same_label(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> list[tuple]:
        best = highest(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)
        return [(anchor["vec_id"], int(ids[i]), int(scores[i])) for i in best]

    def other_labels(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> list[tuple]:
        found, others = [], labels != anchor["label"]
        for positive in anchor["positives"]:
            top = positive["score"]
            least = -(-least_percent * top // 100)
            for i in highest(scores, others & (scores <= top) & (scores >= least), negatives) if least <= top else ():
                found.append((anchor["vec_id"], positive["id"], int(ids[i]), top, int(scores[i])))
        return found

    unasked = anchors.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    close = _compare(rows, unasked, blocks, same_label, "anchor_id long, id long, score long")
    close = _ranked(close, ["anchor_id"], "score", "id", positives)
    close = close.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = anchors.join(close, anchors["vec_id"] == close["anchor_id"]).drop("anchor_id")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = _compare(rows, asked, blocks, other_labels, schema)
    hard = _ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
