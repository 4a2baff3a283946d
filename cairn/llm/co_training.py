"""A quality classifier trained by two views that teach each other.

One view sees a document's text, the other its metadata. Each is trained on labelled documents
and then labels others; what it is sure of is added to what the other learns from, for a few
rounds. At the end both are calibrated on labelled documents that neither has learnt from, and
their calibrated evidence is added up to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.quality_rules import gram_counts_where, gram_weights, lowest_means
from cairn.llm.words import text_slices
from cairn.sinks.workspace import staged
from cairn.tables import read_table

# The models are fitted to this many labelled and other documents at most, those with the smallest
# id hashes. What is counted, and what the views label for each other, is the whole corpus.
MAX_LABELLED = 20_000
MAX_POOL = 20_000
ROUNDS = 3
SURE = 0.98
# One labelled document in so many is kept for calibration.
CALIBRATION = 5
SPANS = (24, 96)
PAGE_BUCKETS = 64


def fit_logistic(
    features: np.ndarray, good: np.ndarray, times: np.ndarray | float = 1.0, ridge: float = 1.0, steps: int = 25
) -> np.ndarray:
    """Weights of a logistic regression, the last for a constant, by Newton's method. A row
    counts as so many ``times``."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (good - chance)) - ridge * weights
        curve = (x * (times * chance * (1 - chance))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def evidence(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log odds of a good document, within bounds that keep one view from overruling all."""
    return np.clip(features @ weights[:-1] + weights[-1], -12, 12)


def text_features(column: pa.Array, grams: np.ndarray) -> np.ndarray:
    """Lowest mean n-gram weights over spans of a text, and the mean over the whole text."""
    parts = [
        np.column_stack([lowest_means(data, texts, grams, span) for span in (*SPANS, len(data) + 1)])
        for _, data, texts in text_slices(column)
    ]
    return np.concatenate(parts) if parts else np.empty((0, len(SPANS) + 1))


PAGE = "array(pmod(xxhash64('source', source), {n}), pmod(xxhash64('lang', lang), {n}), pmod(xxhash64('size', floor(log2(greatest(coalesce(n_chars, 0), 0) + 1))), {n}))"


def page_features(buckets: pa.ListArray) -> np.ndarray:
    """Hashed source, language and size class, as 0/1 columns."""
    out = np.zeros((len(buckets), PAGE_BUCKETS))
    if len(buckets):
        out[np.arange(len(buckets))[:, None], buckets.flatten().to_numpy().reshape(len(buckets), -1)] = 1
    return out


@dataclass
class TwoViews:
    """A trained classifier: n-gram weights, one model for each view, and their combination."""

    grams: np.ndarray
    text: np.ndarray
    page: np.ndarray
    both: np.ndarray

    def scores(self, texts: pa.Array, page: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of being good by text, by page metadata, and by both."""
        views = np.column_stack(
            [evidence(text_features(texts, self.grams), self.text), evidence(page_features(page), self.page)]
        )
        chances = [views[:, 0], views[:, 1], evidence(views, self.both)]
        return tuple(1 / (1 + np.exp(-x)) for x in chances)


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text, page, good)`` of labelled documents and, with ``good`` null, of others."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        (F.min("quality") - F.max(F.coalesce("toxic", F.lit(0))) > 0).cast("int").alias("good")
    )
    order = F.xxhash64("doc_id")
    chosen = known.orderBy(order, "doc_id").limit(MAX_LABELLED)
    others = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct().join(known, "doc_id", "left_anti")
    others = others.orderBy(order, "doc_id").limit(MAX_POOL).withColumn("good", F.lit(None).cast("int"))
    # Both limits bound what is sent to every task.
    chosen = F.broadcast(chosen.unionByName(others))
    sample = docs.select(F.col("doc_id").cast("long"), "text", F.expr(PAGE.format(n=PAGE_BUCKETS)).alias("page"))
    return sample.join(chosen, "doc_id")


def _lookup(ids: pa.Array, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each id, with ``known`` in order; nan for others and for null."""
    if not len(known):
        return np.full(len(ids), np.nan)
    wanted = ids.fill_null(0).to_numpy()
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where((known[place] == wanted) & ids.is_valid().to_numpy(zero_copy_only=False), values[place], np.nan)


def sure_labels(view: np.ndarray) -> np.ndarray:
    """1 or 0 where a view is sure that a document is good or is not; nan elsewhere."""
    return np.where(np.abs(view) > np.log(SURE / (1 - SURE)), view > 0, np.nan)


def labels_by_text(rows: DataFrame, grams: np.ndarray, text: np.ndarray, labelled: np.ndarray) -> DataFrame:
    """``(page, good, n)``: how many of all documents with the same metadata the text view is
    sure of, either way. Those whose ids are in ``labelled`` are left out."""
    model = rows.sparkSession.sparkContext.broadcast((grams, text, labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, text, labelled = model.value
        for batch in batches:
            if batch.num_rows:
                good = sure_labels(evidence(text_features(batch.column(1), grams), text))
                good[~np.isnan(_lookup(batch.column(0), labelled, np.ones(len(labelled))))] = np.nan
                sure = pa.array(~np.isnan(good))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).filter(sure), pa.array(good[~np.isnan(good)])], names=["page", "good"]
                )

    found = rows.mapInArrow(run, "page array<long>, good double")
    return found.groupBy("page", "good").agg(F.count("*").alias("n"))


def train_two_views(docs: DataFrame, labels: DataFrame) -> TwoViews:
    """Co-train the text and the metadata view.

    In each round both views label all documents, and n-grams are counted over all of them. Only
    the rows that the text model is fitted to are a sample of bounded size.
    """
    sample = staged(training_sample(docs, labels), "co-training")
    every = docs.select(F.col("doc_id").cast("long"), "text", F.expr(PAGE.format(n=PAGE_BUCKETS)).alias("page"))
    rows = sample.select("doc_id", "page", "good", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION)) == 0).alias("kept"))
    rows = rows.dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow().combine_chunks()
    ids = rows["doc_id"].to_numpy()
    page = page_features(rows["page"].combine_chunks())
    good = rows["good"].cast(pa.float64()).to_numpy()
    labelled = ~np.isnan(good)
    kept = rows["kept"].to_numpy() & labelled
    learnt = labelled & ~kept
    by_page = fit_logistic(page[learnt], good[learnt])
    send = docs.sparkSession.sparkContext.broadcast
    for _ in range(ROUNDS):
        # Documents kept for calibration teach nothing: their label is neither 1 nor 0.
        taught = send((ids[labelled], np.where(kept, -1.0, good)[labelled], by_page))

        def trusted(batch: pa.RecordBatch, taught: Broadcast = taught) -> np.ndarray:
            known, values, model = taught.value
            own = _lookup(batch.column(0), known, values)
            return np.where(np.isnan(own), sure_labels(evidence(page_features(batch.column(2)), model)), own) == 1

        grams = gram_weights(gram_counts_where(every, trusted))

        def features(batches: Iterator[pa.RecordBatch], grams: np.ndarray = grams) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = text_features(batch.column(1), grams)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "f"])

        seen = sample.select("doc_id", "text").mapInArrow(features, "doc_id long, f array<double>")
        seen = seen.dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow().combine_chunks()
        text = seen["f"].combine_chunks().flatten().to_numpy().reshape(len(ids), len(SPANS) + 1)
        known = np.where(labelled, np.where(kept, np.nan, good), sure_labels(evidence(page, by_page)))
        use = ~np.isnan(known)
        by_text = fit_logistic(text[use], known[use])

        found = labels_by_text(every, grams, by_text, ids[labelled]).toArrow().combine_chunks()
        more, n = found["good"].to_numpy(), found["n"].to_numpy().astype(float)
        # A view is not equally often sure of good and of other documents; the shares of the
        # labelled ones are kept, or the metadata view would take one kind for the rule.
        for kind in (0, 1):
            n[more == kind] *= (good[learnt] == kind).sum() / max(n[more == kind].sum(), 1)
        by_page = fit_logistic(
            np.concatenate([page[learnt], page_features(found["page"].combine_chunks())]),
            np.concatenate([good[learnt], more]), np.concatenate([np.ones(learnt.sum()), n]),
        )
    views = np.column_stack([evidence(text, by_text), evidence(page, by_page)])
    return TwoViews(grams, by_text, by_page, fit_logistic(views[kept], good[kept]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text_score, page_score, score, kept)``, one row for each document.

    Scores are chances that a document is good: labelled as of quality, and harmless. ``kept``
    is whether ``score`` is at least a half. Null texts count as empty and null metadata as a
    value of its own; repeated rows score alike. Without labels all scores are a half.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_two_views(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text, page, score = model.value.scores(batch.column(1), batch.column(2))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(text), pa.array(page), pa.array(score), pa.array(score >= 0.5)],
                    names=["doc_id", "text_score", "page_score", "score", "kept"],
                )

    read = docs.select(F.col("doc_id").cast("long"), "text", F.expr(PAGE.format(n=PAGE_BUCKETS)).alias("page"))
    return read.mapInArrow(run, "doc_id long, text_score double, page_score double, score double, kept boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents of a dataset folder."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
