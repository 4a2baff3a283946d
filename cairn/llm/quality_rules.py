"""Quality rules for documents: plain counts and a likelihood ratio of hashed n-grams.

Two multinomials over hashed character n-grams are counted: one over trusted documents, one
over the whole corpus. An n-gram weighs the logarithm of its trusted share over its corpus
share. A document's ratio is the lowest mean weight of any run of ``SPAN`` following n-grams:
means make long and short documents comparable, and the lowest run shows a few abusive or
garbled words that a mean over the whole text would hide. Documents below a fixed ratio go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import WINDOW, SpanHasher, Words, find_words, mix64, span_sums, text_slices, windows
from cairn.tables import read_table

GRAM = 4
SPAN = 24
BUCKET_BITS = 18
LOWEST_RATIO = -0.55
# Trusted documents are taken from at most this many labelled ones, so that their ids can be
# sent to every task; beyond it, those with the smallest id hashes count.
MAX_TRUSTED = 500_000

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, kept boolean"
)

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def trusted_ids(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """Ids of documents labelled good and harmless, and never otherwise; ``limit`` at most."""
    good = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return good.where("quality = 1 AND toxic = 0").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _gram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte; the last ``GRAM - 1`` are no n-grams."""
    wide = np.zeros(len(data), dtype=np.uint64)
    for k in range(GRAM):
        wide[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
    return (mix64(wide) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _gram_counts(texts: np.ndarray) -> np.ndarray:
    return np.maximum(np.diff(texts) - (GRAM - 1), 0)


def gram_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(bucket, trusted, corpus)``: n-grams of trusted and of all documents per bucket."""
    ids = np.sort(np.array(trusted.toArrow().column(0), dtype=np.int64))
    known = docs.sparkSession.sparkContext.broadcast(ids)

    def chosen(batch: pa.RecordBatch) -> np.ndarray:
        found = np.isin(batch.column(0).cast(pa.int64()).fill_null(-1).to_numpy(), known.value)
        return found & batch.column(0).is_valid().to_numpy(zero_copy_only=False)

    return gram_counts_where(docs.select(F.col("doc_id").cast("long"), "text"), chosen)


def gram_counts_where(docs: DataFrame, trusted: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """As :func:`gram_counts`, with a function that tells which rows of a batch are trusted. The
    second column of ``docs`` is the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        good = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            chosen = trusted(batch)
            for at, data, texts in text_slices(batch.column(1)):
                sizes = np.diff(texts)
                inside = np.ones(len(data), dtype=bool)
                tails = texts[1:, None] - np.arange(1, GRAM)
                inside[np.maximum(tails, texts[:-1, None])[sizes > 0]] = False
                buckets = _gram_buckets(data)
                corpus += np.bincount(buckets[inside], minlength=len(corpus))
                inside &= np.repeat(chosen[at : at + len(sizes)], sizes)
                good += np.bincount(buckets[inside], minlength=len(good))
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(good[used]), pa.array(corpus[used])], names=["bucket", "trusted", "corpus"]
        )

    counted = docs.mapInArrow(count, "bucket long, trusted long, corpus long")
    return counted.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("corpus").alias("corpus"))


def gram_weights(counts: DataFrame) -> np.ndarray:
    """Log ratio of the trusted share over the corpus share of each bucket.

    Both counts are taken at the size of the trusted documents and smoothed by one n-gram, so
    a bucket too rare to tell weighs close to 0, also when few documents are trusted. The
    table has a fixed number of buckets however large the corpus is.
    """
    table = counts.toArrow()
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    trusted, corpus = table["trusted"].to_numpy(), table["corpus"].to_numpy()
    if len(corpus):
        expected = corpus * (trusted.sum() / corpus.sum())
        weights[table["bucket"].to_numpy()] = np.log((trusted + 1) / (expected + 1))
    return weights


def lowest_means(data: np.ndarray, texts: np.ndarray, weights: np.ndarray, span: int = SPAN) -> np.ndarray:
    """Per text the lowest mean weight of ``span`` following n-grams, or of all where a text
    has fewer; 0 for a text without n-grams."""
    total = np.zeros(len(data) + 1)
    np.cumsum(weights[_gram_buckets(data)], out=total[1:])
    grams = _gram_counts(texts)
    first, last = texts[:-1], texts[:-1] + grams
    out = (total[last] - total[first]) / np.maximum(grams, 1)
    long = np.flatnonzero(grams > span)
    if len(long):
        means = (total[span:] - total[:-span]) / span
        # reduceat takes the spans from each even position to the next odd one
        edges = np.stack([first[long], last[long] - span + 1], axis=1).ravel()
        out[long] = np.minimum.reduceat(np.append(means, np.inf), edges)[::2]
    return out


def _repeated(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once for their owner."""
    keys = mix64(hashes ^ mix64(owners.astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def repeated_line_counts(words: Words, hasher: SpanHasher) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.union1d(words.texts[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == 0x0A) if len(ends) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    owners = np.searchsorted(words.texts, starts, side="right") - 1
    keys = mix64(hasher(starts, ends) ^ mix64(owners.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(keys, return_index=True)
    texts = len(words.texts) - 1
    return np.bincount(owners, minlength=texts) - np.bincount(owners[first], minlength=texts)


def repeated_word_counts(words: Words, hasher: SpanHasher) -> np.ndarray:
    """Words inside five-word windows that occur at least twice in the text."""
    at, hashes = windows(words, hasher(words.starts, words.ends))
    at = at[_repeated(hashes, np.searchsorted(words.bounds, at, side="right"))]
    change = np.bincount(at, minlength=len(words.starts) + 1)
    change[WINDOW:] -= np.bincount(at, minlength=len(words.starts) + 1)[:-WINDOW]
    return words.sums(np.cumsum(change)[: len(words.starts)] > 0)


def _judge(column: pa.Array, weights: np.ndarray, lowest: float) -> dict[str, np.ndarray]:
    parts: dict[str, list[np.ndarray]] = {name.split()[0]: [] for name in VERDICT.split(", ")}
    for _, data, texts in text_slices(column):
        words = find_words(data, texts)
        hasher = SpanHasher(data)
        solid = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        n, repeats = words.counts, repeated_word_counts(words, hasher)
        failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n)
        ratio = lowest_means(data, texts, weights)
        for name, values in (
            ("n_words", n),
            ("word_chars", span_sums(solid & ((data & 0xC0) != 0x80), texts)),
            ("n_symbols", span_sums(_IS_SYMBOL[data], texts)),
            ("n_dup_lines", repeated_line_counts(words, hasher)),
            ("n_repeat_words", repeats),
            ("base_failed", failed),
            ("ratio", ratio),
            ("kept", ~failed & (ratio >= lowest)),
        ):
            parts[name].append(values)
    return {name: np.concatenate(values) if values else np.empty(0) for name, values in parts.items()}


def _judge_with(docs: DataFrame, labels: DataFrame, lowest: float) -> Callable[[pa.Array], dict[str, np.ndarray]]:
    weights = docs.sparkSession.sparkContext.broadcast(gram_weights(gram_counts(docs, trusted_ids(labels))))
    return lambda column: _judge(column, weights.value, lowest)


def judge_documents(docs: DataFrame, labels: DataFrame, lowest: float = LOWEST_RATIO) -> DataFrame:
    """One row per document: ``doc_id`` and the columns of :data:`VERDICT`.

    A null text counts as empty and fails the plain rules; repeated rows are judged alike;
    other columns are not read. An empty table gives an empty result.
    """
    judge = _judge_with(docs, labels, lowest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                verdict = judge(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, verdict.values())], names=["doc_id", *verdict]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {VERDICT}")


def keep_good_documents(docs: DataFrame, labels: DataFrame, lowest: float = LOWEST_RATIO) -> DataFrame:
    """The rows of ``docs``, unchanged, that pass all rules."""
    judge = _judge_with(docs, labels, lowest)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(judge(batch.column(text))["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all documents of a dataset folder, with its labelled documents as target."""
    return judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
