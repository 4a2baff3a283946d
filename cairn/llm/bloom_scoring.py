"""Scoring documents with a language model whose counts lie in a Bloom filter.

The model predicts each word from the one before it. Counts of words and of pairs of following
words are kept on a logarithmic scale: a pair of level ``j`` is in the filter together with each
of the numbers 1 to ``j``. Probing for these numbers finds the level again, so the filter needs
a few bits per pair and never holds the pair itself. It grows with the corpus and is sent to
every task. A filter above ``FILTER_BYTES`` is cut by groups of words and sent one cell at a
time: a cell holds the pairs of two groups and the words of both, which is all that scoring these
pairs needs, and the texts are read once for each cell.

Beside the model's score stands a base score: each word by its own smoothed share of the
training words, from exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import find_words, mix64, span_sums, text_slices
from cairn.sinks.workspace import staged
from cairn.tables import read_table

FOLDS = 7
HELD_OUT_FOLD = 2

# With four probes and this share of set bits, one in 120 pairs that are not in the filter is
# taken for known.
PROBES = 4
FILLED = 0.3
BITS_PER_ENTRY = PROBES / -np.log1p(-FILLED)
MAX_LEVEL = 60
# Most bytes of the filter that are sent to the tasks at once.
FILTER_BYTES = 256 << 20
# Tokens whose pairs one task puts into the filter, or sums before it hands them on. Their arrays
# take about 100 bytes a token.
SEGMENT_TOKENS = 750_000
# Bytes of text handled at a time; the filter and the table of common words lie beside them.
SLICE_BYTES = 512 << 10
# Words whose exact counts are sent to every task: all that are frequent enough for the table
# to hold at most this many. The other words are looked up by a join.
COMMON_WORDS = 500_000
# Share of the word before in a word's probability; the word's own frequency has the rest.
PAIR_SHARE = 0.5

# Stands for the start and the end of a text among word hashes.
_EDGE = np.uint64(0x5851F42D4C957F2D)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training; a null id never is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def _tokens(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, with an edge after each text, and the texts' bounds."""
    words = find_words(data, texts, lower=True)
    bounds = words.bounds + np.arange(len(words.bounds))
    tokens = np.full(bounds[-1], _EDGE)
    inside = np.ones(len(tokens), dtype=bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = words.hashes()
    return tokens, bounds


def _before(tokens: np.ndarray) -> np.ndarray:
    """What stands before each token; before a text's first word stands the last text's edge."""
    return np.append(_EDGE, tokens)[:-1]


# Keys have 48 bits: enough to tell pairs apart, and sent in less room.
def _word_keys(tokens: np.ndarray) -> np.ndarray:
    return mix64(tokens) >> np.uint64(16)


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix64(mix64(before) + tokens) >> np.uint64(16)


def _scaled(hashes: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Numbers from 0 to ``n - 1``, in the order of the hashes' lower 32 bits."""
    return ((hashes & np.uint64(0xFFFFFFFF)) * np.asarray(n, dtype=np.uint64)) >> np.uint64(32)


def _groups(tokens: np.ndarray, groups: int) -> np.ndarray:
    return _scaled(tokens, groups).astype(np.int64)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def _packed(values: np.ndarray) -> bytes:
    """Numbers grouped by significance of their bytes, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def count_words(texts: DataFrame) -> DataFrame:
    """``(value, n)``: how often each token, by hash, occurs in the texts not held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, data, texts in text_slices(batch.column(0), SLICE_BYTES):
                held.append(np.unique(_tokens(data, texts)[0], return_counts=True))
                if sum(len(v) for v, _ in held) > SEGMENT_TOKENS:
                    yield rows(held)
                    held = []
        if held:
            yield rows(held)

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        values, n = _summed(*(np.concatenate(x) for x in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["value", "n"])

    counted = texts.where("NOT held_out").select("text").mapInArrow(run, "value long, n long")
    return counted.groupBy("value").agg(F.sum("n").alias("n"))


# The filter consists of parts: part g holds the words of group g, and part
# groups * (1 + a) + b the pairs of a word of group a and a following one of group b. Each part
# is cut into segments by key, so that tasks can fill them apart.
_BLOCKS = "block long, keys binary, counts binary"


def _blocks(parts: np.ndarray, keys: np.ndarray, n: np.ndarray, segments: int) -> Iterator[pa.RecordBatch]:
    """One row for each segment of each part: its different keys, packed, and their counts."""
    for part in np.unique(parts):
        some, counts = _summed(keys[parts == part], n[parts == part])
        cuts = np.searchsorted(_scaled(some >> np.uint64(16), segments), np.arange(segments + 1, dtype=np.uint64))
        for segment in np.flatnonzero(np.diff(cuts)):
            of = slice(cuts[segment], cuts[segment + 1])
            row = [int(part) * segments + int(segment)], [_packed(np.diff(some[of], prepend=np.uint64(0)))], [_packed(counts[of])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], names=["block", "keys", "counts"])


def fill_segment(block: pa.Table) -> pa.Table:
    """The bits of one segment, from the keys and counts that all tasks have for it."""
    keys = np.concatenate([np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in block["keys"]])
    keys, n = _summed(keys, np.concatenate([_unpacked(x, np.int64) for x in block["counts"]]))
    levels = count_levels(n)
    size = int(BITS_PER_ENTRY * levels.sum()) // 8 * 8 + 8
    bits = np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max()) + 1):
        some = keys[levels >= level]
        for probe in range(PROBES):
            bits[_slots(some, level, probe, size)] = True
    return pa.table({"block": block["block"][:1], "size": [size], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def fill_filter(texts: DataFrame, words: DataFrame, groups: int, segments: int) -> DataFrame:
    """``(block, size, bits)``: the filter over the words and the pairs of the texts not held out.
    A segment has as many bits as its contents need."""

    def place_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, data, texts in text_slices(batch.column(0), SLICE_BYTES):
                tokens, _ = _tokens(data, texts)
                before = _before(tokens)
                held.append((groups * (1 + _groups(before, groups)) + _groups(tokens, groups), _pair_keys(before, tokens)))
                if sum(len(k) for _, k in held) > SEGMENT_TOKENS:
                    yield from pair_blocks(held)
                    held = []
        if held:
            yield from pair_blocks(held)

    def pair_blocks(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        parts, keys = (np.concatenate(x) for x in zip(*held))
        return _blocks(parts, keys, np.ones(len(keys), dtype=np.int64), segments)

    def place_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(0).to_numpy().view(np.uint64)
            yield from _blocks(_groups(tokens, groups), _word_keys(tokens), batch.column(1).to_numpy(), segments)

    pairs = texts.where("NOT held_out").select("text").mapInArrow(place_pairs, _BLOCKS)
    placed = pairs.unionByName(words.select("value", "n").mapInArrow(place_words, _BLOCKS))
    return placed.groupBy("block").applyInArrow(fill_segment, "block long, size long, bits binary")


def count_levels(n: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(n)[1]


def _slots(keys: np.ndarray, level: int, probe: int, sizes: np.ndarray | int) -> np.ndarray:
    """The bit of a segment that one probe for one level looks at."""
    return _scaled(mix64(keys + (np.uint64(level * PROBES + probe) << np.uint64(48))), sizes).astype(np.int64)


# Bits of a part of the filter, and where each segment starts in them and how many it has.
Part = tuple[np.ndarray, np.ndarray, np.ndarray]


def read_part(filled: DataFrame, part: int, segments: int) -> Part:
    """One part of the filter, for sending it to the tasks."""
    rows = filled.where(F.col("block").between(part * segments, (part + 1) * segments - 1))
    sizes = np.zeros(segments, dtype=np.int64)
    for block, size in rows.select("block", "size").collect():
        sizes[block - part * segments] = size
    starts = np.cumsum(sizes) - sizes
    # An empty segment looks at a byte of its own, which stays 0.
    bits = np.zeros(int(sizes.sum()) // 8 + 1, dtype=np.uint8)
    starts[sizes == 0] = 8 * (len(bits) - 1)
    for block, some in rows.select("block", "bits").toLocalIterator():
        at = starts[block - part * segments] // 8
        bits[at : at + len(some)] = np.frombuffer(some, dtype=np.uint8)
    return bits, starts, sizes


def probe_counts(part: Part, keys: np.ndarray) -> np.ndarray:
    """Counts as the filter has them, by probing for one level after another; 0 if unknown."""
    bits, starts, sizes = part
    different, which = np.unique(keys, return_inverse=True)
    segments = _scaled(different >> np.uint64(16), len(sizes)).astype(np.int64)
    starts, sizes = starts[segments], sizes[segments]
    level = np.zeros(len(different), dtype=np.int64)
    alive = np.arange(len(different))
    for step in range(1, MAX_LEVEL):
        for probe in range(PROBES):
            at = starts[alive] + _slots(different[alive], step, probe, sizes[alive])
            alive = alive[(bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
        if not len(alive):
            break
        level[alive] = step
    # Level j stands for 2 ** (j - 1) up to the next power of two; their middle is taken.
    return np.where(level > 1, 1.5 * 2.0 ** (level - 1) - 0.5, level)[which]


def token_scores(seen: np.ndarray, before: np.ndarray, both: np.ndarray, total: int) -> np.ndarray:
    """log10 probability of tokens seen ``seen`` times, after ones seen ``before`` times, where
    ``both`` is how often they follow each other."""
    alone = (seen + 1) / total
    return np.log10(np.where(before > 0, PAIR_SHARE * np.minimum(both, before) / np.maximum(before, 1) + (1 - PAIR_SHARE) * alone, alone))


def filter_groups(pairs: int, words: int, most_bytes: int) -> int:
    """Into how many groups words must be dealt for each cell to take ``most_bytes`` at most, given
    upper bounds for the entries of pairs and of words."""
    groups = 1
    while groups < words + pairs and BITS_PER_ENTRY / 8 * (pairs / groups**2 + 2 * words / groups) > most_bytes:
        groups += 1
    return groups


def model_scores(texts: DataFrame, words: DataFrame, most_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(row, score)``: log10 probability of each text, learnt from those not held out."""
    entries = F.sum(F.floor(F.log2("n") + 1e-9) + 1)
    tokens, different, levels = (x or 0 for x in words.agg(F.sum("n"), F.count("*"), entries).first())
    # A pair seen n times has n entries at most, so all pairs have no more than there are tokens.
    groups = filter_groups(tokens, levels, most_bytes)
    segments = tokens // (SEGMENT_TOKENS * groups**2) + 1
    filled = staged(fill_filter(texts, words, groups, segments), "filter")

    def cell(a: int, b: int) -> DataFrame:
        of_pairs = groups * (1 + a) + b
        sent = texts.sparkSession.sparkContext.broadcast({p: read_part(filled, p, segments) for p in {a, b, of_pairs}})

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = sent.value
            for batch in batches:
                for at, data, bounds in text_slices(batch.column(1), SLICE_BYTES):
                    tokens, ends = _tokens(data, bounds)
                    before = _before(tokens)
                    mine = np.flatnonzero((_groups(before, groups) == a) & (_groups(tokens, groups) == b))
                    scores = np.zeros(len(tokens))
                    scores[mine] = token_scores(
                        probe_counts(parts[b], _word_keys(tokens[mine])),
                        probe_counts(parts[a], _word_keys(before[mine])),
                        probe_counts(parts[of_pairs], _pair_keys(before[mine], tokens[mine])),
                        total,
                    )
                    rows = batch.column(0).slice(at, len(bounds) - 1)
                    yield pa.RecordBatch.from_arrays([rows, pa.array(span_sums(scores, ends))], names=["row", "score"])

        scored = texts.select("row", "text").mapInArrow(run, "row long, score double")
        # With several cells, each is scored before the next one is sent.
        return scored if groups == 1 else staged(scored, "cell-scores")

    total = tokens + different + 1
    cells = reduce(DataFrame.unionByName, [cell(a, b) for a in range(groups) for b in range(groups)])
    return cells.groupBy("row").agg(F.sum("score").alias("score"))


def _common_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and counts of the most frequent words, and the least count among them."""
    histogram = words.groupBy("n").count().orderBy(F.desc("n"))
    least, held = 0, 0
    for n, count in ((r["n"], r["count"]) for r in histogram.toLocalIterator()):
        held += count
        if held > COMMON_WORDS:
            break
        least = n
    if not least:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), 1 << 62
    table = words.where(F.col("n") >= least).select("value", "n").toArrow()
    hashes = table["value"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table["n"].to_numpy()[order], least


def base_scores(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``row, doc_id, held_out, n_tokens, n_known, train_tokens, base_score`` from exact counts."""
    tokens, different = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    hashes, seen, least = _common_words(words)
    table = texts.sparkSession.sparkContext.broadcast((hashes, seen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = table.value
        for batch in batches:
            for at, data, bounds in text_slices(batch.column(3), SLICE_BYTES):
                words, of = _tokens(data, bounds)
                place = np.minimum(np.searchsorted(hashes, words), max(len(hashes) - 1, 0))
                common = hashes[place] == words if len(hashes) else np.zeros(len(words), dtype=bool)
                logs = np.zeros(len(words))
                logs[common] = np.log10(seen[place[common]] + 1)
                ends = pa.array(np.append(0, np.cumsum(span_sums(~common, of))).astype(np.int32))
                rare = pa.ListArray.from_arrays(ends, pa.array(words[~common].view(np.int64)))
                some = batch.slice(at, len(bounds) - 1).columns[:3]
                found = [pa.array(x) for x in (np.diff(of), span_sums(common, of), span_sums(logs, of))]
                yield pa.RecordBatch.from_arrays([*some, *found, rare], names=["row", "doc_id", "held_out", "n_tokens", "common", "logs", "rare"])

    kinds = "row long, doc_id long, held_out boolean, n_tokens long, common long, logs double, rare array<long>"
    scored = staged(texts.select("row", "doc_id", "held_out", "text").mapInArrow(run, kinds), "scored")
    rare = scored.select("row", F.explode("rare").alias("value")).join(words.where(F.col("n") < least), "value")
    rare = rare.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    none = F.lit(0)
    base = F.col("logs") + F.coalesce("more", none) - F.col("n_tokens") * F.log10(F.lit(float(tokens + different + 1)))
    return scored.join(rare, "row", "left").select(
        "row", "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("known", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
    )


def score_documents(docs: DataFrame, most_bytes: int = FILTER_BYTES) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each row.

    Trains on the documents that are not held out, and scores all. A null text counts as
    empty and has only its end; repeated rows are scored one by one; a null id is trained on.
    With nothing to train on, every token is unknown. Scores are log10 probabilities.
    ``most_bytes`` bounds what is sent to every task at once.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    texts = staged(texts, "texts")
    words = staged(count_words(texts), "word-counts")
    return base_scores(texts, words).join(model_scores(texts, words, most_bytes), "row").drop("row")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents of a dataset folder."""
    return score_documents(read_table(spark, root, "documents"))
