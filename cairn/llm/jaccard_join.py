"""Joining documents whose sets of word n-grams are similar, exactly.

Documents and n-grams form a sparse 0/1 matrix; the overlaps of all pairs of documents are its
product with its own transpose. Three bounds that follow from set sizes keep that product
small, and none of them loses a pair:

1. Equal sets are one row of the matrix, however many documents have them.
2. At similarity ``t`` a partner holds a share ``t`` of a document's n-grams. Counting, in
   blocks of columns, the n-grams that no other document has drops most documents.
3. Of the rest, two partners share one of their rarest ``1 - t`` n-grams. Rows connected by
   such n-grams form families, and overlaps are accumulated only inside a family, in blocks of
   rows and columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.components import component_labels
from cairn.llm.words import WINDOW, combine, find_words, mix64, text_slices, windows
from cairn.sinks.workspace import staged
from cairn.tables import read_table

SIMILAR_PERCENT = 80
# N-grams in one block of columns, which take about 50 times as many bytes while they are sorted,
# and rows in one block of a large family.
COLUMN_BLOCK = 2_000_000
ROW_BLOCK = 512
# A block of columns is set by text size; a word and its blank take about so many bytes.
WORD_BYTES = 6

_SHARED = 0xFFFF


def document_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct n-grams of texts, a slice at a time: position of the first text, set sizes,
    hashes of the n-grams (text by text) and a 64-bit fingerprint of each set.

    A text with fewer than ``WINDOW`` words has its whole word sequence as its only n-gram.
    """
    for at, data, texts in text_slices(column):
        words = find_words(data, texts, lower=True)
        hashes = words.hashes()
        first, grams = windows(words, hashes)
        owners = np.searchsorted(words.bounds, first, side="right") - 1
        short = [(i, combine(hashes[words.bounds[i] : words.bounds[i + 1]], n)[0]) for i, n in _short_texts(words.counts)]
        if short:
            owners = np.append(owners, [i for i, _ in short])
            grams = np.append(grams, np.array([h for _, h in short], dtype=np.uint64))
        order = np.lexsort((grams, owners))
        owners, grams = owners[order], grams[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
        owners, grams = owners[new], grams[new]
        sizes = np.bincount(owners, minlength=len(texts) - 1)
        sums = np.zeros(len(grams) + 1, dtype=np.uint64)
        np.cumsum(mix64(grams), out=sums[1:])
        ends = np.cumsum(sizes)
        prints = mix64(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
        yield at, sizes, grams, prints.astype(np.int64)


def _short_texts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    for i in np.flatnonzero((counts > 0) & (counts < WINDOW)):
        yield int(i), int(counts[i])


def _source_key() -> Column:
    """Names a document by its id and text, so that null and repeated ids do no harm."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def set_members(docs: DataFrame) -> DataFrame:
    """``(doc_id, key, n_shingles, row)``: set size and matrix row of each document. ``row`` is
    the set's fingerprint, null for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sizes, _, prints in document_sets(batch.column(2)):
                ids, keys = (batch.column(i).slice(at, len(sizes)) for i in (0, 1))
                rows = pa.array(prints, mask=sizes == 0)
                yield pa.RecordBatch.from_arrays(
                    [ids, keys, pa.array(sizes), rows], names=["doc_id", "key", "n_shingles", "row"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), _source_key().alias("key"), "text")
    return texts.mapInArrow(run, "doc_id long, key long, n_shingles long, row long")


def _column_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """The matrix cut into blocks of columns: ``(block, part, rows, owners, columns)``. ``part``
    numbers the part of the corpus, a few million n-grams, that the task cut at a time.

    ``columns`` holds ascending n-gram hashes, packed, and ``owners`` the position in ``rows``
    of each one's row. An n-gram found in several rows of a part of the corpus is sent once,
    marked as shared, so a frequent one takes no more room than a rare one.
    """

    def pack(part: int, rows: list[np.ndarray], sizes: list[np.ndarray], grams: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        every, size = np.concatenate(rows), np.concatenate(sizes)
        _, first = np.unique(every, return_index=True)
        kept = np.zeros(len(every), dtype=bool)
        kept[first] = True
        kept &= size > 0
        gram = np.concatenate(grams)[np.repeat(kept, size)]
        gram >>= np.uint64(16)
        every, size = every[kept], size[kept]
        if not len(gram):
            return
        order = np.argsort(gram)
        gram, owner = gram[order], np.repeat(np.arange(len(every), dtype=np.uint16), size)[order]
        start = np.ones(len(gram), dtype=bool)
        start[1:] = gram[1:] != gram[:-1]
        owner[np.append(~start[1:], False)] = _SHARED
        gram, owner = gram[start], owner[start]
        block = ((gram >> np.uint64(16)) * np.uint64(blocks)) >> np.uint64(32)
        edges = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(edges)):
            some, who = gram[edges[b] : edges[b + 1]], owner[edges[b] : edges[b + 1]]
            used, position = np.unique(who, return_inverse=True)
            # Differences have few significant bytes; grouped by significance they compress well.
            steps = np.diff(some, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
            names = np.where(used == _SHARED, 0, every[np.minimum(used, len(every) - 1)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(b)]), pa.array([part]), pa.array([names.tobytes()]),
                    pa.array([position.astype(np.uint16).tobytes()]), pa.array([steps]),
                ],
                names=["block", "part", "rows", "owners", "columns"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sizes, grams, held = [], [], [], 0
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, size, gram, prints in document_sets(batch.column(0)):
                if held and (held + len(gram) > COLUMN_BLOCK or sum(map(len, rows)) + len(size) >= _SHARED):
                    yield from pack(part, rows, sizes, grams)
                    part += 1
                    rows, sizes, grams, held = [], [], [], 0
                rows.append(prints)
                sizes.append(size)
                grams.append(gram)
                held += len(gram)
        if rows:
            yield from pack(part, rows, sizes, grams)

    return docs.select("text").mapInArrow(run, "block long, part long, rows binary, owners binary, columns binary")


def _own_columns(block: pa.Table) -> pa.Table:
    """How many n-grams of a block of columns each row has to itself: one packed list for each
    part of the corpus, so that the number of rows sent on does not grow with the blocks."""
    grams, rows, parts = [], [], []
    for i, (names, owners, columns) in enumerate(zip(*(block[c].to_pylist() for c in ("rows", "owners", "columns")))):
        steps = np.frombuffer(columns, dtype=np.uint8).reshape(8, -1).T
        grams.append(np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64))
        rows.append(np.frombuffer(names, dtype=np.int64)[np.frombuffer(owners, dtype=np.uint16)])
        parts.append(np.full(len(rows[-1]), i, dtype=np.int32))
    gram, row, part = np.concatenate(grams), np.concatenate(rows), np.concatenate(parts)
    order = np.argsort(gram)
    gram, row, part = gram[order], row[order], part[order]
    starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    alone = starts[(np.minimum.reduceat(row, starts) == np.maximum.reduceat(row, starts)) & (row[starts] != 0)]
    packed = []
    for i in range(block.num_rows):
        names, counts = np.unique(row[alone[part[alone] == i]], return_counts=True)
        packed.append((names.tobytes(), counts.astype(np.uint32).tobytes()))
    return pa.table({"part": block["part"], "rows": [r for r, _ in packed], "counts": [c for _, c in packed]})


def _sum_own(part: pa.Table) -> pa.Table:
    """The counts of one part of the corpus, summed over the blocks of columns."""
    rows = np.frombuffer(b"".join(part["rows"].to_pylist()), dtype=np.int64)
    counts = np.frombuffer(b"".join(part["counts"].to_pylist()), dtype=np.uint32)
    names, which = np.unique(rows, return_inverse=True)
    return pa.table({"row": names, "own": np.bincount(which, counts, minlength=len(names)).astype(np.int64)})


def possible_rows(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``(row, key)``: rows that share enough n-grams with others to have a partner, each with
    the key of one document that has it."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // (WORD_BYTES * COLUMN_BLOCK)) + 1
    own = _column_blocks(docs, blocks).groupBy("block").applyInArrow(_own_columns, "part long, rows binary, counts binary")
    own = own.groupBy("part").applyInArrow(_sum_own, "row long, own long")
    own = own.groupBy("row").agg(F.sum("own").alias("own"))
    rows = members.where("row IS NOT NULL").groupBy("row").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"))
    enough = 100 * (F.col("n") - F.coalesce("own", F.lit(0))) >= SIMILAR_PERCENT * F.col("n")
    return rows.join(own, "row", "left").where(enough).select("row", "key")


def row_sets(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``(row, grams)``: the n-grams of the given rows, as sorted arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sizes, grams, prints in document_sets(batch.column(0)):
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(prints), sets], names=["row", "grams"])

    chosen = docs.select(_source_key().alias("key"), "text").join(rows, "key").select("text")
    return chosen.mapInArrow(run, "row long, grams array<long>")


def row_families(sets: DataFrame) -> DataFrame:
    """``(row, family)`` for rows connected by n-grams among the rarest of both rows."""
    grams = sets.select("row", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1")
    found = grams.join(shared, "gram").groupBy("row").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("rows", "gram"))).alias("shared")
    )
    # A row's own n-grams are its rarest and come first.
    own = F.col("n") - F.size("shared")
    rarest = F.col("n") - F.ceil(F.col("n") * SIMILAR_PERCENT / 100) + 1
    keys = found.select("row", F.explode(F.slice("shared", 1, F.greatest(rarest - own, F.lit(0)).cast("int"))).alias("s"))
    keys = keys.select("row", F.col("s.gram").alias("gram"))
    hubs = keys.groupBy("gram").agg(F.min("row").alias("hub"))
    edges = keys.join(hubs, "gram").select(F.col("row").alias("a"), F.col("hub").alias("b"))
    labels = component_labels(edges)
    return labels.select(F.col("node").alias("row"), F.col("label").alias("family"))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Common n-grams of each left and right set, summed over blocks of columns."""
    columns, position = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [*map(len, left), *map(len, right)])
    order = np.argsort(position, kind="stable")
    row, position = row[order], position[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, len(columns), width):
        part = slice(*np.searchsorted(position, [at, at + width]))
        block = np.zeros((len(left) + len(right), min(width, len(columns) - at)), dtype=np.float32)
        block[row[part], position[part] - at] = 1
        total += block[: len(left)] @ block[len(left) :].T
    return total


def _links(part: pa.Table) -> pa.Table:
    """Edges that connect the similar rows of one pair of row blocks, a spanning forest."""
    family = part["family"].to_numpy()
    order = np.argsort(family, kind="stable")
    edges: list[tuple[np.ndarray, np.ndarray]] = []
    for rows in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
        some = part.take(pa.array(rows))
        name, block = some["row"].to_numpy(), some["at"].to_numpy()
        sets = [np.asarray(x) for x in some["grams"].combine_chunks().to_numpy(zero_copy_only=False)]
        size = np.array([len(x) for x in sets])
        left = np.flatnonzero(block == some["low"][0].as_py())
        right = np.flatnonzero(block == some["high"][0].as_py())
        if not len(left) or not len(right):
            continue
        both = _overlaps([sets[i] for i in left], [sets[i] for i in right])
        union = size[left][:, None] + size[right][None, :] - both
        a, b = np.nonzero(100 * both >= SIMILAR_PERCENT * union)
        a, b, label = left[a], right[b], np.arange(len(name))
        while True:
            least = label.copy()
            np.minimum.at(least, a, label[b])
            np.minimum.at(least, b, label[a])
            least = least[least]
            if (least == label).all():
                break
            label = least
        tied = np.flatnonzero(label != np.arange(len(name)))
        edges.append((name[tied], name[label[tied]]))
    a, b = (np.concatenate([e[i] for e in edges] or [np.empty(0, np.int64)]) for i in (0, 1))
    return pa.table({"a": a, "b": b})


# Sets whose sizes differ by more can't be similar; a little above 100 / SIMILAR_PERCENT.
SIZE_STEP = 1.26


def row_blocks(families: DataFrame) -> DataFrame:
    """``(family, level, first, blocks, low, high)``: how the rows of each family fall into blocks of
    about ``ROW_BLOCK``, from ``(row, family, level)``.

    A row's level is its set size on a scale of ``SIZE_STEP``, so similar rows are on the same level
    or on neighbouring ones. Each level has blocks of its own, numbered from ``first``; ``low`` to
    ``high`` are those that its rows are compared with. A family that fits into one block has one.
    """
    levels = families.groupBy("family", "level").agg(F.count("*").alias("n"))
    family = Window.partitionBy("family").orderBy("level")
    levels = levels.withColumn("whole", F.sum("n").over(Window.partitionBy("family")) <= ROW_BLOCK)
    levels = levels.withColumn("blocks", F.ceil(F.col("n") / ROW_BLOCK))
    levels = levels.withColumn("first", F.sum("blocks").over(family) - F.col("blocks"))
    ends = F.col("first") + F.col("blocks")
    low = F.when(F.lag("level").over(family) == F.col("level") - 1, F.lag("first").over(family))
    high = F.when(F.lead("level").over(family) == F.col("level") + 1, F.lead(ends).over(family))
    one = lambda value, otherwise: F.when(F.col("whole"), F.lit(value).cast("long")).otherwise(otherwise)
    return levels.select(
        "family", "level", "whole", one(0, F.col("first")).alias("first"), one(1, F.col("blocks")).alias("blocks"),
        one(0, F.coalesce(low, F.col("first"))).alias("low"),
        one(0, F.coalesce(high, ends) - 1).alias("high"),
    )


def similar_rows(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` between similar rows that connect all rows linked with one another.

    A family is cut into blocks by set size, and each pair of blocks that can hold similar rows is a
    group of its own; families that fit into one block share groups.
    """
    level = F.floor(F.log(F.size("grams")) / float(np.log(SIZE_STEP)))
    sized = families.join(sets.select("row", level.alias("level")), "row")
    blocks = staged(row_blocks(sized), "row-blocks")
    groups = families.count() // (4 * ROW_BLOCK) + 1
    placed = sets.withColumn("level", level).join(families, "row").join(blocks, ["family", "level"])
    placed = placed.withColumn("at", F.col("first") + F.pmod(F.xxhash64("row"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence("low", "high")))
    group = F.when(F.col("whole"), F.pmod(F.xxhash64("family"), F.lit(groups))).otherwise(F.col("family"))
    placed = placed.select(
        "row", "grams", "family", "at", "whole", group.alias("group"), F.least("at", "other").alias("low"), F.greatest("at", "other").alias("high"),
    )
    return placed.groupBy("whole", "group", "low", "high").applyInArrow(_links, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row for each row of ``docs``.

    Documents whose sets have a Jaccard similarity of 0.8 or more are linked; ``component_id``
    is the smallest ``doc_id`` that links reach. Null and blank texts have an empty set and no
    links; repeated rows and repeated ids are documents of their own; a null id names no
    component unless all of its documents lack one. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select("doc_id", "text")
    members = staged(set_members(docs), "set-members")
    # Written first, so that Spark knows its size and need not shuffle all texts to join it.
    possible = staged(possible_rows(docs, members), "possible-rows")
    sets = staged(row_sets(docs, possible), "row-sets")
    families = staged(row_families(sets), "row-families")
    labels = component_labels(similar_rows(sets, families))
    named = members.join(labels.withColumnRenamed("node", "row"), "row", "left")
    named = staged(named.withColumn("label", F.coalesce("label", "row")), "component-members")
    # Stored, so that Spark can split the join below at a large component.
    least = staged(named.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("least")), "component-names")
    return named.join(least, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each component stays, the
    one with the smallest id or, among rows with equal ids or none, the first. Rows without words
    have no duplicates."""
    # Stored, so that a row has the same number whenever it is read. The whole row goes into one
    # column, so that its own columns may have any names.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), whole), "numbered-documents")
    found = similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    found = found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = found.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias("row"))
    return rows.join(kept, "row", "left_semi").select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents of a dataset folder."""
    return similar_documents(read_table(spark, root, "documents"))
