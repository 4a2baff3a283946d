"""Mixing the documents of several sources to target weights.

The words of each source are laid end to end and cut into blocks of a fixed number of words.
The mix is a list of slots, each holding one block. A source fills as many slots as its
target asks for, and every slot falls into a uniformly drawn output shard, so the counts of a
source over the shards are one multinomial draw whose sum is exactly its target. Slot ``i`` of
a pass over a source takes block ``permutation(i)``; a new pass has a new permutation, so no
block is taken again before all others were. Everything is drawn by hashing, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sinks.workspace import staged
from cairn.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_BLANKS = r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
# Documents numbered by one task; a source of any size spreads over many such buckets.
BUCKET_ROWS = 10_000
# Slots listed in one array before they become rows.
SLOT_RUN = 4096
SHUFFLE_ROUNDS = 32
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets from ``(source, source_size)``: one row per source with ``source_no``, the rank
    by code point with null last, and ``target``, a double.

    Weights repeat in rank order and share the sum of all sizes. No target exceeds
    ``max_repeats`` times its source; what is cut there goes to the others by weight. So a
    target is the smaller of that limit and ``level * weight``, with one level for all, found
    by filling the sources with the lowest limit per weight first: cutting a source raises the
    level of the rest as long as its limit lies below that level, so the highest level counts.
    """
    ranked = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(max_repeats)
    by_limit = Window.orderBy(limit / weight, "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    filled = ranked.select(
        "*",
        weight.alias("_weight"),
        limit.alias("_limit"),
        # The level if just the sources before this one are at their limit.
        (
            (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / (F.sum(weight).over(every) - F.coalesce(F.sum(weight).over(before), F.lit(0)))
        ).alias("_level"),
    )
    level = F.max("_level").over(every)
    return filled.select(
        "source", "source_no", "source_size", F.least(F.col("_limit").cast("double"), level * F.col("_weight")).alias("target")
    )


def shuffled(index: Column, size: Column, key: Column, *, inverse: bool = False) -> Column:
    """A pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``.

    In each round ``index`` and a partner swap places or not, as a hash of the pair decides.
    A round undoes itself, so the inverse runs the rounds backwards.
    """
    rounds = [F.lit(SHUFFLE_ROUNDS), F.lit(1)] if inverse else [F.lit(1), F.lit(SHUFFLE_ROUNDS)]

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), size) - x, size)
        return F.when(F.xxhash64(key, r, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(*rounds), index.cast("long"), swap)


def pack_sources(docs: DataFrame, rows: int, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``_words`` given, plus ``_start``, the words before a document in its
    source, and ``source_no``, ``source_size`` and ``target`` of the source.

    ``rows`` is the number of documents; it sets into how many buckets a source is split.
    """
    buckets = max(rows // BUCKET_ROWS, 1)
    bucketed = docs.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "_words"), F.lit(buckets)))
    parts = bucketed.groupBy("source", "_bucket").agg(F.sum("_words").alias("_part"))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_part").over(before), F.lit(0)))
    sizes = parts.groupBy("source").agg(F.sum("_part").alias("source_size"))
    targets = source_targets(sizes, max_repeats=max_repeats)
    parts = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    parts = parts.select(
        F.col("p.source").alias("_source"), F.col("_bucket").alias("_part_bucket"), "_before", "source_no", "source_size", "target"
    )
    inside = (
        Window.partitionBy("source", "_bucket")
        .orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id", "_words")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = bucketed.withColumn("_inside", F.coalesce(F.sum("_words").over(inside), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_part_bucket"))
    return (
        placed.join(parts, same)
        .withColumn("_start", F.col("_before") + F.col("_inside"))
        .drop("_bucket", "_part_bucket", "_before", "_inside", "_source")
    )


def mix_slots(packed: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The slots of the mix: ``(source_no, pass, block, words, shard, position)``.

    ``words`` is how many words of the block are taken: all, but for the last slot of a
    source, which ends where the target is reached. ``position`` orders the slots of a shard.
    """
    sources = packed.where("source_size > 0").select("source_no", "source_size", "target").distinct()
    size, block = F.col("source_size"), F.lit(block_words)
    sources = sources.select(
        "source_no",
        F.ceil(size / block).alias("_blocks"),
        (size - (F.ceil(size / block) - 1) * block).alias("_short"),
        F.expr("CAST(round(target) AS BIGINT) DIV source_size").alias("_passes"),
        (F.round("target").cast("long") % size).alias("_rest"),
    )
    key = F.xxhash64(F.lit(SEED), "source_no", "_passes")
    # The last block of a source is short; where it falls in the last pass moves that pass's end.
    sources = sources.withColumn("_short_at", shuffled(F.col("_blocks") - 1, F.col("_blocks"), key, inverse=True))
    plain, shifted = F.ceil(F.col("_rest") / block), F.ceil((F.col("_rest") + block - F.col("_short")) / block)
    sources = sources.withColumn("_last", F.when(plain <= F.col("_short_at"), plain).otherwise(shifted))
    sources = sources.withColumn("_last", F.when(F.col("_rest") == 0, F.lit(0)).otherwise(F.col("_last")))
    sources = sources.withColumn("_slots", F.col("_passes") * F.col("_blocks") + F.col("_last")).where("_slots > 0")
    shards = F.ceil(F.sum("_slots").over(Window.partitionBy()) / shard_slots)
    runs = sources.withColumn("_shards", shards).withColumn(
        "_run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_slots") - 1) / SLOT_RUN)))
    )
    first = F.col("_run") * SLOT_RUN
    slots = runs.repartition("source_no", "_run").withColumn(
        "_slot", F.explode(F.sequence(first, F.least(first + SLOT_RUN, F.col("_slots")) - 1))
    )
    slots = slots.withColumn("pass", F.expr("_slot DIV _blocks")).withColumn("_i", F.col("_slot") % F.col("_blocks"))
    slots = slots.withColumn("block", shuffled(F.col("_i"), F.col("_blocks"), F.xxhash64(F.lit(SEED), "source_no", "pass")))
    full = F.when(F.col("block") == F.col("_blocks") - 1, F.col("_short")).otherwise(block)
    used = F.col("_i") * block - F.when(F.col("_i") > F.col("_short_at"), block - F.col("_short")).otherwise(0)
    words = F.when(F.col("pass") == F.col("_passes"), F.least(full, F.col("_rest") - used)).otherwise(full)
    draw = F.xxhash64(F.lit(SEED + 1), "source_no", "_slot")
    return slots.select(
        "source_no", "pass", "block", words.alias("words"), F.pmod(draw, F.col("_shards")).alias("shard"),
        F.xxhash64(draw).alias("position"),
    )


def mix_spans(packed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as spans of documents, by joining slots with the blocks' parts on the block
    number: ``source_no`` and ``_start`` of the document, the slot's ``shard``, ``position``
    and ``pass``, ``first_word`` in the document and ``n_words``."""
    start, size = F.col("_start"), F.col("_words")
    blocks = F.sequence(F.expr(f"_start DIV {block_words}"), F.expr(f"(_start + _words - 1) DIV {block_words}"))
    parts = packed.where("_words > 0").select("source_no", "_start", "_words", F.explode(blocks).alias("block"))
    at = F.col("block") * block_words
    parts = parts.select(
        "source_no", "block", "_start",
        F.greatest(at - start, F.lit(0)).alias("first_word"),
        F.greatest(start - at, F.lit(0)).alias("_offset"),
        (F.least(start + size, at + block_words) - F.greatest(start, at)).alias("_part_words"),
    )
    joined = parts.join(slots, ["source_no", "block"])
    taken = F.least(F.col("_part_words"), F.col("words") - F.col("_offset"))
    return joined.where(taken > 0).select(
        "source_no", "_start", "shard", "position", "pass", "first_word", taken.alias("n_words")
    )


def mixed_words(docs: DataFrame) -> DataFrame:
    """How the mix uses each document: ``doc_id, size, source_size, target, taken`` (longs,
    ``target`` a double), one row for each row of ``docs``.

    A null text has size 0; null is a source of its own; repeated rows are mixed one by one;
    other columns are ignored. No document is taken more than ``MAX_REPEATS`` times.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("_words")), "mix-sizes")
    packed = staged(pack_sources(sized, sized.count()), "mix-packed")
    spans = mix_spans(packed, mix_slots(packed))
    taken = spans.groupBy("source_no", "_start").agg(F.sum("n_words").alias("taken"))
    # Documents without words share the start of the next one, and take nothing.
    start = F.when(F.col("_words") > 0, F.col("_start"))
    joined = packed.withColumn("_start", start).join(taken, ["source_no", "_start"], "left")
    return joined.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("_words").alias("size"),
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row for each pass that takes a
    document, with the part of ``text`` that it takes.

    A document that a pass takes whole keeps its text as it is; otherwise the parts taken
    follow one another in their old order. Documents without words have no place in a mix.
    """
    columns = docs.columns
    names = {name: f"_doc_{i}" for i, name in enumerate(columns) if name not in ("doc_id", "source", "text")}
    sized = docs.withColumnsRenamed(names).withColumn("_words", word_count(F.col("text")))
    packed = staged(pack_sources(sized, docs.count()), "mix-documents")
    spans = mix_spans(packed, mix_slots(packed)).groupBy("source_no", "_start", "pass").agg(
        F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("_spans"), F.sum("n_words").alias("_taken")
    )
    pieces = F.regexp_extract_all("text", F.lit(WORD_AND_BLANKS), F.lit(1))
    parts = F.transform(
        "_spans", lambda s: F.array_join(F.slice(pieces, (s["first_word"] + 1).cast("int"), s["n_words"].cast("int")), "")
    )
    text = F.when(F.col("_taken") == F.col("_words"), F.col("text")).otherwise(F.array_join(parts, ""))
    mixed = packed.where("_words > 0").join(spans, ["source_no", "_start"]).withColumn("text", text)
    return mixed.select(*[F.col(names.get(name, name)).alias(name) for name in columns])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Use of each document of a dataset folder in a mix of its sources."""
    return mixed_words(read_table(spark, root, "documents"))
