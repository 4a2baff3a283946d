"""Removing lines that many sites share.

A line that stands on pages of many different sites is boilerplate: a licence, a menu, a
notice. The spread of every line is first estimated by a HyperLogLog sketch of its sites;
sketches of parts of the corpus merge, so a line of any frequency costs little to shuffle.
Lines whose estimate lies near the limit get an exact count before the decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sinks.workspace import staged
from cairn.tables import read_table

MIN_SITES = 10
# Shorter lines also repeat by chance, so they must be on twice as many sites.
SHORT_CHARS = 20
SKETCH_BITS = 10
# Estimates within this share of the limit are checked exactly; over three times the standard
# error of a sketch, 1.04 / sqrt(2 ** SKETCH_BITS).
MARGIN = 0.15

BLANKS = " \t\r\x0b\x0c"


def document_lines(docs: DataFrame, site: str) -> DataFrame:
    """``(row_key, doc_id, line_no, line, short, site)`` of every line that is not blank. ``row_key``
    names the document's id and text, ``line`` is a 64-bit hash of the line without outer blanks."""
    lines = docs.select(
        F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.col(site).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "_line"),
    )
    line = F.btrim("_line", F.lit(BLANKS))
    return lines.where(F.length(line) > 0).select(
        "row_key", "doc_id", "line_no", F.xxhash64(line).alias("line"), (F.length(line) < SHORT_CHARS).alias("short"), "site"
    )


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` and its ``first`` place, for the lines found on ``min_sites`` sites or more; short
    lines must be found on twice as many."""
    place = F.struct("doc_id", "row_key", "line_no")
    limit = F.when(F.col("short"), 2 * min_sites).otherwise(min_sites)
    spread = lines.groupBy("line", "short").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("about"), F.min(place).alias("first")
    )
    spread = staged(spread.where(F.col("about") >= limit * (1 - MARGIN)), "line-spread")
    near = spread.where(F.col("about") <= limit * (1 + MARGIN)).select("line")
    # Each site of a line once, so that a line on a third of all pages is no larger than others.
    sites = lines.select("line", "site").distinct()
    exact = sites.join(near, "line", "left_semi").groupBy("line").agg(F.count("site").alias("exact"))
    return spread.join(exact, "line", "left").where(F.coalesce("exact", "about") >= limit).select("line", "first")


def without_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines found on ``min_sites`` or more different sites, or on twice as many
    for lines under :data:`SHORT_CHARS` characters. Blanks around a line don't count.

    The first document with such a line, by ``doc_id``, keeps its first copy, so that a text
    copied to many sites survives once. Every row stays, if need be with an empty text; a null
    text stays null, a null site counts for no line, and other columns are untouched. Rows that
    repeat an id and its text are treated alike: all keep what the first of them keeps.
    """
    columns = docs.columns
    lines = staged(document_lines(docs, site), "document-lines")
    # Stored, so that Spark can split the join below at a line that many documents share.
    spread = staged(spread_lines(lines, min_sites), "spread-lines")
    first = (F.col("first.row_key") == F.col("row_key")) & (F.col("first.line_no") == F.col("line_no"))
    cuts = lines.join(spread, "line").where(~first).groupBy("row_key").agg(F.collect_set("line_no").alias("cut"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    rest = F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("cut", i))
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.array_join(rest, "\n"))
    return keyed.join(cuts, "row_key", "left").select(
        *[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in columns]
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a dataset folder without lines shared by many sources."""
    return without_spread_lines(read_table(spark, root, "documents"))
