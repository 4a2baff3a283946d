"""Statistics over features: ranks of categories and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.sinks.workspace import staged


def category_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each column's values, as text, ranked by descending frequency: ``(feature, label, idx)``.

    Indexes are doubles from 0; equal frequencies are ordered by the text ascending, and NULL
    has no index. Labels are sorted by ranges over all tasks, also those of one frequency; a rank is
    the label's place in its task plus the number of labels in the tasks before.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("label")) for c in cols])
    counts = df.select(F.inline(values)).where("label IS NOT NULL").groupBy("feature", "label").agg(F.count("*").alias("n"))
    order = ["feature", F.desc("n"), "label"]
    placed = counts.repartitionByRange(*order).sortWithinPartitions(*order).select("feature", "label", F.monotonically_increasing_id().alias("at"))
    # Stored, since the ranges of a second run could be others.
    placed = staged(placed.withColumn("task", F.shiftright("at", 33)), "category-places")
    tasks = placed.groupBy("feature", "task").agg(F.count("*").alias("labels"), F.min("at").alias("first"))
    earlier = Window.partitionBy("feature").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("feature", "task", (F.coalesce(F.sum("labels").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(tasks, ["feature", "task"]).select("feature", "label", (F.col("at") + F.col("shift")).cast("double").alias("idx"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric ``cols``: ``(feature_a, feature_b, corr)``.

    Rows with a NULL in any column are skipped. The diagonal is 1; any other correlation that
    is undefined (a constant column, fewer than two rows) is NaN. One aggregation sums all
    moments.
    """
    known = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    spread = {c: F.stddev_pop(c) for c in cols}
    found = {
        (a, b): F.coalesce(F.try_divide(F.covar_pop(a, b), spread[a] * spread[b]), F.lit(float("nan"))) for a, b in pairs
    }
    rows = [
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            (F.lit(1.0) if a == b else found.get((a, b), found.get((b, a)))).alias("corr"),
        )
        for a in cols
        for b in cols
    ]
    return known.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
