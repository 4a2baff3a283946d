"""Row-level operators: binding to a record layout, lookups, unions, top-k."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def conform_to_record(df: DataFrame, record: T.StructType) -> DataFrame:
    """Bind ``df`` to a record layout by field name, ignoring case.

    Fails when a record field has no input column (``DataFrame.to`` alone would fill it with
    NULL). Columns come out in record order and are cast to the record types where the cast
    is safe (for example ``bigint`` to ``double``); extra input columns are dropped.
    """
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in record.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"input lacks record field(s): {', '.join(missing)}")
    return df.to(record)


def label_from_lookup(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    rows: Sequence[tuple],
    schema: T.StructType | str,
) -> DataFrame:
    """Inner-join ``df`` to a small lookup given as local rows, on column ``key``.

    Rows of ``df`` whose key is NULL or absent from the lookup are left out; a key listed
    twice gives two rows. Rows given as an Arrow table have a size that Spark knows, so it is the
    lookup that it broadcasts.
    """
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(fields)
    arrow = to_arrow_schema(fields)
    table = pa.table([pa.array(values, field.type) for values, field in zip(columns, arrow)], schema=arrow)
    lookup = spark.createDataFrame(table, fields)
    return df.join(lookup, key, "inner")


def union_by_position(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Bag union matched by column position; duplicates are kept and nothing is shuffled."""
    out = first
    for other in others:
        out = out.union(other)
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Planned as a per-partition top-k followed by a
    merge of ``k`` rows per partition, never a full sort."""
    return df.orderBy(*order).limit(k)
