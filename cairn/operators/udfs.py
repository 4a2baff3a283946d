"""User-function extension points: scalar functions for SQL, vectorised functions, and
record-level predicates and mappings.

These are the places where a caller's own Python code runs. Everything is Arrow-batched
(pandas) except :func:`cube_row`, the row-at-a-time form kept for comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Range of values whose cube fits a signed 64-bit integer: (-2,097,152) ** 3 == -(2 ** 63),
# 2,097,151 ** 3 < 2 ** 63 <= 2,097,152 ** 3.
CUBE_MIN, CUBE_MAX = -2_097_152, 2_097_151


def cube_row(x: int | None) -> int | None:
    """Cube of one value; NULL for NULL input and for cubes beyond the 64-bit range."""
    if x is None:
        return None
    cube = x * x * x
    return cube if -(2**63) <= cube < 2**63 else None


def cube_series(s: pd.Series) -> pd.Series:
    """Cube of every value of a batch, exact in 64-bit integers; NULL for NULL input and for
    values whose cube exceeds the 64-bit range."""
    values = s.astype("Int64")
    in_range = values.between(CUBE_MIN, CUBE_MAX).fillna(False).astype(bool)
    return (values.where(in_range) ** 3).astype("Int64")


cube_vectorised = F.pandas_udf(cube_series, returnType=T.LongType())


def register_cubed(spark: SparkSession, name: str = "cubed", *, vectorised: bool = True) -> str:
    """Register the cube function for SQL text as ``name`` (``bigint`` in, ``bigint`` out).

    The vectorised form moves Arrow batches between the JVM and Python; the row form
    pickles one value at a time and is an order of magnitude slower.
    """
    if vectorised:
        spark.udf.register(name, cube_vectorised)
    else:
        spark.udf.register(name, cube_row, T.LongType())
    return name


def filter_records(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep the records for which the caller's ``predicate`` holds.

    ``predicate`` receives a batch of whole records as a pandas DataFrame and returns one
    boolean per record. Runs in one pass over each partition; kept records are unchanged, also
    values that pandas can't hold exactly.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = batch.to_pandas()
            mask = pd.Series(predicate(records), index=records.index).fillna(False).astype(bool)
            yield batch.filter(pa.array(mask.to_numpy()))

    return df.mapInArrow(keep, schema=df.schema)


def map_records(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Map every batch of records through the caller's ``fn`` to records of ``schema``."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(apply, schema=schema)


def array_function(fn: Callable[[pa.Array], pa.Array], element_type: T.DataType) -> Callable[[Column], Column]:
    """Wrap a function of array elements as a column function.

    ``fn`` gets the elements of all arrays of a batch in one Arrow array and returns as many new
    ones; it runs once for a batch, not for each array. NULL arrays stay NULL.
    """

    @F.arrow_udf(T.ArrayType(element_type))
    def apply(arrays: pa.Array) -> pa.Array:
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(arrays), 0).cast(pa.int32()))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
        return pa.ListArray.from_arrays(offsets, fn(arrays.flatten()), mask=arrays.is_null())

    return apply
