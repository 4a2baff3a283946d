"""Publishing DataFrames as file folders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairn.sources.files import AVRO_FORMAT


def write_folder(df: DataFrame, path: str, fmt: str = "parquet", *, mode: str = "overwrite") -> str:
    """Write ``df`` as a folder of ``fmt`` files (parquet, orc, avro, json, csv, text).

    ``mode='overwrite'`` replaces earlier output, so a rerun leaves exactly one copy; the
    write is committed as one job, so readers never see a half-written folder.
    """
    source = AVRO_FORMAT if fmt == "avro" else fmt
    df.write.mode(mode).format(source).save(path)
    return path
