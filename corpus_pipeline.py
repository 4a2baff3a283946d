"""From raw documents to token ids: the stages of preparing a training corpus, in order.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``root`` is the dataset folder
with the tables that a stage needs beside ``docs``. All but the last return documents with the
columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import jaccard_join, line_spread, mixing, piece_encoding, quality_rules
from cairn.sinks.workspace import staged
from cairn.tables import read_table


def _with_sizes(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality_rules.keep_good_documents(docs, read_table(spark, root, "labels"))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _with_sizes(line_spread.without_spread_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return jaccard_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _with_sizes(mixing.mixed_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return piece_encoding.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a dataset folder, each from the stored result before it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), f"stage-{name}")
    return STAGES[-1][1](spark, docs, root)
