"""What each of several document filters removes, alone and after others, in every order.

Documents are counted by the set of filters they fail. From these counts follows what any
coalition of filters removes; the differences between coalitions are the counts of each step of
each order. A filter's fair share of all removals (its Shapley value) is the solution of a least
squares problem over the coalitions, solved in fractions, so that the shares add up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import find_words, mix64, span_sums, text_slices
from cairn.sinks.workspace import staged
from cairn.tables import read_table

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKUP = b"#$%&*|"
# Short texts, few distinct words, many capitals, markup characters, repeated texts.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

_IS_MARKUP = np.zeros(256, dtype=bool)
_IS_MARKUP[list(MARKUP)] = True


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` players the weight of every coalition's value (coalitions are bit sets) in
    the player's Shapley value times ``n!``; all are whole numbers.

    Shares are fitted to the values of all coalitions by weighted least squares, under the
    condition that they add up to the value of all players. The normal equations have the same
    left side for any values, so they are solved once, for all coalitions at a time.
    """
    everyone = (1 << n) - 1
    inside = [[s >> i & 1 for i in range(n)] for s in range(everyone + 1)]
    size = [sum(x) for x in inside]
    kernel = [Fraction(n - 1, comb(n, k) * k * (n - k)) if 0 < k < n else Fraction(0) for k in size]
    # Unknowns: the n shares and the multiplier of the condition. Right side: one column for each coalition.
    rows = []
    for i in range(n):
        left = [sum(kernel[s] * x[i] * x[j] for s, x in enumerate(inside)) for j in range(n)]
        rows.append([*left, Fraction(1), *(kernel[s] * x[i] for s, x in enumerate(inside))])
    rows.append([*[Fraction(1)] * n, Fraction(0), *(Fraction(s == everyone) for s in range(everyone + 1))])
    for k in range(n + 1):
        pivot = next(i for i in range(k, n + 1) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n + 1):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k])]
    return [[int(x * factorial(n)) for x in row[n + 1 :]] for row in rows[:n]]


def text_failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, text_id, failed)``: the language of each document, a hash of its whole text
    and the bit set of the filters A to D that it fails. A null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, texts in text_slices(batch.column(3)):
                words = find_words(data, texts)
                owners = words.owners()
                _, first = np.unique(mix64(words.hashes() + owners.astype(np.uint64)), return_index=True)
                distinct = np.bincount(owners[first], minlength=len(texts) - 1)
                capitals = span_sums((data >= ord("A")) & (data <= ord("Z")), texts)
                letters = span_sums(data & 0xC0 != 0x80, texts)
                failed = (words.counts < MIN_WORDS) * 1
                failed |= (100 * distinct < MIN_DISTINCT_PERCENT * words.counts) * 2
                failed |= (100 * capitals > MAX_CAPITAL_PERCENT * letters) * 4
                failed |= (span_sums(_IS_MARKUP[data], texts) > 0) * 8
                kept = [batch.column(i).slice(at, len(failed)) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(failed, pa.int32())], names=["doc_id", "part", "text_id", "failed"])

    text = F.coalesce("text", F.lit(""))
    part = F.coalesce("lang", F.lit(""))
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), F.unhex(F.sha2(text, 256)).alias("text_id"), text.alias("text"))
    return chosen.mapInArrow(run, "doc_id long, part string, text_id binary, failed int")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents of each language by the bit set of filters they
    fail, and how many of them are labelled good or toxic. Counts of one set may be spread over
    several rows and add up.

    Filter E fails documents whose text a document with a smaller id has. A null id counts as the
    smallest; of rows that repeat an id and its text, one is the first and the others are its
    copies. Labels that disagree on a document count as good and as toxic if any says so.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = staged(text_failures(docs), "text-failures").join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # One document of each text is no copy; the others fail E. Counting both that way needs no join
    # with the copies, however many there are of one text.
    first = marked.groupBy("text_id").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")
    kinds = ["part", "failed", "good", "toxic"]
    every, first = (x.groupBy(kinds).agg(F.count("*").alias("n")) for x in (marked, first))
    copies = F.col("failed").bitwiseOR(F.lit(REPEATED)).alias("failed")
    rows = every.select("part", copies, "good", "toxic", "n").unionByName(
        first.select("part", "good", "toxic", F.inline(F.array(F.struct("failed", "n"), F.struct(copies, (-F.col("n")).alias("n")))))
    )
    return rows.select("part", "failed", "n", (F.col("good") * F.col("n")).alias("good"), (F.col("toxic") * F.col("n")).alias("toxic"))


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of ``filters`` and step, from :func:`failure_counts`.

    ``kept``: documents left after the step; ``removed``: those that it removes; ``redundant``: those
    that fail its filter but went earlier; ``unique_fails``: those that fail no other filter;
    ``good_lost``, ``toxic_lost``: labelled ones that it removes; ``shapley``: documents that its
    filter removes, summed over all orders. Orders grow with the factorial of the filters: use a few.
    """
    n = len(filters)
    everyone = (1 << n) - 1
    lost = lambda name: F.sum(F.when(F.col("failed").bitwiseAND(F.col("coalition")) != 0, F.col(name)).otherwise(0)).alias(name)
    sums = counts.groupBy("part", "failed").agg(*(F.sum(x).alias(x) for x in ("n", "good", "toxic")))
    removals = sums.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone)))).groupBy("part", "coalition").agg(
        F.sum("n").alias("total"), lost("n"), lost("good"), lost("toxic")
    )
    # Removals by coalition, in the order of their bit sets.
    table = removals.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("coalition", "total", "n", "good", "toxic"))).alias("v"))
    orders = ["".join(x) for x in permutations(filters)]
    steps = table.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    place = lambda letter: F.instr(F.lit(filters), letter) - 1
    earlier = F.split(F.substring("filter_order", F.lit(1), F.col("step") - 1), "")
    bits = F.aggregate(earlier, F.lit(0), lambda s, x: F.when(x == "", s).otherwise(s + F.pow(F.lit(2), place(x)).cast("int")))
    steps = steps.withColumn("i", place(F.substring("filter_order", F.col("step"), F.lit(1)))).withColumn("before", bits)
    steps = steps.withColumn("own", F.pow(F.lit(2), F.col("i")).cast("int"))
    value = lambda coalition, name="n": F.col("v")[coalition][name]
    after = F.col("before") + F.col("own")
    removed = lambda name="n": value(after, name) - value(F.col("before"), name)
    shares = F.zip_with("v", F.lit(shapley_weights(n))[F.col("i")], lambda v, weight: v["n"] * weight)
    return steps.select(
        "part",
        "filter_order",
        "step",
        (value(F.lit(0), "total") - value(after)).alias("kept"),
        removed().alias("removed"),
        (value(F.col("own")) - removed()).alias("redundant"),
        (value(F.lit(everyone)) - value(everyone - F.col("own"))).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        F.aggregate(shares, F.lit(0).cast("long"), lambda s, x: s + x).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit the filters over all documents of a dataset folder."""
    return audit_filters(failure_counts(read_table(spark, root, "documents"), read_table(spark, root, "labels")))
