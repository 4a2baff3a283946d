"""How likely each departure is to leave late, learnt from the other departures.

The model is a logistic regression on the two airports, the month, the hour and the distance. For
each airport its mean prediction comes close to the share of late departures it was trained on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import padded_text
from cairn.plans.flights import departures
from cairn.sinks.workspace import staged

FOLDS = 2
# The model starts from equal chances everywhere; an airport's own share of late departures weighs
# as much as that from about four times so many departures.
PRIOR = 10.0
FEATURES = ["_origin", "_destination", "_month", "_hour", "_miles"]


def with_features(df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``df`` with five text features, in which null and malformed values are a value of their own,
    and the fold of each row. Copies of a row, and all rows that look the same to the model, are in
    one fold."""
    packed = padded_text(F.col("date"), 8)
    part = lambda at: F.when(packed.rlike(r"^[0-9]{8}\z"), F.substring(packed, at, 2))
    features = {
        "_origin": F.col("origin"),
        "_destination": F.col("destination"),
        "_month": part(1),
        "_hour": part(5),
        # Two steps for each doubling of the distance.
        "_miles": F.floor(2 * F.log2(F.greatest("distance", F.lit(1)))).cast("string"),
    }
    fold = F.pmod(F.xxhash64("date", "distance", "origin", "destination"), F.lit(folds)).cast("int")
    return df.select("*", *(F.coalesce(value, F.lit("unknown")).alias(name) for name, value in features.items()), fold.alias("_fold"))


def train(cells: DataFrame, departures: float) -> PipelineModel:
    """Fit a model to ``cells``: the features, whether departures were late (``label``) and their
    number (``weight``), ``departures`` in all."""
    ids, vectors = [f"{x}_id" for x in FEATURES], [f"{x}_vector" for x in FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=FEATURES, outputCols=ids, handleInvalid="keep"),
            OneHotEncoder(inputCols=ids, outputCols=vectors, handleInvalid="keep"),
            VectorAssembler(inputCols=vectors, outputCol="_features"),
            LogisticRegression(
                featuresCol="_features", labelCol="label", weightCol="weight", probabilityCol="_chances",
                rawPredictionCol="_raw", predictionCol="_late", regParam=PRIOR / departures, standardization=False, maxIter=10,
            ),
        ]
    ).fit(cells)


def late_probabilities_of(df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Every departure with a known delay and ``late_probability``, the chance that its delay is above
    0 as predicted by a model that saw neither it nor its copies.

    Each fold's rows are scored by a model trained on the other folds. Training reads departures
    counted by features, so its passes are over far fewer rows than the table has. Where the other
    folds are empty, or all or none of their departures were late, that share is the prediction.
    Predictions are rounded to six digits, beyond which the order of summation shows.
    """
    known = with_features(df.where("delay IS NOT NULL"), folds)
    label = (F.col("delay") > 0).cast("double").alias("label")
    cells = staged(known.groupBy(*FEATURES, "_fold", label).agg(F.count("*").cast("double").alias("weight")), "departure-cells")
    late = {r["_fold"]: (r["late"], r["n"]) for r in cells.groupBy("_fold").agg(F.sum(F.col("label") * F.col("weight")).alias("late"), F.sum("weight").alias("n")).collect()}
    scored, chance = known, F.lit(None)
    for fold in range(folds):
        others = [x for k, x in late.items() if k != fold]
        seen = sum(x[1] for x in others)
        share = sum(x[0] for x in others) / max(seen, 1)
        name = f"_chance{fold}"
        if 0 < share < 1:
            passed = [*scored.columns]
            scored = train(cells.where(F.col("_fold") != fold), seen).transform(scored)
            scored = scored.select(*passed, vector_to_array("_chances")[1].alias(name))
        else:
            scored = scored.withColumn(name, F.lit(float(share)))
        chance = F.when(F.col("_fold") == fold, F.col(name)).otherwise(chance)
    return scored.select(*df.columns, F.round(chance, 6).alias("late_probability"))


def late_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return late_probabilities_of(departures(spark, root))
