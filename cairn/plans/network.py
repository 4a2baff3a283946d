"""The route network of the departures: how much weight each airport has in it, and how to get from
one to another.

An airport is a text that occurs as origin or destination, compared exactly. The network has one
edge for each pair of airports with flights between them, however many departures there are, so
what is iterated over stays small beside the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.plans.flights import departures
from cairn.sinks.workspace import staged

# Steps that Spark plans at a time; their result is stored before the next ones.
STEPS = 4


def airport_rank_of(df: DataFrame, damping: float = 0.85, tolerance: float = 0.0002) -> DataFrame:
    """``(airport, rank)``: the share of its time that a traveller spends at each airport who takes a
    random departure from where they are, or with probability ``1 - damping`` starts again at any
    airport. From an airport without departures they always start again. Ranks add up to 1 and lie
    within ``tolerance`` of the exact solution, relative to each.
    """
    flights = df.dropna(subset=["origin", "destination"]).groupBy("origin", "destination").agg(F.count("*").alias("flights"))
    share = F.col("flights") / F.sum("flights").over(Window.partitionBy("origin"))
    routes = staged(flights.withColumn("share", share), "airport-routes")

    # Weights solve w = 1 + damping * (shares of the weights of the airports before). Starting again
    # from airports without departures only scales them, so it is left to the last division.
    ends = routes.select(F.col("origin").alias("airport"), F.lit(0).alias("arrivals"))
    ends = ends.union(routes.select("destination", "flights"))
    airports = ends.groupBy("airport").agg(F.sum("arrivals").alias("arrivals"))
    # Most ranks follow the arrivals, so weights that do are a start close to the solution.
    total = airports.agg(F.count("*").alias("n"), F.sum("arrivals").alias("arrivals")).first()
    start = 1 + damping / (1 - damping) * total["n"] * F.col("arrivals") / F.lit(total["arrivals"] or 1)
    weights = staged(airports.select("airport", start.alias("weight")), "airport-weights")

    def step(before: DataFrame) -> DataFrame:
        along = routes.join(before, routes["origin"] == before["airport"])
        passed = along.select(F.col("destination").alias("airport"), (damping * F.col("share") * F.col("weight")).alias("weight"))
        again = airports_only.select("airport", F.lit(1.0).alias("weight"))
        return passed.unionByName(again).groupBy("airport").agg(F.sum("weight").alias("weight"))

    airports_only = weights.select("airport")
    shrinks = damping**STEPS
    change, stage = float("inf"), 0
    # What is left to change shrinks by the damping at least from step to step.
    while change * shrinks / (1 - shrinks) > tolerance:
        new = weights
        for _ in range(STEPS):
            new = step(new)
        moved = F.col("weight") - F.col("old")
        stage += 1
        # Between parts of the network that few flights connect, weights settle at just that pace.
        # Once the others have settled, such weights can be taken to where they are heading.
        ahead = moved * shrinks / (1 - shrinks) if stage == 2 else F.lit(0.0)
        new = new.join(weights.select("airport", F.col("weight").alias("old")), "airport").select(
            "airport", F.greatest(F.col("weight") + ahead, F.lit(1.0)).alias("weight"), F.abs(moved / F.col("weight")).alias("moved")
        )
        weights = staged(new, "airport-weights")
        change = weights.agg(F.max("moved")).first()[0] or 0
    every = weights.agg(F.sum("weight")).first()[0]
    return weights.select("airport", (F.col("weight") / F.lit(every)).alias("rank"))


def airport_rank(spark: SparkSession, root: str) -> DataFrame:
    return airport_rank_of(departures(spark, root))


def shortest_connections_of(df: DataFrame) -> DataFrame:
    """``(origin, destination, distance, legs)``: the length of the shortest chain of flights between
    every two airports that have one, and the fewest legs of a chain of that length.

    A leg is as long as the smallest distance given for its pair of airports; rows with a missing or
    negative distance are no legs. Chains grow by a leg at a time, and only those that became
    shorter are followed further, so there are as many steps as the longest result has legs.
    """
    legs = df.where("distance >= 0 AND origin <> destination").groupBy("origin", "destination")
    legs = staged(legs.agg(F.min("distance").cast("long").alias("distance")), "airport-legs")

    tasks = df.sparkSession.sparkContext.defaultParallelism

    def onward(paths: DataFrame, legs: DataFrame, *kept: str) -> DataFrame:
        """Chains with one more leg at their end."""
        leg = legs.select(F.col("origin").alias("_via"), F.col("destination").alias("_to"), F.col("distance").alias("_more"))
        # Few rows, each with much to do: they are dealt to all tasks, not merged into a few.
        longer = paths.repartition(tasks, "origin", "destination").join(leg, (F.col("destination") == F.col("_via")) & (F.col("origin") != F.col("_to")))
        return longer.select("origin", F.col("_to").alias("destination"), (F.col("distance") + F.col("_more")).alias("distance"), *kept)

    # A leg longer than two others in its place is in no shortest chain; in a dense network few are left.
    two = onward(legs, legs).groupBy("origin", "destination").agg(F.min("distance").alias("_two"))
    useful = legs.join(two, ["origin", "destination"], "left").where("_two IS NULL OR distance <= _two").drop("_two")
    useful = staged(useful, "airport-legs")

    best, step = F.min(F.struct("distance", "legs", "step")).alias("best"), 1
    paths = useful.withColumns({"legs": F.lit(1).cast("long"), "step": F.lit(1)})
    while not (changed := paths.where(F.col("step") == step)).isEmpty():
        step += 1
        longer = onward(changed, useful, "legs").withColumns({"legs": F.col("legs") + 1, "step": F.lit(step)})
        found = paths.unionByName(longer).groupBy("origin", "destination").agg(best)
        paths = staged(found.select("origin", "destination", "best.*"), "airport-paths")
    return paths.drop("step")


def shortest_connections(spark: SparkSession, root: str) -> DataFrame:
    return shortest_connections_of(departures(spark, root))
