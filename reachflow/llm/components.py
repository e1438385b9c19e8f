"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachflow.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): one row (id, component) per id, component being the smallest
    id reachable from it.

    In each round every id moves to the neighbour (or itself) that comes first in a
    random order drawn anew for the round. Moves keep connected ids connected, and
    links whose ends meet drop out, so the links left shrink by a constant factor a
    round whatever the shape of the groups. Ids are found by grouping and joining
    only, which splits an id with very many links over tasks. Null ids are ignored.
    """
    left = links.select("a", "b").filter("a is not null and b is not null").distinct()
    left = materialize(left, "links")
    ids = left.select(F.col("a").alias("id")).union(left.select("b")).distinct()
    labels = ids.withColumn("label", F.col("id"))
    turn = 0
    left = left.filter("a <> b")
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        order = F.struct(F.xxhash64("to", F.lit(turn)), "to")
        moves = (
            both.select(F.col("a").alias("label"), F.explode(F.array("a", "b")).alias("to"))
            .groupBy("label")
            .agg(F.min(order).alias("first"))
            .select("label", F.col("first.to").alias("to"))
        )
        moves = materialize(moves, "moves")
        labels = labels.join(moves, "label", "left").select("id", F.coalesce("to", "label").alias("label"))
        left = (
            left.join(moves.select(F.col("label").alias("a"), F.col("to").alias("new_a")), "a")
            .join(moves.select(F.col("label").alias("b"), F.col("to").alias("new_b")), "b")
            .filter("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
        left = materialize(left, "links")
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(smallest, "label").select("id", "component")
