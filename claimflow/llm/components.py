"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import stored


def connected(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); a component is named by its smallest id.

    Each round, every id takes the smallest name among its neighbours and itself, then the name that
    this name has taken, so that chains shorten by half. Rounds are stored; the loop ends when no name changes.
    """
    both = stored(edges.select("a", "b").unionAll(edges.select(F.col("b"), F.col("a"))).distinct()
                  .toDF("a", "b"), "links")
    names = stored(both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("b"), F.col("id")).alias("component")), "names")
    while True:
        seen = both.join(names, both.b == names.id).select(F.col("a").alias("id"), "component")
        nearest = names.unionAll(seen).groupBy("id").agg(F.min("component").alias("component"))
        jump = names.select(F.col("id").alias("via"), F.col("component").alias("next"))
        renamed = stored(nearest.join(jump, nearest.component == jump.via).select(
            "id", F.least("component", "next").alias("component")), "names")
        changed = renamed.join(names.withColumnRenamed("component", "old"), "id").filter("component != old")
        names = renamed
        if changed.isEmpty():
            return names
