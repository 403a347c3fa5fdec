"""Connected components of a link table, by repeated joins.

Links and labels stay in Spark tables; every round is written to the shared folder, so a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinscore.storage import written


def smallest_reachable(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component): for every id in a link, the smallest id that links lead to.

    Each round gives every node the smallest label among its neighbours (minima are
    taken before the shuffle, so a node with very many links is no burden) and then
    follows labels one step further, which at least halves long chains' remaining
    depth. It ends when a round changes nothing.
    """
    pairs = links.select(F.col(a).alias("id"), F.col(b).alias("other"))
    both = written(pairs.union(pairs.select("other", "id")).distinct(), "components")
    labels = written(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "components")
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "other"), "other")
            .groupBy("id")
            .agg(F.min("component").alias("near"))
        )
        better = labels.join(near, "id").select("id", F.col("component").alias("was"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("jump"))
        moved = written(
            better.join(jump, "next", "left").select("id", "was", F.least("next", "jump").alias("component")), "components"
        )
        labels = moved.select("id", "component")
        if moved.where("component < was").isEmpty():
            return labels
