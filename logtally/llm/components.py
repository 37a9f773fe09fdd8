"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logtally.llm.storage import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id reachable from each linked id: id, component_id.

    ``links`` has the columns a and b and may hold either direction. Every round each
    id takes the smallest label among its neighbours and then the label of that label,
    so distances shrink geometrically. Links and labels are read from written tables:
    a lost executor repeats one round at most, and joins on an id with very many links
    are split at run time.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), f"{folder}/links"
    )
    labels = stored(
        both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component_id")),
        f"{folder}/labels_0",
    )
    step = 0
    while True:
        step += 1
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component_id").alias("near"))
        pulled = labels.join(near, "id").select("id", F.col("component_id").alias("old"), F.least("component_id", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("component_id").alias("jump"))
        changed = Observation()
        new = (
            pulled.join(jump, "label", "left")
            .select("id", "old", F.least("label", "jump").alias("component_id"))
            .observe(changed, F.count_if(F.col("old") != F.col("component_id")).alias("n"))
            .select("id", "component_id")
        )
        labels = stored(new, f"{folder}/labels_{step}")
        if not changed.get["n"]:
            return labels
