"""Query clusters: connected components of the bipartite query-URL click graph.

Nodes are distinct query texts and clicked URLs; every valid line is an edge.
Each query starts labelled with itself. A round sends labels from queries to
URLs and back, every node keeping the smallest label it sees; after the last
round every query holds the smallest query text of its component.

Queries are numbered in sort order first, so labels are 64-bit ids: a round is
two joins on the edge table and two keyed minimum aggregates on fixed-width
values, all partial (hash) aggregates, so a URL clicked from many queries (a
hot key) sends one minimum per task. The labels of URLs and queries are written as
tables in the shared folder and read back: the plan does not grow with the number of
rounds, a lost executor only repeats the current step, and adaptive execution can split
a hot key in the joins, which it does not where a join side is a fresh aggregate; the number of changed labels is
observed on that same write. Rounds continue until no label changes; labels only
decrease, so this ends after at most the component diameter in rounds, and
pointer jumping (a query adopting its label's label) makes it far fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logtally.plans import log_reports as lr
from logtally.plans import search_log as sl
from logtally.session import new_run_dir


def click_edges(clicks: DataFrame) -> DataFrame:
    """Distinct (query_text, click_url) edges of valid clicks."""
    return clicks.select(sl.query_text("query").alias("q"), F.col("click_url").alias("u")).distinct()


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_queries(edges: DataFrame, folder: str) -> DataFrame:
    """Each query with the smallest query of its component: q, label.

    ``folder`` receives the numbered queries, the edge table and one label table
    per round.
    """
    # Number the queries in sort order: after a range-partitioned sort, ids that
    # grow within each partition and with the partition index follow the order
    # of the texts, so the smallest id of a component is its smallest query.
    numbered = edges.select("q").distinct().orderBy("q").withColumn("qid", F.monotonically_increasing_id())
    queries = _written(numbered, f"{folder}/queries")
    links = _written(edges.join(queries, "q").select("qid", "u"), f"{folder}/edges")

    labels = queries.select("qid", F.col("qid").alias("label"))
    rounds = 0
    while True:
        url_labels = _written(
            links.join(labels, "qid").groupBy("u").agg(F.min("label").alias("label")), f"{folder}/url_labels_{rounds:04d}"
        )
        pulled = links.join(url_labels, "u").groupBy("qid").agg(F.min("label").alias("pulled"))
        step = labels.join(pulled, "qid", "left").select(
            "qid",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("pulled"), F.col("label"))).alias("new"),
        )
        # Pointer jumping: a label is itself a query of the same component, so a
        # query may adopt the label its label had. Distances to the smallest
        # query then shrink geometrically instead of by one edge per round.
        jump = labels.select(F.col("qid").alias("new"), F.col("label").alias("jump"))
        nxt = step.join(jump, "new", "left").select(
            "qid", "old", F.least(F.col("new"), F.coalesce(F.col("jump"), F.col("new"))).alias("label")
        )
        changes = Observation(f"label_changes_{rounds}")
        path = f"{folder}/labels_{rounds:04d}"
        counted = nxt.observe(changes, F.count_if(F.col("label") != F.col("old")).alias("changed"))
        labels = _written(counted.select("qid", "label"), path)
        rounds += 1
        if changes.get["changed"] == 0:
            break
    names = queries.select(F.col("qid").alias("label"), F.col("q").alias("label_q"))
    return labels.join(queries, "qid").join(names, "label").select("q", F.col("label_q").alias("label"))


def query_clusters(clicks: DataFrame, folder: str) -> DataFrame:
    """Per distinct query text: its cluster (smallest query text) and cluster size."""
    labels = _written(connected_queries(click_edges(clicks), folder), f"{folder}/clusters")
    sizes = _written(labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_queries")), f"{folder}/sizes")
    return labels.join(sizes, "label").select(
        F.col("q").alias("query_text"), F.col("label").alias("cluster"), "cluster_queries"
    )


def run_query_clusters(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per distinct query text: its cluster (smallest query text) and cluster size."""
    folder = folder or new_run_dir(spark, "query_clusters")
    return query_clusters(lr.clicks_of(spark, tables), folder)
