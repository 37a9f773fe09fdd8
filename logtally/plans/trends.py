"""Search behaviour over time: how users rephrase queries and which terms move.

Both reports build on the valid clicks and the segmented terms of
``search_log``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators import layout
from logtally.operators.ranking import top_k
from logtally.plans import log_reports as lr
from logtally.plans import search_log as sl


def query_reformulations(
    clicks: DataFrame, k: int = 20, gap_seconds: int = 1800, bucket_seconds: int = 3600
) -> DataFrame:
    """The k most frequent (from_query, to_query) steps within a user's sessions.

    A step is a click whose bracket-free query differs from that of the user's
    previous click, at most ``gap_seconds`` earlier (so both lie in one session).
    Clicks are ordered per (user, time bucket); the predecessor of a bucket's
    first click is the last click of the user's previous non-empty bucket, found
    through a summary with one row per (user, bucket). Columns: rank,
    from_query, to_query, steps.
    """
    rows = clicks.select(
        "user_id",
        sl.query_text("query").alias("q"),
        lr.click_seconds(clicks).alias("t"),
        "log_file",
        "line_no",
    ).withColumn("bucket", F.floor(F.col("t") / bucket_seconds))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("t", "log_file", "line_no")
    marked = rows.withColumn("prev_t", F.lag("t").over(in_bucket)).withColumn(
        "prev_q", F.lag("q").over(in_bucket)
    )
    last = marked.groupBy("user_id", "bucket").agg(
        F.max(F.struct("t", "log_file", "line_no", "q")).alias("last")
    )
    by_user = Window.partitionBy("user_id").orderBy("bucket")
    before = last.select(
        "user_id", "bucket", F.lag("last").over(by_user).alias("before")
    )
    joined = marked.join(before, ["user_id", "bucket"], "left")
    prev_t = F.coalesce(F.col("prev_t"), F.col("before.t"))
    prev_q = F.when(F.col("prev_t").isNotNull(), F.col("prev_q")).otherwise(F.col("before.q"))
    steps = joined.select(prev_t.alias("pt"), prev_q.alias("from_query"), "t", F.col("q").alias("to_query")).where(
        F.col("pt").isNotNull()
        & ((F.col("t") - F.col("pt")) <= gap_seconds)
        & (F.col("from_query") != F.col("to_query"))
    )
    counts = steps.groupBy("from_query", "to_query").agg(F.count(F.lit(1)).alias("steps"))
    return top_k(counts, k, [F.col("steps").desc(), F.col("from_query"), F.col("to_query")])


def term_trend_changes(terms: DataFrame, k: int = 20, days: int = 7) -> DataFrame:
    """Terms whose daily count rose or fell most against their trailing mean.

    For each term and log day, ``trailing_mean`` is the term's occurrences over
    the ``days`` previous calendar days divided by ``days`` (days without the
    term count as 0), and ``change`` is the day's count minus that mean. Every
    occurrence is also sent forward to the next ``days`` days, so a day on which
    a term vanished still gets a row. Only days with a full trailing window
    inside the log are ranked, and each term once per kind, with its largest change
    (the earliest of equals). Columns: kind ('rise' or 'fall'), rank, log_day,
    term, n, trailing_mean, change.
    """
    # The daily counts feed several branches; saving them once to the shared
    # folder keeps the log from being read and segmented again for each.
    daily = layout.checkpointed(terms.groupBy("log_day", "term").agg(F.count(F.lit(1)).alias("n")))
    first_day = daily.agg(F.min("log_day").alias("d0"))
    last_day = daily.agg(F.max("log_day").alias("d1"))
    ahead = daily.select(
        "term", "log_day", F.col("n").alias("past"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    ).select("term", F.date_add("log_day", F.col("ahead")).alias("log_day"), "past")
    today = daily.select("term", "log_day", "n", F.lit(0).cast("long").alias("past"))
    combined = today.unionByName(ahead.withColumn("n", F.lit(0).cast("long"))).groupBy("log_day", "term").agg(
        F.sum("n").cast("long").alias("n"), F.sum("past").cast("long").alias("past")
    )
    ranked_days = combined.where(
        (F.col("log_day") >= F.date_add(first_day.scalar(), days)) & (F.col("log_day") <= last_day.scalar())
    ).select(
        "log_day",
        "term",
        "n",
        (F.col("past") / days).alias("trailing_mean"),
        (F.col("n") - F.col("past") / days).alias("change"),
    )

    def of_each_term(change: Column) -> DataFrame:
        best = F.max_by(F.struct(*ranked_days.columns), F.struct(change, -F.unix_date("log_day"))).alias("best")
        return ranked_days.groupBy("term").agg(best).select("best.*")

    rises = top_k(of_each_term(F.col("change")), k, [F.col("change").desc(), F.col("log_day"), F.col("term")])
    falls = top_k(of_each_term(-F.col("change")), k, [F.col("change").asc(), F.col("log_day"), F.col("term")])
    return rises.select(F.lit("rise").alias("kind"), "*").unionByName(
        falls.select(F.lit("fall").alias("kind"), "*")
    )


def run_query_reformulations(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent (from_query, to_query) steps within a user's sessions."""
    return query_reformulations(lr.clicks_of(spark, tables))


def run_term_trend_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Terms whose daily count rose or fell most against their trailing mean."""
    return term_trend_changes(lr.terms_of(spark, tables, ["log_day"]))
