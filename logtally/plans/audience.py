"""Who comes back, and how fast people go on after a click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.plans.log_reports import click_seconds, clicks_of
from logtally.plans.search_log import PARSED_LOG_CTE, query_text
from logtally.session import new_run_dir

#: Sketches keep 2**13 hashes: exact up to so many users, and within 5 % beyond that, at
#: more than four standard errors.
SKETCH_LG_K = 13


def user_retention(clicks: DataFrame) -> DataFrame:
    """For the users first seen on each log day, how many are active on it and on each later day.

    first_day, log_day, users and share (of all users with that first day).
    """
    active = clicks.select("user_id", "log_day").distinct()
    first = active.groupBy("user_id").agg(F.min("log_day").alias("first_day"))
    users = active.join(first, "user_id").groupBy("first_day", "log_day").agg(F.count(F.lit(1)).alias("users"))
    # On their first day all of them are active.
    all_ = F.max(F.when(F.col("log_day") == F.col("first_day"), F.col("users"))).over(Window.partitionBy("first_day"))
    return users.select("first_day", "log_day", "users", (F.col("users") / all_).alias("share"))


def store_daily_users(clicks: DataFrame, path: str) -> DataFrame:
    """Write one small summary of its users for each log day: log_day, users (a theta sketch)."""
    clicks.groupBy("log_day").agg(F.theta_sketch_agg("user_id", SKETCH_LG_K).alias("users")).write.mode("error").parquet(path)
    return clicks.sparkSession.read.schema("log_day date, users binary").parquet(path)


def returning_users_by_period(daily: DataFrame) -> DataFrame:
    """Users of every period of log days, and those of them who had searched before it.

    ``daily`` comes from ``store_daily_users``; the log itself is not read again. Returns
    first_day, last_day, users_estimate and returning_estimate for each pair of days there are.
    """
    by_day = Window.orderBy("log_day")
    # These windows see one row per log day.
    before = daily.select(
        F.col("log_day").alias("first_day"), (F.row_number().over(by_day) > 1).alias("has_history"),
        F.theta_union_agg("users", SKETCH_LG_K).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    starts = F.collect_list("log_day").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    # A period grows day by day, so each day is merged once for each first day.
    growing = Window.partitionBy("first_day").orderBy("log_day").rowsBetween(Window.unboundedPreceding, 0)
    periods = daily.withColumn("starts", starts).select("log_day", "users", F.explode("starts").alias("first_day")).select(
        "first_day", F.col("log_day").alias("last_day"), F.theta_union_agg("users", SKETCH_LG_K).over(growing).alias("users")
    )
    returning = F.theta_sketch_estimate(F.theta_intersection("users", "before"))
    return periods.join(before, "first_day").select(
        "first_day", "last_day", F.theta_sketch_estimate("users").alias("users_estimate"),
        F.when(F.col("has_history"), returning).otherwise(F.lit(0).cast("long")).alias("returning_estimate"),
    )


def first_click_latency(clicks: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How long people stay with a query: the time from the first click on it to the next click.

    query_text, users, followed (those whose session goes on) and median_seconds. Only a
    user's first click on a query counts, and the next click is one at a later time, on any
    query, at most ``gap_seconds`` away.

    A user's clicks are split into stretches as long as that gap, and the first one of a
    stretch also closes the stretch before it. So a very active user is spread over many tasks.
    """
    rows = clicks.select("user_id", query_text("query").alias("query_text"), click_seconds(clicks).alias("t"))
    stretch = F.floor(F.col("t") / gap_seconds)
    times = rows.select("user_id", "t", stretch.alias("stretch")).distinct()
    closing = times.groupBy("user_id", "stretch").agg(F.min("t").alias("t")).select("user_id", "t", F.col("stretch") - 1)
    later = F.lead("t").over(Window.partitionBy("user_id", "stretch").orderBy("t"))
    # The closing time of a stretch has no later one there, its own row in the next stretch has.
    followed = times.union(closing).select("user_id", "t", (later - F.col("t")).alias("wait")).filter(F.col("wait") <= gap_seconds)
    first = rows.groupBy("user_id", "query_text").agg(F.min("t").alias("t"))
    return first.join(followed, ["user_id", "t"], "left").groupBy("query_text").agg(
        F.count(F.lit(1)).alias("users"), F.count("wait").alias("followed"), F.median("wait").alias("median_seconds")
    )


def run_user_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Retention of the users of a folder by their first log day."""
    return user_retention(clicks_of(spark, tables))


def run_returning_users_by_period(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Users and returning users of every period of the log of a folder."""
    return returning_users_by_period(store_daily_users(clicks_of(spark, tables), path or new_run_dir(spark, "daily_users")))


def run_first_click_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Median time to the next click for every query of a folder."""
    return first_click_latency(clicks_of(spark, tables))


USER_RETENTION_SQL = PARSED_LOG_CTE + """
, active AS (SELECT DISTINCT user_id, log_day FROM clicks),
seen AS (SELECT user_id, min(log_day) AS first_day FROM active GROUP BY user_id)
SELECT first_day, log_day, count(*) AS users,
       count(*) / (SELECT count(*) FROM seen s WHERE s.first_day = seen.first_day) AS share
FROM active JOIN seen USING (user_id) GROUP BY first_day, log_day
"""

FIRST_CLICK_LATENCY_SQL = PARSED_LOG_CTE + """
, timed AS (
    SELECT user_id, translate(query, '[]', '') AS query_text, epoch(log_day + CAST(query_time AS TIME)) AS t FROM clicks
), times AS (
    SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) - t AS wait FROM (SELECT DISTINCT user_id, t FROM timed)
), firsts AS (
    SELECT user_id, query_text, min(t) AS t FROM timed GROUP BY user_id, query_text
)
SELECT query_text, count(*) AS users, count(*) FILTER (wait <= 1800) AS followed,
       median(wait) FILTER (wait <= 1800) AS median_seconds
FROM firsts JOIN times USING (user_id, t) GROUP BY query_text
"""
