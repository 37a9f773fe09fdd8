"""Bursts: hours in which clearly more users than usual searched for a term, and the busiest minute of a user.

Every hour of a term is calm or raised. A raised hour expects twice the usual share of the
hour's users to search for the term, and every change from calm to raised has a price, so
that single hours of chance do not count. The cheapest sequence of states is wanted.

Hours without the term can only be raised in the middle of a burst, where their cost depends
on how many users there were. So a term is decided from the hours in which it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.plans.log_reports import click_seconds, clicks_of
from logtally.plans.search_log import PARSED_LOG_CTE, counted_terms, load, valid_clicks

TOLERANCE = 1e-9

BURSTS = "term string, burst_start timestamp, hours int, user_hours bigint, expected double"


def raised_runs(r: list[int], d: list[int], before: list[int], hour: list[int], usual: float, start_price: float) -> list[tuple[int, int]]:
    """First and last place of each burst in the hours in which a term occurs.

    ``r`` of the ``d`` users of an hour search for the term, and there are ``before`` users in all
    earlier hours. Costs are counted against an hour that stays calm.
    """
    absent = math.log((1 - usual) / (1 - 2 * usual))

    def better(a: tuple[float, int], b: tuple[float, int]) -> bool:
        return a[0] < b[0] - TOLERANCE or (a[0] <= b[0] + TOLERANCE and a[1] < b[1])

    # Cost and raised hours of the best way to be calm, or raised, after each hour.
    calm, raised = (0.0, 0), (math.inf, 0)
    goes_on, was_raised = [], []
    for k in range(len(r)):
        own = -r[k] * math.log(2) + (d[k] - r[k]) * absent
        new = (calm[0] + start_price + own, calm[1] + 1)
        ends_before = better(raised, calm)
        if ends_before:
            new = (raised[0] + start_price + own, raised[1] + 1)
        on = (math.inf, 0)
        if k:
            on = (raised[0] + (before[k] - before[k - 1] - d[k - 1]) * absent + own, raised[1] + hour[k] - hour[k - 1])
        goes_on.append(better(on, new))
        was_raised.append(ends_before)
        calm, raised = (raised if ends_before else calm), (on if goes_on[-1] else new)
    runs, k, last = [], len(r) - 1, None
    now = better(raised, calm)
    while k >= 0:
        if now:
            last = k if last is None else last
            if not goes_on[k]:
                runs.append((k, last))
                last, now = None, was_raised[k]
        else:
            now = was_raised[k]
        k -= 1
    return runs[::-1]


def term_bursts(clicks: DataFrame, pattern: str) -> DataFrame:
    """All bursts: term, burst_start, hours, user_hours (users in each hour, added up) and expected,
    what user_hours would usually be. A term that half of all users search for has none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                hour, r, d, before = ([h[c] for h in row["in_hour"]] for c in ("hour", "r", "d", "before"))
                usual = sum(r) / row["users"]
                if usual < 0.5:
                    for a, b in raised_runs(r, d, before, hour, usual, math.log(row["n_hours"])):
                        there = before[b] + d[b] - before[a]
                        out.append((row["term"], hour[a] * 3_600_000_000, hour[b] - hour[a] + 1, sum(r[a : b + 1]), usual * there))
            columns = list(zip(*out)) or [[]] * 5
            types = (pa.string(), pa.timestamp("us", "UTC"), pa.int32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["term", "burst_start", "hours", "user_hours", "expected"])

    ship_package(clicks.sparkSession)
    timed = clicks.withColumn("hour", F.floor(click_seconds(clicks) / 3600))
    # One row per hour of the log.
    users = timed.select("hour", "user_id").distinct().groupBy("hour").agg(F.count(F.lit(1)).alias("d"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    hours = users.select(
        "hour", "d", F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("before"), F.sum("d").over(every).alias("users"),
        (F.max("hour").over(every) - F.min("hour").over(every) + 1).alias("n_hours"),
    )
    searched = counted_terms(timed, pattern, ["hour", "user_id"]).select("term", "hour", "user_id").distinct().groupBy("term", "hour").agg(F.count(F.lit(1)).alias("r"))
    # A term has at most one entry for each hour of the log, however often it is searched.
    per_term = searched.join(hours, "hour").groupBy("term", "users", "n_hours").agg(
        F.sort_array(F.collect_list(F.struct("hour", "r", "d", "before"))).alias("in_hour")
    )
    return per_term.mapInArrow(find, BURSTS)


def user_click_bursts(clicks: DataFrame, span: int = 60) -> DataFrame:
    """The most clicks of each user within ``span`` seconds, to tell robots from people.

    user_id, clicks, peak_clicks and peak_start, the earliest start of so busy a span. Clicks of
    files whose path names no day have no time and are left out.

    A user's seconds are split into stretches of an hour, which also see the first seconds
    of the next one, so a robot with a large share of the log is spread over many tasks.
    """
    stretch_seconds = max(3600, span)
    seconds = clicks.select("user_id", click_seconds(clicks).alias("t")).where("t IS NOT NULL").groupBy("user_id", "t").agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("t") / stretch_seconds)
    seen_by = F.when(F.pmod("t", F.lit(stretch_seconds)) < span - 1, F.array(own, own - 1)).otherwise(F.array(own))
    ahead = Window.partitionBy("user_id", "stretch").orderBy("t").rangeBetween(0, span - 1)
    spans = seconds.withColumn("stretch", F.explode(seen_by)).withColumn("in_span", F.sum("n").over(ahead)).where(F.col("stretch") == own)
    best = F.max(F.struct("in_span", (-F.col("t")).alias("earlier")))
    return spans.groupBy("user_id").agg(F.sum("n").alias("clicks"), best.alias("best")).select(
        "user_id", "clicks", F.col("best.in_span").alias("peak_clicks"), F.timestamp_seconds(-F.col("best.earlier")).alias("peak_start")
    )


def run_term_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Bursts of all terms in the log of a folder."""
    raw, pattern = load(spark, tables)
    return term_bursts(valid_clicks(raw), pattern)


def run_user_click_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """The busiest minute of every user in the log of a folder."""
    return user_click_bursts(clicks_of(spark, tables))


USER_CLICK_BURSTS_SQL = PARSED_LOG_CTE + """
, timed AS (
    SELECT user_id, epoch(log_day + CAST(query_time AS TIME)) AS t FROM clicks
), spans AS (
    SELECT user_id, t, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n FROM timed
)
SELECT user_id, count(*) AS clicks, max(n) AS peak_clicks, make_timestamp(CAST(1000000 * arg_max(t, (n, -t)) AS BIGINT)) AS peak_start
FROM spans GROUP BY user_id
"""
