"""Student records: statistics, arrivals and key gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.sources.tables import read_table

# Gap finding joins 2**LEVEL_BITS neighbouring blocks at a time; the levels cover 64-bit ids.
LEVEL_BITS, LEVELS = 16, 4


def student_age_stats(students: DataFrame) -> DataFrame:
    """Row count and age statistics in one pass over the table."""
    return students.agg(
        F.count(F.lit(1)).alias("students"),
        F.count("age").alias("with_age"),
        F.coalesce(F.sum("age"), F.lit(0)).cast("long").alias("age_sum"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        (F.sum("age") / F.count("age")).cast("double").alias("age_mean"),
    )


def students_per_age(students: DataFrame) -> DataFrame:
    """Students of each age; a missing age is its own group."""
    return students.groupBy("age").agg(F.count(F.lit(1)).alias("students"))


def dedupe_student_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per arrival_id with the number of delivered copies."""
    return arrivals.groupBy("arrival_id").agg(
        F.any_value("name").alias("name"),
        F.any_value("age").alias("age"),
        F.any_value("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def id_gaps(ids: DataFrame, col: str = "id") -> DataFrame:
    """Runs of ids absent between the smallest and largest id.

    Every id starts as a block of its own. At each level, neighbouring blocks below one
    parent are compared and the room between them is a gap; then each parent becomes one
    block from its first to its last id. So no window orders more than 2**LEVEL_BITS
    blocks, whatever the number of ids. Columns: gap_from, gap_to, missing.
    """
    k = F.col(col).cast("long")
    blocks = ids.where(k.isNotNull()).groupBy(k.alias("block")).agg(F.min(k).alias("first"), F.max(k).alias("last"))
    gaps = []
    for level in range(1, LEVELS + 1):
        # The last parent holds negative and positive ids alike.
        parent = F.shiftright("block", LEVEL_BITS) if level < LEVELS else F.lit(0).cast("long")
        blocks = blocks.select(parent.alias("block"), "first", "last")
        following = F.lead("first").over(Window.partitionBy("block").orderBy("first"))
        gaps.append(blocks.select("last", following.alias("following")).where(F.col("following") - F.col("last") > 1))
        blocks = blocks.groupBy("block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return reduce(DataFrame.union, gaps).select(
        (F.col("last") + 1).alias("gap_from"),
        (F.col("following") - 1).alias("gap_to"),
        (F.col("following") - F.col("last") - 1).alias("missing"),
    )


def run_student_age_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and age statistics in one pass over the table."""
    return student_age_stats(read_table(spark, tables, "students"))


def run_students_per_age(spark: SparkSession, tables: str) -> DataFrame:
    """Students of each age; a missing age is its own group."""
    return students_per_age(read_table(spark, tables, "students"))


def run_dedupe_student_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """One row per arrival_id with the number of delivered copies."""
    return dedupe_student_arrivals(read_table(spark, tables, "student_arrivals"))


def run_student_id_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of ids absent between the smallest and largest id."""
    return id_gaps(read_table(spark, tables, "students"))


# --- The same results stated in DuckDB SQL, for the tests ------------------------

STUDENT_AGE_STATS_SQL = """
SELECT count(*) AS students, count(age) AS with_age, CAST(coalesce(sum(age), 0) AS BIGINT) AS age_sum,
       min(age) AS age_min, max(age) AS age_max, sum(age) / count(age) AS age_mean
FROM students
"""

STUDENTS_PER_AGE_SQL = "SELECT age, count(*) AS students FROM students GROUP BY age"

DEDUPED_ARRIVALS_SQL = """
SELECT arrival_id, any_value(name) AS name, any_value(age) AS age, any_value(received_at) AS received_at,
       count(*) AS copies
FROM student_arrivals GROUP BY arrival_id
"""

STUDENT_ID_GAPS_SQL = """
SELECT id + 1 AS gap_from, next_id - 1 AS gap_to, next_id - id - 1 AS missing
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM students)
WHERE next_id - id > 1
"""
