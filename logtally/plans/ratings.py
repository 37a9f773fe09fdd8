"""Movie ratings: global folds, per-movie statistics and the current-rating table.

Every row counts unless a function says it uses current ratings. The current
rating of a (user_id, movie_id) pair is its row with the largest epoch_seconds,
ties going to the largest rating; taking that maximum is associative,
commutative and idempotent, so merging batches in any order or replaying one
gives the same table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import aggregates as agg
from logtally.operators.ranking import top_k
from logtally.session import child_folders, new_run_dir
from logtally.sources.tables import read_table

CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "epoch_seconds"]


def ratings_sum(ratings: DataFrame) -> DataFrame:
    """Sum of all ratings as a double, 0.0 on an empty table: ``total``."""
    return agg.sum_all(ratings, "rating")


def latest_rating_time(ratings: DataFrame) -> DataFrame:
    """The largest epoch_seconds, NULL on an empty table: ``latest``."""
    return agg.reduce_all(ratings, F.max("epoch_seconds"), "latest")


def rating_rows_fold(ratings: DataFrame) -> DataFrame:
    """The row count by a fold with zero 0: ``rows``."""
    return agg.fold_all(ratings, F.count(F.lit(1)), 0, "rows")


def ratings_mean(ratings: DataFrame) -> DataFrame:
    """Row count, rating total and mean, from partial sums merged at the end."""
    parts = agg.aggregate_all(
        ratings,
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("total"),
    )
    return parts.select(
        "n", "total", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean")
    )


def user_movie_lists(ratings: DataFrame) -> DataFrame:
    """Every movie id each user rated, ascending with repeats, and the list length."""
    lists = agg.group_values(ratings, ["user_id"], "movie_id", "movie_ids")
    return lists.select("user_id", "movie_ids", F.size("movie_ids").cast("long").alias("n"))


def movie_rating_sums(ratings: DataFrame) -> DataFrame:
    """Per movie: rating rows and the sum of their ratings."""
    return agg.aggregate_by_key(
        ratings,
        ["movie_id"],
        F.count(F.lit(1)).alias("ratings"),
        F.sum("rating").cast("double").alias("rating_sum"),
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rows, mean, lowest and highest rating."""
    return agg.aggregate_by_key(
        ratings,
        ["movie_id"],
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value and their share of all rows.

    The total is a scalar subquery over the per-value counts: computed once from
    them and inlined as a value, with no join and no second pass over the rows.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("all_rows"))
    return counts.select("rating", "rows", (F.col("rows") / total.scalar()).alias("share"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each (user_id, movie_id) pair's current rating and its epoch_seconds."""
    best = F.max(F.struct("epoch_seconds", "rating")).alias("_best")
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(best)
        .select("user_id", "movie_id", "_best.rating", "_best.epoch_seconds")
    )


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current table after merging a batch of rating rows into it."""
    return current_ratings(current.select(*CURRENT_COLUMNS).unionByName(batch.select(*CURRENT_COLUMNS)))


class CurrentRatingStore:
    """The current-rating table kept as batch folders below one folder.

    ``upsert`` writes only the batch's own current rows, as a new numbered
    folder that becomes visible once complete (unfinished folders are skipped,
    never reused or removed); the table is the merge of all
    folders under the latest-rating rule, so an upsert costs the size of its
    batch, and replaying a batch or merging in another order gives the same
    table. ``compact`` merges everything into one folder; readers then skip the
    folders it covers.
    """

    SCHEMA = "user_id bigint, movie_id bigint, rating double, epoch_seconds bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _complete(self, prefix: str) -> list[int]:
        pattern = re.compile(prefix + r"=(\d+)")
        entries = child_folders(self.spark, self.folder)
        return sorted(int(m.group(1)) for n, done in entries if done and (m := pattern.fullmatch(n)))

    def batches(self) -> list[int]:
        return self._complete("batch")

    def _all_numbers(self, prefix: str) -> list[int]:
        pattern = re.compile(prefix + r"=(\d+)")
        entries = child_folders(self.spark, self.folder)
        return sorted(int(m.group(1)) for n, _ in entries if (m := pattern.fullmatch(n)))

    def read(self) -> DataFrame:
        """The current table: the newest compaction merged with later batches."""
        compacted = self._complete("compacted")
        base_upto = compacted[-1] if compacted else 0
        paths = [f"{self.folder}/batch={b:09d}" for b in self.batches() if b > base_upto]
        if compacted:
            paths.append(f"{self.folder}/compacted={base_upto:09d}")
        if not paths:
            return self.spark.createDataFrame([], self.SCHEMA)
        return current_ratings(self.spark.read.schema(self.SCHEMA).parquet(*paths))

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Store a batch's current rows as the next batch folder; return the table."""
        # Numbers of unfinished folders are skipped too, so no folder is reused.
        used = self._all_numbers("batch")
        nxt = (used[-1] + 1) if used else 1
        current_ratings(batch.select(*CURRENT_COLUMNS)).write.mode("error").parquet(
            f"{self.folder}/batch={nxt:09d}"
        )
        return self.read()

    def compact(self) -> None:
        """Merge every stored batch into one folder."""
        done = self.batches()
        if done and done[-1] not in self._all_numbers("compacted"):
            self.read().write.mode("error").parquet(f"{self.folder}/compacted={done[-1]:09d}")


def top_rated_movies(ratings: DataFrame, min_raters: int = 50, k: int = 20) -> DataFrame:
    """The k movies with the best mean current rating among those with enough raters."""
    per_movie = (
        current_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("raters"))
        .where(F.col("raters") >= min_raters)
    )
    ranked = top_k(per_movie, k, [F.col("mean_rating").desc(), F.col("raters").desc(), F.col("movie_id")])
    return ranked.select("rank", "movie_id", "mean_rating", "raters")


def _ratings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "movie_ratings")


def run_ratings_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of all ratings as a double, 0.0 on an empty table: ``total``."""
    return ratings_sum(_ratings(spark, tables))


def run_latest_rating_time(spark: SparkSession, tables: str) -> DataFrame:
    """The largest epoch_seconds, NULL on an empty table: ``latest``."""
    return latest_rating_time(_ratings(spark, tables))


def run_rating_rows_fold(spark: SparkSession, tables: str) -> DataFrame:
    """The row count by a fold with zero 0: ``rows``."""
    return rating_rows_fold(_ratings(spark, tables))


def run_ratings_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Row count, rating total and mean, from partial sums merged at the end."""
    return ratings_mean(_ratings(spark, tables))


def run_user_movie_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Every movie id each user rated, ascending with repeats, and the list length."""
    return user_movie_lists(_ratings(spark, tables))


def run_movie_rating_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Per movie: rating rows and the sum of their ratings."""
    return movie_rating_sums(_ratings(spark, tables))


def run_movie_rating_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per movie: rows, mean, lowest and highest rating."""
    return movie_rating_stats(_ratings(spark, tables))


def run_rating_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per rating value and their share of all rows."""
    return rating_histogram(_ratings(spark, tables))


def run_current_ratings(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Upsert all ratings into a current-rating store and return the stored table."""
    store = store or new_run_dir(spark, "current_ratings")
    return CurrentRatingStore(spark, store).upsert(_ratings(spark, tables))


def run_top_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The k movies with the best mean current rating among those with enough raters."""
    return top_rated_movies(_ratings(spark, tables))


# --- The same results stated in DuckDB SQL, for the tests ------------------------

RATINGS_SUM_SQL = "SELECT CAST(coalesce(sum(rating), 0.0) AS DOUBLE) AS total FROM movie_ratings"

LATEST_RATING_TIME_SQL = "SELECT max(epoch_seconds) AS latest FROM movie_ratings"

RATING_ROWS_SQL = "SELECT count(*) AS rows FROM movie_ratings"

RATINGS_MEAN_SQL = """
SELECT count(*) AS n, CAST(coalesce(sum(rating), 0.0) AS DOUBLE) AS total,
       CASE WHEN count(*) > 0 THEN sum(rating) / count(*) END AS mean
FROM movie_ratings
"""

USER_MOVIE_LISTS_SQL = """
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS n
FROM movie_ratings GROUP BY user_id
"""

MOVIE_RATING_SUMS_SQL = """
SELECT movie_id, count(*) AS ratings, CAST(sum(rating) AS DOUBLE) AS rating_sum
FROM movie_ratings GROUP BY movie_id
"""

MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating
FROM movie_ratings GROUP BY movie_id
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS rows, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""

CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (epoch_seconds, rating)) AS rating, max(epoch_seconds) AS epoch_seconds
FROM movie_ratings GROUP BY user_id, movie_id
"""

TOP_RATED_MOVIES_SQL = """
WITH current AS (
    SELECT user_id, movie_id, arg_max(rating, (epoch_seconds, rating)) AS rating
    FROM movie_ratings GROUP BY user_id, movie_id
), per_movie AS (
    SELECT movie_id, avg(rating) AS mean_rating, count(*) AS raters FROM current GROUP BY movie_id
)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, raters DESC, movie_id) AS INTEGER) AS rank,
       movie_id, mean_rating, raters
FROM per_movie WHERE raters >= 50
ORDER BY mean_rating DESC, raters DESC, movie_id LIMIT 20
"""
