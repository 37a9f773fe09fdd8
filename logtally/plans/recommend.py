"""Learned rating preferences: a regularized baseline predictor and recommendations.

A rating is modelled as ``mu + b_user + b_movie``: the mean training rating, a
movie's shrunken mean deviation and a user's shrunken mean deviation from the
movie-adjusted mean. Each bias is a keyed aggregate, ``sum(residual) /
(count + reg)``, so fitting is a few partial aggregations and joins against
per-movie and per-user tables, linear in the number of ratings. Alternating
sweeps refine the biases in turn.

Recommendations use the same scores. For one user every candidate's score is
``mu + b_user + b_movie``, so the user's best unrated movies are the highest
``b_movie`` movies the user has not rated; they lie among the first
``k + rated`` movies of the global movie ranking. Each user therefore gets that
many candidate ranks, which in total is linear in users and ratings, instead of
being paired with every movie.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators import layout
from logtally.operators.ranking import top_k_per_group
from logtally.plans import ratings as rt
from logtally.session import new_run_dir
from logtally.sources.tables import read_table

LOWEST, HIGHEST = 0.5, 5.0


@dataclass
class Biases:
    """A fitted baseline predictor."""

    mu: Column  # scalar subquery over the training ratings
    movies: DataFrame  # movie_id, b_movie
    users: DataFrame  # user_id, b_user


def clip(c: Column) -> Column:
    return F.least(F.lit(HIGHEST), F.greatest(F.lit(LOWEST), c))


def fit_biases(train: DataFrame, reg_movie: float = 10.0, reg_user: float = 10.0, sweeps: int = 2) -> Biases:
    """Fit mean, movie and user biases by alternating shrunken averages.

    Each sweep's bias tables (one row per movie or user) are checkpointed to
    the shared folder, so later sweeps and predictions read them instead of
    recomputing the earlier sweeps.
    """
    mu = train.agg(F.avg("rating").alias("mu")).scalar()
    users = None
    movies = None
    for _ in range(sweeps):
        with_user = train if users is None else train.join(users, "user_id", "left")
        user_term = F.coalesce(F.col("b_user"), F.lit(0.0)) if users is not None else F.lit(0.0)
        movies = layout.checkpointed(
            with_user.groupBy("movie_id").agg(
                (F.sum(F.col("rating") - mu - user_term) / (F.count(F.lit(1)) + reg_movie)).alias("b_movie")
            )
        )
        users = layout.checkpointed(
            train.join(movies, "movie_id", "left")
            .groupBy("user_id")
            .agg(
                (
                    F.sum(F.col("rating") - mu - F.coalesce(F.col("b_movie"), F.lit(0.0)))
                    / (F.count(F.lit(1)) + reg_user)
                ).alias("b_user")
            )
        )
    return Biases(mu, movies, users)


def predict(pairs: DataFrame, model: Biases) -> DataFrame:
    """Add ``prediction``, clipped to the rating scale, to (user_id, movie_id) rows."""
    scored = pairs.join(model.movies, "movie_id", "left").join(model.users, "user_id", "left")
    raw = model.mu + F.coalesce(F.col("b_movie"), F.lit(0.0)) + F.coalesce(F.col("b_user"), F.lit(0.0))
    return scored.withColumn("prediction", clip(raw)).drop("b_movie", "b_user")


def split_latest(current: DataFrame, min_ratings: int = 5) -> tuple[DataFrame, DataFrame]:
    """Hold out each active user's most recent current rating.

    A user is active with at least ``min_ratings`` current ratings; the held-out
    rating has the largest epoch_seconds, ties going to the largest movie_id.
    Returns (train, held_out).
    """
    latest = current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("epoch_seconds", "movie_id")).alias("_last")
    )
    chosen = latest.where(F.col("_n") >= min_ratings).select("user_id", F.col("_last.movie_id").alias("movie_id"))
    held = current.join(chosen, ["user_id", "movie_id"], "left_semi")
    train = current.join(chosen, ["user_id", "movie_id"], "left_anti")
    return train, held


def rating_prediction(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Predict each active user's most recent current rating from all the others."""
    current = layout.checkpointed(rt.current_ratings(ratings))
    train, held = split_latest(current, min_ratings)
    train = layout.checkpointed(train)
    model = fit_biases(train)
    return predict(held.select("user_id", "movie_id", "rating"), model).select(
        "user_id", "movie_id", "rating", "prediction"
    )


def dense_ranks(df: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``df`` with ``rank`` = 1, 2, ... in ``order``, computed without one-partition sorts.

    After a range-partitioned sort each partition holds a contiguous run of
    ranks; row positions inside partitions come from monotonically increasing
    ids and partition offsets from a running sum over the per-partition counts,
    a table with one row per partition. The sorted rows are written first so
    both steps read the same partitions.
    """
    spark = df.sparkSession
    marked = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    marked.write.mode("error").parquet(folder)
    stored = spark.read.parquet(folder)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return stored.join(offsets, "_part").select(
        *[c for c in df.columns], (F.col("_offset") + local + 1).alias("rank")
    )


def movie_recommendations(ratings: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """For every user, the k unrated movies with the highest predicted rating.

    Columns: user_id, rank, movie_id, predicted_rating. Ties go to the smaller
    movie_id.
    """
    current = layout.checkpointed(rt.current_ratings(ratings))
    model = fit_biases(current)
    ranked = dense_ranks(model.movies, [F.col("b_movie").desc(), F.col("movie_id")], f"{folder}/movie_ranks")
    rated = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rated"))
    candidates = rated.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rated") + k)).alias("rank"))
    unrated = candidates.join(ranked, "rank").join(
        current.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti"
    )
    top = top_k_per_group(unrated.select("user_id", "movie_id", F.col("rank").alias("_order")), k, ["user_id"], ["_order"])
    scored = predict(top.select("user_id", "rank", "movie_id"), model)
    return scored.select("user_id", "rank", "movie_id", F.col("prediction").alias("predicted_rating"))


def run_rating_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each active user's most recent current rating from all the others."""
    return rating_prediction(read_table(spark, tables, "movie_ratings"))


def run_movie_recommendations(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """For every user, the k unrated movies with the highest predicted rating."""
    folder = folder or new_run_dir(spark, "movie_recommendations")
    return movie_recommendations(read_table(spark, tables, "movie_ratings"), folder)
