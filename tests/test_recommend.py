"""Held-out accuracy of the rating model and brute-force recommendations."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from logtally.plans import ratings as rt
from logtally.plans import recommend as rc
from logtally.sources.tables import read_table


def test_prediction_beats_the_mean_on_held_out_ratings(spark, small_tables):
    rows = rc.run_rating_prediction(spark, small_tables).collect()
    current = rt.current_ratings(read_table(spark, small_tables, "movie_ratings"))
    train, held = rc.split_latest(current)
    assert len(rows) == held.count() == held.select("user_id").distinct().count()
    mu = train.agg(F.avg("rating")).first()[0]
    model = math.sqrt(sum((r.prediction - r.rating) ** 2 for r in rows) / len(rows))
    baseline = math.sqrt(sum((mu - r.rating) ** 2 for r in rows) / len(rows))
    assert model <= 0.9 * baseline
    assert all(0.5 <= r.prediction <= 5.0 for r in rows)


def test_hold_out_takes_the_latest_rating_with_ties_to_larger_movie(spark):
    rows = [(1, m, 3.0, 100) for m in range(1, 5)] + [(1, 9, 4.0, 200), (1, 7, 2.0, 200), (2, 1, 5.0, 1)]
    df = spark.createDataFrame(rows, rc.rt.CurrentRatingStore.SCHEMA)
    train, held = rc.split_latest(df)
    assert [(r.user_id, r.movie_id) for r in held.collect()] == [(1, 9)]
    assert train.count() == 6


def test_recommendations_match_brute_force(spark, small_tables):
    ratings = read_table(spark, small_tables, "movie_ratings")
    recs = rc.movie_recommendations(ratings, tempfile.mkdtemp(prefix="run-") + "/rec").collect()
    current = rt.current_ratings(ratings)
    model = rc.fit_biases(current)
    b = {r.movie_id: r.b_movie for r in model.movies.collect()}
    rated = {}
    for r in current.select("user_id", "movie_id").collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    order = sorted(b, key=lambda m: (-b[m], m))
    expected = {u: [m for m in order if m not in s][:10] for u, s in rated.items()}
    got = {}
    for r in sorted(recs, key=lambda r: (r.user_id, r.rank)):
        got.setdefault(r.user_id, []).append(r.movie_id)
    assert got == expected


def test_dense_ranks_span_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5)
    ranked = rc.dense_ranks(df, [F.col("v").desc()], tempfile.mkdtemp(prefix="run-") + "/r")
    got = sorted((r.rank, r.v) for r in ranked.collect())
    assert got == [(i + 1, 999 - i) for i in range(1000)]
