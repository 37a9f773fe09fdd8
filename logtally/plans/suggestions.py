"""Suggestions for a search box: corrections of mistyped queries, and completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators import layout
from logtally.plans.search_log import query_text, valid_clicks
from logtally.sources.tables import read_table


def query_users(clicks: DataFrame) -> DataFrame:
    """How many users searched each text: query_text, users."""
    pairs = clicks.select(query_text("query").alias("query_text"), "user_id").distinct()
    return pairs.groupBy("query_text").agg(F.count("user_id").alias("users"))


def _best() -> Column:
    """Of several texts, the one with the most users, at ties the first in binary order."""
    return F.min(F.struct((-F.col("users")).alias("fewer"), "query_text"))


def spelling_suggestions(queries: DataFrame, min_chars: int = 3, factor: int = 10) -> DataFrame:
    """A far more popular query one character away, for every text that has one.

    ``queries`` comes from ``query_users``. Returns query_text, suggestion, users and suggestion_users.

    Two texts differ in one character if they agree once it is left out, so texts meet by what
    remains. Each remainder keeps only its most popular text: whichever query meets it there,
    no other could be its correction instead. So a common remainder costs one row for each
    query and never pairs all its texts.
    """
    texts = queries.filter(F.char_length("query_text") >= max(min_chars, 1))
    popular = layout.checkpointed(texts.filter(F.col("users") >= factor))
    # No correction is longer than this, and no text with one more than a character longer.
    longest = popular.agg(F.max(F.char_length("query_text"))).first()[0]
    searched = texts.filter(F.char_length("query_text") <= (longest or 0) + 1)

    def remainders(rows: DataFrame, shorter: str, longer: str) -> DataFrame:
        """Each text without each of its characters, and whole for those with one less or more."""
        text, i = F.col("query_text"), F.col("i")
        without = F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
        cut = rows.withColumn("i", F.explode(F.sequence(F.lit(1), F.char_length(text)))).withColumn("rest", without)
        return cut.select("query_text", "users", F.lit("replaced").alias("edit"), "i", "rest").union(
            cut.select("query_text", "users", F.lit(longer), F.lit(0), "rest")
        ).union(rows.select("query_text", "users", F.lit(shorter), F.lit(0), "query_text"))

    key = ["edit", "i", "rest"]
    best = remainders(popular, "inserted", "deleted").groupBy(*key).agg(_best().alias("best"))
    near = (
        remainders(searched, "deleted", "inserted").join(best, key)
        .filter((F.col("query_text") != F.col("best.query_text")) & (-F.col("best.fewer") >= factor * F.col("users")))
    )
    return near.groupBy("query_text", "users").agg(F.min("best").alias("best")).select(
        "query_text", F.col("best.query_text").alias("suggestion"), "users", (-F.col("best.fewer")).alias("suggestion_users")
    )


def query_completions(queries: DataFrame, k: int = 5) -> DataFrame:
    """The k most popular queries for everything that may have been typed so far.

    ``queries`` comes from ``query_users``. Returns prefix, rank, query_text and users. A prefix of two
    or more characters is left out if its only completion was the only one a character earlier.

    Prefixes are first counted by their hashes. Only those that several texts share, and the
    next longer ones, are written out, so long queries that nobody else begins cost little.
    """
    text = F.col("query_text")
    texts = queries.filter(text != "")
    beginnings = texts.select(
        "query_text", "users", F.posexplode(F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda n: F.xxhash64(F.substring(text, F.lit(1), n)))).alias("n", "hash")
    )
    shared = beginnings.groupBy("n", "hash").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("n", "hash")
    depth = (
        beginnings.select("query_text", "n", "hash").join(shared, ["n", "hash"])
        .groupBy("query_text").agg(F.max("n").alias("n"))
    )
    # ``n`` counts from 0, so a prefix of n + 1 characters is shared, and one of n + 2 tells apart.
    length = F.least(F.char_length(text), F.coalesce(F.col("n") + 2, F.lit(1)))
    prefixes = texts.join(depth, "query_text", "left").select(
        F.explode(F.transform(F.sequence(F.lit(1), length), lambda n: F.substring(text, F.lit(1), n))).alias("prefix"), "query_text", "users"
    )
    order = Window.partitionBy("prefix").orderBy(F.col("users").desc(), "query_text")
    ranked = prefixes.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("prefix", "rank", "query_text", "users")


def _query_users(spark: SparkSession, tables: str) -> DataFrame:
    return layout.checkpointed(query_users(valid_clicks(layout.spread(read_table(spark, tables, "query_log")))))


def run_spelling_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Corrections of mistyped queries of a folder."""
    return spelling_suggestions(_query_users(spark, tables))


def run_query_completions(spark: SparkSession, tables: str) -> DataFrame:
    """Completions of everything that may be typed, from the queries of a folder."""
    return query_completions(_query_users(spark, tables))
