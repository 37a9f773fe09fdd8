"""Further click-log reports: per-day volumes, term trends, users, hosts and sessions.

Validity, fields and terms are those of ``search_log``. Distinct counts next to
plain counts are computed in two aggregation steps (first per key and the
counted value, then per key), which keeps every shuffle to partial aggregates
and avoids expanding the input rows once per distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions import segment as seg
from logtally.functions import text as tx
from logtally.operators import aggregates as agg
from logtally.operators import layout
from logtally.operators.ranking import top_k, top_k_per_group
from logtally.operators.transforms import filter_by_lookup, sum_array
from logtally.plans import search_log as sl
from logtally.sources.tables import read_table


def _count() -> Column:
    return F.count(F.lit(1))


def count_with_users(rows: DataFrame, keys: list[str], n_name: str = "n", users_name: str = "users") -> DataFrame:
    """Rows per key and distinct user_id per key, in two aggregation steps."""
    per_user = rows.groupBy(*keys, "user_id").agg(_count().alias("_c"))
    return per_user.groupBy(*keys).agg(
        F.sum("_c").cast("long").alias(n_name), _count().alias(users_name)
    )


def clicks_of(spark: SparkSession, tables: str) -> DataFrame:
    """Valid clicks of the raw log in a table folder, spread over all cores."""
    return sl.valid_clicks(layout.spread(read_table(spark, tables, "query_log")))


def terms_of(spark: SparkSession, tables: str, keep: list[str]) -> DataFrame:
    """Counted term rows (excluded terms dropped) with the chosen click columns."""
    raw = layout.spread(read_table(spark, tables, "query_log"))
    pattern = seg.segmenter(read_table(spark, tables, "term_dictionary"))
    return sl.counted_terms(sl.valid_clicks(raw), pattern, keep)


# --- Validation and volume ----------------------------------------------------------


def parse_error_summary(raw: DataFrame) -> DataFrame:
    """Invalid lines per log day and first failing reason."""
    return (
        sl.rejected_lines(raw)
        .groupBy("log_day", "reason")
        .agg(_count().alias("n"))
    )


def daily_log_volume(raw: DataFrame) -> DataFrame:
    """Per log day: all lines, valid lines, distinct users, files and the last landing."""
    parsed = sl.parse_lines(raw)
    valid = F.col("reason").isNull()
    per_file = parsed.groupBy("log_day", "log_file").agg(
        _count().alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.max("landed_at").alias("last_landed"),
    )
    per_day = per_file.groupBy("log_day").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("valid_lines").cast("long").alias("valid_lines"),
        _count().alias("files"),
        F.max("last_landed").alias("last_landed"),
    )
    users = (
        parsed.where(valid)
        .select("log_day", "user_id")
        .distinct()
        .groupBy("log_day")
        .agg(_count().alias("users"))
    )
    return per_day.join(users, "log_day", "left").select(
        "log_day",
        "lines",
        "valid_lines",
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
        "files",
        "last_landed",
    )


def duplicate_line_summary(raw: DataFrame) -> DataFrame:
    """Per log day: all lines, distinct line texts and immediate repeats.

    A repeat is a line equal to the line numbered one less in the same file. It
    is found by joining each line to its predecessor on (log_file, line_no), a
    shuffle on both keys, so one huge file is spread over many tasks.
    """
    rows = raw.select("log_file", "line_no", "line", tx.day_in_path("log_file").alias("log_day"))
    previous = raw.select(
        "log_file", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("prev_line")
    )
    flagged = rows.join(previous, ["log_file", "line_no"], "left").select(
        "log_day", "line", (F.col("line") == F.col("prev_line")).alias("is_repeat")
    )
    per_text = flagged.groupBy("log_day", "line").agg(
        _count().alias("lines"), F.count_if("is_repeat").alias("repeats")
    )
    return per_text.groupBy("log_day").agg(
        F.sum("lines").cast("long").alias("lines"),
        _count().alias("distinct_lines"),
        F.sum("repeats").cast("long").alias("repeats"),
    )


def late_files(raw: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``max_delay_hours`` after their log day ended (UTC)."""
    per_file = raw.groupBy("log_file").agg(
        F.max("landed_at").alias("landed_at"), _count().alias("lines")
    )
    log_day = tx.day_in_path("log_file")
    day_end_micros = (F.unix_date(log_day).cast("long") + 1) * 86_400_000_000
    delay = (F.unix_micros("landed_at") - day_end_micros) / 3_600_000_000.0
    return (
        per_file.select(
            "log_file", log_day.alias("log_day"), "landed_at", delay.alias("delay_hours"), "lines"
        )
        .where(F.col("delay_hours") > max_delay_hours)
    )


# --- Queries, users, hosts and ranks -------------------------------------------------


def hot_queries(clicks: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent bracket-free queries with their distinct users."""
    rows = clicks.select(sl.query_text("query").alias("query_text"), "user_id")
    counts = count_with_users(rows, ["query_text"])
    return top_k(counts, k, [F.col("n").desc(), F.col("query_text")])


def heavy_users(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most valid lines and their share of all valid lines."""
    per_user = clicks.groupBy("user_id").agg(_count().alias("lines"))
    # The total comes from the per-user counts, so the log is not read twice.
    total = per_user.agg(F.sum("lines").alias("all_lines"))
    top = top_k(per_user, k, [F.col("lines").desc(), F.col("user_id")])
    return top.select("rank", "user_id", "lines", (F.col("lines") / total.scalar()).alias("share"))


def top_click_hosts(clicks: DataFrame, k: int = 20) -> DataFrame:
    """The k most clicked hosts with their distinct users."""
    rows = clicks.select(tx.url_host("click_url").alias("host"), "user_id")
    counts = count_with_users(rows, ["host"], "clicks")
    return top_k(counts, k, [F.col("clicks").desc(), F.col("host")])


def result_rank_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per result position, their share and how many were first clicks."""
    per_rank = clicks.groupBy("result_rank").agg(
        _count().alias("clicks"), F.count_if(F.col("click_rank") == 1).alias("first_clicks")
    )
    total = per_rank.agg(F.sum("clicks").alias("all_lines"))
    return per_rank.select(
        "result_rank", "clicks", (F.col("clicks") / total.scalar()).alias("share"), "first_clicks"
    )


def query_url_clicks(clicks: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (bracket-free query, clicked URL) pairs."""
    counts = clicks.groupBy(sl.query_text("query").alias("query_text"), "click_url").agg(
        _count().alias("clicks")
    )
    return top_k(counts, k, [F.col("clicks").desc(), F.col("query_text"), F.col("click_url")])


def user_click_rank_lists(clicks: DataFrame) -> DataFrame:
    """Each user's click positions ascending, repeats kept, with their sum and count."""
    lists = agg.group_values(clicks, ["user_id"], "click_rank", "click_ranks")
    return lists.select(
        "user_id",
        "click_ranks",
        sum_array("click_ranks").alias("total"),
        F.size("click_ranks").cast("long").alias("n"),
    )


def sample_log_lines(clicks: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each valid line kept independently with probability ``fraction``.

    The draw is a hash of (log_file, line_no, seed), so the sample is the same
    however the input is partitioned or retried.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bits = F.xxhash64("log_file", "line_no", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    uniform = bits.cast("double") / float(1 << 53)
    return clicks.where(uniform < F.lit(fraction))


# --- Terms ---------------------------------------------------------------------------


def daily_hot_terms(terms: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent terms of each log day."""
    counts = terms.groupBy("log_day", "term").agg(_count().alias("n"))
    return top_k_per_group(counts, k, ["log_day"], [F.col("n").desc(), F.col("term")])


def term_daily_counts(terms: DataFrame) -> DataFrame:
    """Occurrences and distinct users of every term on every log day."""
    return count_with_users(terms, ["log_day", "term"])


def hot_terms_by_hour(terms: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent terms of each hour of the day, all days pooled."""
    counts = terms.groupBy(tx.hour_of_day("query_time").alias("hour"), "term").agg(_count().alias("n"))
    return top_k_per_group(counts, k, ["hour"], [F.col("n").desc(), F.col("term")])


def user_top_terms(terms: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent terms of every user."""
    counts = terms.groupBy("user_id", "term").agg(_count().alias("n"))
    return top_k_per_group(counts, k, ["user_id"], [F.col("n").desc(), F.col("term")])


def distinct_users_per_term(terms: DataFrame) -> DataFrame:
    """Occurrences and distinct users of every term."""
    return count_with_users(terms, ["term"])


def unknown_terms(all_terms: DataFrame, words: DataFrame) -> DataFrame:
    """Terms that are not dictionary words, with occurrences and distinct users.

    ``words`` is the cleaned dictionary; it is broadcast when its row count is
    under the lookup limit and joined by a shuffle otherwise.
    """
    unknown = filter_by_lookup(all_terms, "term", words, "term")
    return count_with_users(unknown, ["term"])


# log2 of the HyperLogLog sketch size: a relative standard error near 0.8%.
SKETCH_LG_K = 14


def distinct_estimate(c: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct count of a column from a mergeable HyperLogLog sketch.

    Small sets stay in the sketch's exact coupon lists, so groups with few
    distinct values are counted without the collisions a plain register array
    would show; large sets are estimated with a relative error near
    1.04 / sqrt(2**lg_k). Sketches merge across tasks, so only sketches shuffle.
    """
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))).cast("long")


def approx_users_per_term(terms: DataFrame) -> DataFrame:
    """Exact occurrences and an estimate of distinct users of every term."""
    return terms.groupBy("term").agg(
        _count().alias("n"), distinct_estimate("user_id").alias("users_estimate")
    )


def approx_heavy_terms(terms: DataFrame, share: float = 0.001) -> DataFrame:
    """Terms making up at least ``share`` of all term occurrences, with their counts.

    Per-term counts are partial aggregates, so the shuffle carries at most one
    row per term and task; the counts reported are exact, which satisfies any
    error bound. The total is a scalar subquery over the per-term counts.
    """
    counts = terms.groupBy("term").agg(_count().alias("n_estimate"))
    total = counts.agg(F.sum("n_estimate").alias("all_terms"))
    return counts.where(F.col("n_estimate") >= total.scalar() * F.lit(share))


def term_pairs(clicks: DataFrame, pattern: str, k: int = 20) -> DataFrame:
    """The k pairs of distinct terms found together in the most lines.

    Each line's pairs come from its own sorted set of terms, so the log is read once and
    the shuffle carries at most one count per pair and task.
    """
    terms = F.array_except(seg.segment(sl.query_text("query"), pattern), F.array(*map(F.lit, sl.EXCLUDED_TERMS)))

    def with_later(a: Column, i: Column) -> Column:
        return F.transform(F.slice("t", i + 2, F.size("t")), lambda b: F.struct(a.alias("term_a"), b.alias("term_b")))

    pairs = clicks.select(F.array_sort(terms).alias("t")).select(F.inline(F.flatten(F.transform("t", with_later))))
    counts = pairs.groupBy("term_a", "term_b").agg(_count().alias("lines"))
    return top_k(counts, k, [F.col("lines").desc(), F.col("term_a"), F.col("term_b")])


# --- Sessions ------------------------------------------------------------------------


def click_seconds(clicks: DataFrame) -> Column:
    """Seconds since 1970 (UTC) of a click: its log day plus its query_time."""
    return F.unix_date("log_day").cast("long") * 86400 + tx.seconds_of_day("query_time")


def numbered_clicks(
    clicks: DataFrame, keep: list[str], gap_seconds: int = 1800, bucket_seconds: int = 3600
) -> DataFrame:
    """Each click with its user's session number: user_id, session, t and ``keep``.

    Sessions are separated by gaps over ``gap_seconds``; ``t`` is the click time
    in seconds since 1970 (UTC).

    A user's timeline is cut into buckets of ``bucket_seconds``; clicks are
    ordered inside each (user, bucket), so a very active user is spread over
    many tasks. Inside a bucket every click after a long gap starts a session,
    and the bucket's first click is counted as a start for now. A summary with
    one row per (user, bucket) then decides, from the previous bucket's last
    click, whether that first click really starts a session, and numbers the
    sessions across buckets with a running total. Both the summary and the final
    numbering come from the same windowed rows, so the click log is shuffled by
    (user, bucket) once.
    """
    t = click_seconds(clicks)
    columns = ["user_id", "log_file", "line_no"] + [c for c in keep if c not in ("user_id", "log_file", "line_no")]
    rows = clicks.select(*columns, t.alias("t")).withColumn(
        "bucket", F.floor(F.col("t") / bucket_seconds)
    )
    # A total order: clicks in the same second keep one order in every window.
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("t", "log_file", "line_no")
    previous = F.lag("t").over(in_bucket)
    marked = rows.withColumn(
        "starts", F.when(previous.isNull() | ((F.col("t") - previous) > gap_seconds), 1).otherwise(0)
    ).withColumn("local_no", F.sum("starts").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))

    by_user = Window.partitionBy("user_id").orderBy("bucket")
    summary = marked.groupBy("user_id", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.sum("starts").alias("local_starts")
    )
    before = F.lag("last_t").over(by_user)
    summary = summary.withColumn(
        "first_starts",
        F.when(before.isNull() | ((F.col("first_t") - before) > gap_seconds), 1).otherwise(0),
    ).withColumn("true_starts", F.col("local_starts") - 1 + F.col("first_starts"))
    summary = summary.withColumn(
        "offset",
        F.coalesce(F.sum("true_starts").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("user_id", "bucket", (F.col("offset") - 1 + F.col("first_starts")).alias("adjust"))

    return marked.join(summary, ["user_id", "bucket"]).select(
        "user_id", (F.col("local_no") + F.col("adjust")).alias("session"), "t", *[c for c in keep if c != "user_id"]
    )


def user_sessions(clicks: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: user_id, session_start, session_end, clicks, queries.

    A session ends after a gap over ``gap_seconds`` (exactly that gap stays in
    the session); ``queries`` counts distinct query field values.
    """
    numbered = numbered_clicks(clicks, ["query"], gap_seconds, bucket_seconds)
    per_query = numbered.groupBy("user_id", "session", "query").agg(
        F.min("t").alias("t0"), F.max("t").alias("t1"), _count().alias("c")
    )
    sessions = per_query.groupBy("user_id", "session").agg(
        F.min("t0").alias("t0"),
        F.max("t1").alias("t1"),
        F.sum("c").cast("long").alias("clicks"),
        _count().alias("queries"),
    )
    return sessions.select(
        "user_id",
        F.timestamp_seconds("t0").alias("session_start"),
        F.timestamp_seconds("t1").alias("session_end"),
        "clicks",
        "queries",
    )


def hourly_query_mix(clicks: DataFrame, top: int = 100) -> DataFrame:
    """How much of each hour's traffic its most frequent queries take.

    Per hour of the day (all days pooled): lines, distinct bracket-free
    queries, the lines of the hour's ``top`` most frequent queries and their
    share of the hour's lines. A high share means a small cache of results
    would serve most searches of that hour. Columns: hour, lines, queries,
    top_lines, top_share.
    """
    per_query = clicks.groupBy(
        tx.hour_of_day("query_time").alias("hour"), sl.query_text("query").alias("query_text")
    ).agg(_count().alias("n"))
    hourly = per_query.groupBy("hour").agg(F.sum("n").cast("long").alias("lines"), _count().alias("queries"))
    leaders = top_k_per_group(per_query, top, ["hour"], [F.col("n").desc(), F.col("query_text")])
    led = leaders.groupBy("hour").agg(F.sum("n").cast("long").alias("top_lines"))
    return hourly.join(led, "hour").select(
        "hour", "lines", "queries", "top_lines", (F.col("top_lines") / F.col("lines")).alias("top_share")
    )


def query_abandonment(clicks: DataFrame, k: int = 20, top_results: int = 3, gap_seconds: int = 1800) -> DataFrame:
    """Queries whose sessions most often never reach a top result.

    A session is abandoned for a query when none of the session's clicks on that
    query hit a result ranked ``top_results`` or better. Per bracket-free query:
    sessions containing it, abandoned ones and their share; the k queries with
    the most abandoned sessions, ties to more sessions, then the query text.
    Columns: rank, query_text, sessions, abandoned, share.
    """
    numbered = numbered_clicks(
        clicks.withColumn("query_text", sl.query_text("query")), ["query_text", "result_rank"], gap_seconds
    )
    per_session = numbered.groupBy("user_id", "session", "query_text").agg(
        F.min("result_rank").alias("best_rank")
    )
    per_query = per_session.groupBy("query_text").agg(
        _count().alias("sessions"),
        F.count_if(F.col("best_rank") > top_results).alias("abandoned"),
    ).withColumn("share", F.col("abandoned") / F.col("sessions"))
    return top_k(
        per_query, k, [F.col("abandoned").desc(), F.col("sessions").desc(), F.col("query_text")]
    )


def session_click_depth(clicks: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per session: its clicks, the deepest result rank clicked and the mean rank.

    A deep click means the user went far down the result list, a sign that the
    first results did not answer the query. Columns: user_id, session_start,
    clicks, deepest_rank, mean_rank.
    """
    numbered = numbered_clicks(clicks, ["result_rank"], gap_seconds)
    per_session = numbered.groupBy("user_id", "session").agg(
        F.min("t").alias("t0"),
        _count().alias("clicks"),
        F.max("result_rank").alias("deepest_rank"),
        F.avg("result_rank").alias("mean_rank"),
    )
    return per_session.select(
        "user_id", F.timestamp_seconds("t0").alias("session_start"), "clicks", "deepest_rank", "mean_rank"
    )


# --- Approximate statistics ----------------------------------------------------------


def approx_daily_users(clicks: DataFrame) -> DataFrame:
    """An estimate of distinct users per log day, from mergeable sketches."""
    return clicks.groupBy("log_day").agg(distinct_estimate("user_id").alias("users_estimate"))


def approx_query_length_quantiles(clicks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of query length per log day.

    Length is in code points of the bracket-free query. With ``accuracy`` A the
    rank error of each percentile is at most N / A.
    """
    length = F.char_length(sl.query_text("query"))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    per_day = clicks.groupBy("log_day").agg(q.alias("q"))
    return per_day.select(
        "log_day",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# --- Entry points --------------------------------------------------------------------


def run_parse_error_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid lines per log day and first failing reason."""
    return parse_error_summary(layout.spread(read_table(spark, tables, "query_log")))


def run_daily_log_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Per log day: all lines, valid lines, distinct users, files and the last landing."""
    return daily_log_volume(layout.spread(read_table(spark, tables, "query_log")))


def run_duplicate_line_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per log day: all lines, distinct line texts and immediate repeats."""
    return duplicate_line_summary(read_table(spark, tables, "query_log"))


def run_late_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files that landed more than ``max_delay_hours`` after their log day ended (UTC)."""
    return late_files(read_table(spark, tables, "query_log"))


def run_hot_queries(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent bracket-free queries with their distinct users."""
    return hot_queries(clicks_of(spark, tables))


def run_heavy_users(spark: SparkSession, tables: str) -> DataFrame:
    """The k users with the most valid lines and their share of all valid lines."""
    return heavy_users(clicks_of(spark, tables))


def run_top_click_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """The k most clicked hosts with their distinct users."""
    return top_click_hosts(clicks_of(spark, tables))


def run_result_rank_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per result position, their share and how many were first clicks."""
    return result_rank_clicks(clicks_of(spark, tables))


def run_query_url_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent (bracket-free query, clicked URL) pairs."""
    return query_url_clicks(clicks_of(spark, tables))


def run_user_click_rank_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's click positions ascending, repeats kept, with their sum and count."""
    return user_click_rank_lists(clicks_of(spark, tables))


def run_sample_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid line kept independently with probability ``fraction``."""
    return sample_log_lines(clicks_of(spark, tables))


def run_daily_hot_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent terms of each log day."""
    return daily_hot_terms(terms_of(spark, tables, ["log_day"]))


def run_term_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences and distinct users of every term on every log day."""
    return term_daily_counts(terms_of(spark, tables, ["log_day", "user_id"]))


def run_hot_terms_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent terms of each hour of the day, all days pooled."""
    return hot_terms_by_hour(terms_of(spark, tables, ["query_time"]))


def run_user_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent terms of every user."""
    return user_top_terms(terms_of(spark, tables, ["user_id"]))


def run_distinct_users_per_term(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences and distinct users of every term."""
    return distinct_users_per_term(terms_of(spark, tables, ["user_id"]))


def run_approx_users_per_term(spark: SparkSession, tables: str) -> DataFrame:
    """Exact occurrences and an estimate of distinct users of every term."""
    return approx_users_per_term(terms_of(spark, tables, ["user_id"]))


def run_approx_heavy_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Terms making up at least ``share`` of all term occurrences, with their counts."""
    return approx_heavy_terms(terms_of(spark, tables, []))


def run_unknown_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Terms that are not dictionary words, with occurrences and distinct users."""
    raw = layout.spread(read_table(spark, tables, "query_log"))
    dictionary = read_table(spark, tables, "term_dictionary")
    pattern = seg.segmenter(dictionary)
    all_terms = sl.line_terms(sl.valid_clicks(raw), pattern, ["user_id"])
    return unknown_terms(all_terms, seg.dictionary_words(dictionary))


def run_term_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """The k pairs of distinct terms found together in the most lines, exactly."""
    pattern = seg.segmenter(read_table(spark, tables, "term_dictionary"))
    return term_pairs(clicks_of(spark, tables), pattern)


def run_user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per session: user_id, session_start, session_end, clicks, queries."""
    return user_sessions(clicks_of(spark, tables))


def run_hourly_query_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each hour's traffic its most frequent queries take."""
    return hourly_query_mix(clicks_of(spark, tables))


def run_query_abandonment(spark: SparkSession, tables: str) -> DataFrame:
    """Queries whose sessions most often never reach a top result."""
    return query_abandonment(clicks_of(spark, tables))


def run_session_click_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Per session: its clicks, the deepest result rank clicked and the mean rank."""
    return session_click_depth(clicks_of(spark, tables))


def run_approx_daily_users(spark: SparkSession, tables: str) -> DataFrame:
    """An estimate of distinct users per log day, from mergeable sketches."""
    return approx_daily_users(clicks_of(spark, tables))


def run_approx_query_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of query length per log day."""
    return approx_query_length_quantiles(clicks_of(spark, tables))


# --- The same results stated in DuckDB SQL, for the tests ------------------------

PARSE_ERROR_SUMMARY_SQL = sl.PARSED_LOG_CTE + """
SELECT log_day, reason, count(*) AS n FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2
"""

DAILY_LOG_VOLUME_SQL = sl.PARSED_LOG_CTE + """
SELECT log_day, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(DISTINCT CASE WHEN reason IS NULL THEN f[2] END) AS users,
       count(DISTINCT log_file) AS files, max(landed_at) AS last_landed
FROM parsed GROUP BY log_day
"""

DUPLICATE_LINE_SUMMARY_SQL = r"""
WITH rows AS (
    SELECT q.log_file, q.line_no, q.line,
           CAST(regexp_extract(q.log_file, '(?:^|/)(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS log_day,
           p.line AS prev_line
    FROM query_log q LEFT JOIN query_log p
      ON p.log_file = q.log_file AND p.line_no = q.line_no - 1
)
SELECT log_day, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       count(*) FILTER (WHERE line = prev_line) AS repeats
FROM rows GROUP BY log_day
"""

LATE_FILES_SQL = r"""
WITH files AS (
    SELECT log_file, max(landed_at) AS landed_at, count(*) AS lines,
           CAST(regexp_extract(log_file, '(?:^|/)(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS log_day
    FROM query_log GROUP BY log_file
)
SELECT log_file, log_day, landed_at,
       (epoch_us(landed_at) - (CAST(log_day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000) / 3600000000.0
           AS delay_hours,
       lines
FROM files
WHERE (epoch_us(landed_at) - (CAST(log_day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000) / 3600000000.0 > 24
"""

HOT_QUERIES_SQL = sl.PARSED_LOG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, query_text) AS INTEGER) AS rank, query_text, n, users
FROM (SELECT replace(replace(query, '[', ''), ']', '') AS query_text, count(*) AS n,
             count(DISTINCT user_id) AS users
      FROM clicks GROUP BY 1)
ORDER BY n DESC, query_text LIMIT 20
"""

HEAVY_USERS_SQL = sl.PARSED_LOG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, user_id) AS INTEGER) AS rank, user_id, lines,
       lines / (SELECT count(*) FROM clicks) AS share
FROM (SELECT user_id, count(*) AS lines FROM clicks GROUP BY 1)
ORDER BY lines DESC, user_id LIMIT 10
"""

TOP_CLICK_HOSTS_SQL = sl.PARSED_LOG_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, host) AS INTEGER) AS rank, host, clicks, users
FROM (
    SELECT translate(regexp_extract(regexp_replace(click_url, '^[A-Za-z][A-Za-z0-9+.\-]*://', ''), '^([^/?#:]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           count(*) AS clicks, count(DISTINCT user_id) AS users
    FROM clicks GROUP BY 1)
ORDER BY clicks DESC, host LIMIT 20
"""

RESULT_RANK_CLICKS_SQL = sl.PARSED_LOG_CTE + """
SELECT result_rank, count(*) AS clicks, count(*) / (SELECT count(*) FROM clicks) AS share,
       count(*) FILTER (WHERE click_rank = 1) AS first_clicks
FROM clicks GROUP BY result_rank
"""

QUERY_URL_CLICKS_SQL = sl.PARSED_LOG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, query_text, click_url) AS INTEGER) AS rank,
       query_text, click_url, clicks
FROM (SELECT replace(replace(query, '[', ''), ']', '') AS query_text, click_url, count(*) AS clicks
      FROM clicks GROUP BY 1, 2)
ORDER BY clicks DESC, query_text, click_url LIMIT 20
"""

USER_CLICK_RANK_LISTS_SQL = sl.PARSED_LOG_CTE + """
SELECT user_id, list(click_rank ORDER BY click_rank) AS click_ranks, CAST(sum(click_rank) AS BIGINT) AS total,
       count(*) AS n
FROM clicks GROUP BY user_id
"""

USER_SESSIONS_SQL = sl.PARSED_LOG_CTE + """
, timed AS (
    SELECT user_id, query,
           CAST(log_day - DATE '1970-01-01' AS BIGINT) * 86400
             + CAST(substr(query_time, 1, 2) AS BIGINT) * 3600
             + CAST(substr(query_time, 4, 2) AS BIGINT) * 60
             + CAST(substr(query_time, 7, 2) AS BIGINT) AS t
    FROM clicks
), flagged AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS starts
    FROM timed
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
    FROM flagged
)
SELECT user_id, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end,
       count(*) AS clicks, count(DISTINCT query) AS queries
FROM numbered GROUP BY user_id, session
"""

SESSION_CLICK_DEPTH_SQL = sl.PARSED_LOG_CTE + """
, timed AS (
    SELECT user_id, result_rank,
           CAST(log_day - DATE '1970-01-01' AS BIGINT) * 86400
             + CAST(substr(query_time, 1, 2) AS BIGINT) * 3600
             + CAST(substr(query_time, 4, 2) AS BIGINT) * 60
             + CAST(substr(query_time, 7, 2) AS BIGINT) AS t
    FROM clicks
), flagged AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS starts
    FROM timed
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
    FROM flagged
)
SELECT user_id, make_timestamp(min(t) * 1000000) AS session_start, count(*) AS clicks,
       max(result_rank) AS deepest_rank, avg(result_rank) AS mean_rank
FROM numbered GROUP BY user_id, session
"""
