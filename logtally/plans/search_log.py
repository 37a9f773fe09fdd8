"""Search click-log analytics: parse, validate, segment and rank.

A raw line is ``HH:mm:ss<TAB>user_id<TAB>[query]<TAB>result_rank click_rank<TAB>url``.
Lines are split at runs of ASCII white space, so a space inside the query shifts
the later fields, exactly as splitting the line by position does. A line is
valid when it has at least six fields, field 1 is a clock time and fields 4 and 5
are 32-bit integers; extra fields are ignored.

Every report counts valid lines, repeated lines included, because one line is
one click.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import segment as seg
from logtally.functions import text as tx
from logtally.operators import layout
from logtally.operators.ranking import top_k
from logtally.operators.transforms import keep_rows
from logtally.sources.tables import read_table

# Terms that carry no meaning on their own and are left out of term rankings.
EXCLUDED_TERMS = [".", "+"]

REASON_BLANK = "blank"
REASON_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIME = "bad_time"
REASON_BAD_RANK = "bad_rank"
REASONS = [REASON_BLANK, REASON_FEW_FIELDS, REASON_BAD_TIME, REASON_BAD_RANK]

CLICK_COLUMNS = [
    "log_file",
    "line_no",
    "log_day",
    "query_time",
    "user_id",
    "query",
    "result_rank",
    "click_rank",
    "click_url",
]


def parse_lines(raw: DataFrame) -> DataFrame:
    """Parse raw log rows into typed fields plus a rejection ``reason``.

    ``reason`` is NULL for a valid line; otherwise the first failing rule among
    blank, too_few_fields, bad_time and bad_rank. The raw ``line`` and any
    further input columns (such as ``landed_at``) are kept.
    """
    fields = tx.split_fields(F.col("line"))
    extra = [c for c in raw.columns if c not in ("log_file", "line_no", "line")]
    parsed = raw.select(
        "log_file",
        "line_no",
        "line",
        *extra,
        tx.day_in_path(F.col("log_file")).alias("log_day"),
        fields.alias("_f"),
    )
    f = F.col("_f")
    time_text = tx.typed_field(f, 0)
    result_text = tx.typed_field(f, 3)
    click_text = tx.typed_field(f, 4)
    reason = (
        F.when(F.col("line").isNull() | tx.is_blank_any(F.col("line")), F.lit(REASON_BLANK))
        .when(F.size(f) < 6, F.lit(REASON_FEW_FIELDS))
        .when(~tx.is_clock_time(time_text), F.lit(REASON_BAD_TIME))
        .when(~(tx.is_int32(result_text) & tx.is_int32(click_text)), F.lit(REASON_BAD_RANK))
    )
    return parsed.select(
        "log_file",
        "line_no",
        "log_day",
        time_text.alias("query_time"),
        tx.typed_field(f, 1).alias("user_id"),
        tx.typed_field(f, 2).alias("query"),
        result_text.try_cast("int").alias("result_rank"),
        click_text.try_cast("int").alias("click_rank"),
        tx.typed_field(f, 5).alias("click_url"),
        "line",
        reason.alias("reason"),
        *extra,
    )


def valid_clicks(raw: DataFrame) -> DataFrame:
    """The typed click table: one row per valid line."""
    return keep_rows(parse_lines(raw), F.col("reason").isNull()).select(*CLICK_COLUMNS)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with file, line number, log day and reason."""
    return keep_rows(parse_lines(raw), F.col("reason").isNotNull()).select(
        "log_file", "line_no", "log_day", "line", "reason"
    )


def parse_search_log(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """The typed click table, with a choice of what happens to invalid lines.

    ``on_error="fail"`` stops the job at the first invalid line, whatever
    columns are selected later (the check sits in a generator, which column
    pruning cannot remove); ``"drop"`` leaves invalid lines out; ``"keep"`` returns
    every line with the typed fields NULL, the raw ``line`` and the ``reason``
    on invalid ones.
    """
    if on_error == "fail":
        parsed = parse_lines(raw)
        row = F.array(F.struct(*[F.col(c) for c in CLICK_COLUMNS]))
        failure = F.raise_error(
            F.concat(F.lit("invalid click-log line: "), F.col("log_file"), F.lit(":"), F.col("line_no").cast("string"))
        )
        return parsed.select(F.inline(F.when(F.col("reason").isNull(), row).otherwise(failure)))
    if on_error == "drop":
        return valid_clicks(raw)
    if on_error == "keep":
        return stored_rows(parse_lines(raw)).drop("status")
    raise ValueError("on_error must be 'fail', 'drop' or 'keep'")


def stored_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines as rows of one table holding clicks and quarantined lines.

    Valid lines keep their typed fields; invalid ones keep the raw ``line`` and
    their ``reason``. ``status`` ('clicks' or 'rejected') tells them apart, so
    one write stores both outputs.
    """
    valid = F.col("reason").isNull()
    typed = [F.when(valid, F.col(c)).alias(c) for c in CLICK_COLUMNS[3:]]
    return parsed.select(
        *CLICK_COLUMNS[:3],
        *typed,
        F.when(~valid, F.col("line")).alias("line"),
        "reason",
        F.when(valid, F.lit("clicks")).otherwise(F.lit("rejected")).alias("status"),
    )


def query_text(c: Column | str = "query") -> Column:
    """The query without any ``[`` or ``]``."""
    return tx.strip_brackets(F.col(c) if isinstance(c, str) else c)


def line_terms(clicks: DataFrame, pattern: str, keep: list[str] | None = None) -> DataFrame:
    """One row per term of each click's query, with its 0-based position ``pos``.

    ``pattern`` comes from ``segment.segmenter``. ``keep`` lists the click columns carried onto every term row.
    """
    keep = keep if keep is not None else ["log_file", "line_no", "user_id"]
    terms = seg.segment(query_text("query"), pattern)
    return clicks.select(*keep, F.posexplode(terms).alias("pos", "term"))


def segment_terms(clicks: DataFrame, pattern: str) -> DataFrame:
    """Terms of every valid line: log_file, line_no, pos, user_id, term."""
    return line_terms(clicks, pattern).select("log_file", "line_no", "pos", "user_id", "term")


def counted_terms(clicks: DataFrame, pattern: str, keep: list[str]) -> DataFrame:
    """Term rows without the excluded terms, ready to count."""
    terms = line_terms(clicks, pattern, keep)
    return terms.where(~F.col("term").isin(EXCLUDED_TERMS))


def hot_terms(clicks: DataFrame, pattern: str, k: int = 10) -> DataFrame:
    """The k most frequent terms: rank, term, n."""
    counts = counted_terms(clicks, pattern, []).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("term")])


def user_term_counts(clicks: DataFrame, pattern: str) -> DataFrame:
    """Occurrences of every (user_id, term), excluded terms left out."""
    return (
        counted_terms(clicks, pattern, ["user_id"])
        .groupBy("user_id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def hot_user_terms(clicks: DataFrame, pattern: str, k: int = 10) -> DataFrame:
    """The k most frequent (user_id, term) pairs in one global ranking."""
    counts = user_term_counts(clicks, pattern)
    return top_k(counts, k, [F.col("n").desc(), F.col("user_id"), F.col("term")])


def minute_counts(clicks: DataFrame) -> DataFrame:
    """Valid lines per minute of the day, all days pooled."""
    return clicks.groupBy(tx.minute_of_day("query_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n")
    )


def busiest_minutes(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The k minutes of the day with the most valid lines."""
    return top_k(minute_counts(clicks), k, [F.col("n").desc(), F.col("minute")])


# --- Entry points that read the raw tables from a folder --------------------------


def load(spark: SparkSession, tables: str) -> tuple[DataFrame, str]:
    """The raw click log and the compiled dictionary pattern from a table folder."""
    raw = layout.spread(read_table(spark, tables, "query_log"))
    pattern = seg.segmenter(read_table(spark, tables, "term_dictionary"))
    return raw, pattern


def run_segment_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Terms of every valid line: log_file, line_no, pos, user_id, term."""
    raw, pattern = load(spark, tables)
    return segment_terms(valid_clicks(raw), pattern)


def run_hot_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent terms: rank, term, n."""
    raw, pattern = load(spark, tables)
    return hot_terms(valid_clicks(raw), pattern)


def run_hot_user_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent (user_id, term) pairs in one global ranking."""
    raw, pattern = load(spark, tables)
    return hot_user_terms(valid_clicks(raw), pattern)


def run_busiest_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """The k minutes of the day with the most valid lines."""
    raw = layout.spread(read_table(spark, tables, "query_log"))
    return busiest_minutes(valid_clicks(raw))


def run_normalize_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct cleaned word that contains a Han character."""
    return seg.normalize_dictionary(read_table(spark, tables, "term_dictionary"))


# --- The same results stated in DuckDB SQL, for the tests ------------------------
# The raw tables are views under their own names. PARSED_LOG_CTE defines
# ``parsed`` (every line with its fields and rejection reason) and ``clicks``
# (the valid lines), for the statements below and in other modules.

PARSED_LOG_CTE = r"""
WITH split AS (
    SELECT log_file, line_no, line, landed_at,
           CAST(NULLIF(regexp_extract(log_file, '(?:^|/)(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS log_day,
           regexp_split_to_array(
               regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
               '[ \t\n\x0B\f\r]+') AS f
    FROM query_log
), parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(line,
                '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
                THEN 'blank'
            WHEN len(f) < 6 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
            WHEN NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
                  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL)
                THEN 'bad_rank'
        END AS reason
    FROM split
), clicks AS (
    SELECT log_file, line_no, log_day, f[1] AS query_time, f[2] AS user_id, f[3] AS query,
           CAST(f[4] AS INTEGER) AS result_rank, CAST(f[5] AS INTEGER) AS click_rank,
           f[6] AS click_url, landed_at
    FROM parsed WHERE reason IS NULL
)
"""

CLICKS_SQL = PARSED_LOG_CTE + """
SELECT log_file, line_no, log_day, query_time, user_id, query, result_rank, click_rank, click_url
FROM clicks
"""

BUSIEST_MINUTES_SQL = PARSED_LOG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, minute) AS INTEGER) AS rank, minute, n
FROM (SELECT substr(query_time, 1, 5) AS minute, count(*) AS n FROM clicks GROUP BY 1)
ORDER BY n DESC, minute
LIMIT 10
"""

NORMALIZED_DICTIONARY_SQL = r"""
WITH cleaned AS (
    SELECT regexp_replace(term,
        '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g') AS term, freq
    FROM term_dictionary
)
SELECT term, CAST(length(term) AS INTEGER) AS n_chars, count(*) AS entries, max(freq) AS freq
FROM cleaned WHERE regexp_matches(term, '\p{Han}')
GROUP BY term
"""
