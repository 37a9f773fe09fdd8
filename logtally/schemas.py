"""Explicit schemas of the input tables, so no job depends on schema inference."""

from pyspark.sql import types as T

QUERY_LOG = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

TERM_DICTIONARY = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("nature", T.StringType()),
        T.StructField("freq", T.LongType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STUDENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

STUDENT_ARRIVALS = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("emp_id", T.LongType()),
        T.StructField("dept_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("dept_id", T.LongType()),
        T.StructField("dept_name", T.StringType()),
    ]
)

MOVIE_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("epoch_seconds", T.LongType()),
    ]
)

# The parsed click table written by the log ingest job.
CLICKS = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("log_day", T.DateType()),
        T.StructField("query_time", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("result_rank", T.IntegerType()),
        T.StructField("click_rank", T.IntegerType()),
        T.StructField("click_url", T.StringType()),
    ]
)

REJECTED_LINES = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("log_day", T.DateType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLES = {
    "query_log": QUERY_LOG,
    "term_dictionary": TERM_DICTIONARY,
    "text_lines": TEXT_LINES,
    "students": STUDENTS,
    "student_arrivals": STUDENT_ARRIVALS,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "movie_ratings": MOVIE_RATINGS,
}
