"""Word-frequency jobs over lines of text files.

A line is blank when it holds only white space in Java's sense; blank lines are
dropped. Words are the pieces between single spaces: leading and inner empty
pieces are the word '' and count, trailing ones are dropped. Tabs, symbols,
case and Unicode stay inside words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import text as tx
from logtally.operators import layout
from logtally.operators.ranking import sort_by, sort_by_key, take_first, top_k, top_k_per_group
from logtally.operators.transforms import filter_non_blank, swap_pair
from logtally.session import new_run_dir
from logtally.sinks import files as sinks
from logtally.sources.tables import read_table

# Stand-alone symbols that the symbol tally leaves out of the word counts.
SYMBOLS = [",", ".", "!", "#", "$", "%"]


def non_blank_lines(lines: DataFrame, c: str = "line") -> DataFrame:
    """Lines that contain a character other than white space, unchanged."""
    return filter_non_blank(lines, c)


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per space-separated piece of each non-blank line, with its position."""
    kept = non_blank_lines(lines)
    return kept.select(
        "path", "line_no", F.posexplode(tx.split_on_space("line")).alias("pos", "token")
    ).select("path", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of each non-blank line: ``keep`` columns and ``word``."""
    kept = non_blank_lines(layout.spread(lines))
    return kept.select(*keep, F.explode(tx.split_on_space("line")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each distinct word."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def swap_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts with the count first."""
    return swap_pair(word_count(lines), "word", "n")


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per word: ``files`` containing it and total occurrences ``n``.

    Counting per (word, path) first keeps the distinct count a plain second
    aggregate, so no Expand of the input rows is needed.
    """
    per_file = words(lines, ("path",)).groupBy("word", "path").agg(F.count(F.lit(1)).alias("c"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("c").cast("long").alias("n")
    )


def top_words_per_file(lines: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent words of each file: path, rank, word, n."""
    per_file = words(lines, ("path",)).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(per_file, k, ["path"], [F.col("n").desc(), F.col("word")])


def whole_files(lines: DataFrame) -> DataFrame:
    """One row per file: its lines in line_no order joined with '\\n', and their number."""
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    grouped = lines.groupBy("path").agg(parts.alias("_parts"), F.count(F.lit(1)).alias("n_lines"))
    content = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    return grouped.select("path", content.alias("content"), "n_lines")


def symbol_tally_word_count(lines: DataFrame, symbols: list[str] = SYMBOLS) -> DataFrame:
    """Word counts without stand-alone symbols, plus one row tallying the symbols.

    Lines are split at runs of ASCII white space. Columns: kind ('word' or
    'symbols'), word (NULL on the tally row), n. The tally is an aggregate of
    the same pass, so a retried task cannot count its symbols twice.
    """
    kept = non_blank_lines(layout.spread(lines))
    tokens = kept.select(F.explode(tx.split_on_whitespace("line")).alias("token"))
    is_symbol = F.col("token").isin(symbols)
    counts = tokens.groupBy(
        F.when(is_symbol, F.lit("symbols")).otherwise(F.lit("word")).alias("kind"),
        F.when(is_symbol, F.lit(None).cast("string")).otherwise(F.col("token")).alias("word"),
    ).agg(F.count(F.lit(1)).alias("n"))
    word_rows = counts.where(F.col("kind") == "word")
    tally = counts.where(F.col("kind") == "symbols").agg(
        F.lit("symbols").alias("kind"),
        F.lit(None).cast("string").alias("word"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
    )
    return word_rows.unionByName(tally)


# --- Jobs that read a table folder and write outputs --------------------------------


def run_word_count_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Count words and write one ``(word,n)`` text line per word to a new folder.

    The counts are computed once and stored as typed records in ``counts``; the
    text lines in ``text`` are rendered from them, and the stored counts are
    returned, so nothing is counted twice.
    """
    out = out or new_run_dir(spark, "word_count")
    sinks.write_records(word_count(read_table(spark, tables, "text_lines")), f"{out}/counts")
    counts = spark.read.schema("word string, n bigint").parquet(f"{out}/counts")
    sinks.write_pairs_text(counts, f"{out}/text", "word", "n")
    return counts


def run_top_words_job(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The k most frequent words, ranked three equivalent ways over one computation.

    The counts are computed once, kept in memory and on disk, and checkpointed to
    the shared folder. Ranking by count, by the swapped (n, word) key and by a
    top-k selection must agree; the kept copy is released afterwards and the
    returned rows read the checkpoint.
    """
    counts = word_count(read_table(spark, tables, "text_lines"))
    with layout.cached(counts) as kept:
        saved = layout.checkpointed(kept)
        by_count = take_first(sort_by(saved, F.col("n"), False, ["word"]), k)
        swapped = swap_pair(saved, "word", "n")
        by_swapped_key = take_first(sort_by_key(swapped, "n", False, ["word"]), k)
        selected = top_k(saved, k, [F.col("n").desc(), F.col("word")])
        first = [(r.word, r.n) for r in by_count.collect()]
        second = [(r.word, r.n) for r in by_swapped_key.collect()]
        third = [(r.word, r.n) for r in selected.orderBy("rank").collect()]
    if not first == second == third:
        raise AssertionError(f"rankings disagree: {first} / {second} / {third}")
    return selected


def run_count_sinks_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write word counts as one text file, one typed-record file and one SequenceFile.

    Returns the counts reloaded from the typed records.
    """
    out = out or new_run_dir(spark, "count_sinks")
    counts = word_count(read_table(spark, tables, "text_lines"))
    with layout.cached(counts) as kept:
        sinks.write_pairs_text(kept, f"{out}/text", "word", "n", single_file=True)
        sinks.write_records(kept, f"{out}/records", single_file=True)
        sinks.write_sequence_file(kept, f"{out}/sequence", "word", "n", single_file=True)
    return spark.read.schema("word string, n bigint").parquet(f"{out}/records")


def run_non_blank_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that contain a character other than white space, unchanged."""
    return non_blank_lines(read_table(spark, tables, "text_lines"))


def run_line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per space-separated piece of each non-blank line, with its position."""
    return line_tokens(read_table(spark, tables, "text_lines"))


def run_swap_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts with the count first."""
    return swap_word_counts(read_table(spark, tables, "text_lines"))


def run_word_document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Per word: ``files`` containing it and total occurrences ``n``."""
    return word_document_frequency(read_table(spark, tables, "text_lines"))


def run_top_words_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent words of each file: path, rank, word, n."""
    return top_words_per_file(read_table(spark, tables, "text_lines"))


def run_whole_files(spark: SparkSession, tables: str) -> DataFrame:
    """One row per file: its lines in line_no order joined with '\n', and their number."""
    return whole_files(read_table(spark, tables, "text_lines"))


def run_symbol_tally_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts without stand-alone symbols, plus one row tallying the symbols."""
    return symbol_tally_word_count(read_table(spark, tables, "text_lines"))


# --- The same results stated in DuckDB SQL, for the tests ------------------------
# text_lines is a view under its own name. Java white space, for the blank test:
# tab, LF, VT, FF, CR, U+001C-U+001F and the Unicode space, line and paragraph
# separators other than the no-break spaces U+00A0, U+2007 and U+202F.

NON_BLANK_LINES_SQL = r"""
SELECT path, line_no, line FROM text_lines
WHERE regexp_matches(line, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
"""

WORDS_CTE = r"""
WITH kept AS (
    SELECT path, line_no, line FROM text_lines
    WHERE regexp_matches(line, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), words AS (
    SELECT path, line_no, unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM kept
)
"""

WORD_COUNT_SQL = WORDS_CTE + "SELECT word, count(*) AS n FROM words GROUP BY word"

SWAPPED_WORD_COUNT_SQL = WORDS_CTE + "SELECT count(*) AS n, word FROM words GROUP BY word"

WORD_DOCUMENT_FREQUENCY_SQL = WORDS_CTE + """
SELECT word, count(DISTINCT path) AS files, count(*) AS n FROM words GROUP BY word
"""

TOP_WORDS_SQL = WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM words GROUP BY word)
ORDER BY n DESC, word LIMIT 3
"""

TOP_WORDS_PER_FILE_SQL = WORDS_CTE + """
SELECT path, rank, word, n FROM (
    SELECT path, word, n,
           CAST(row_number() OVER (PARTITION BY path ORDER BY n DESC, word) AS INTEGER) AS rank
    FROM (SELECT path, word, count(*) AS n FROM words GROUP BY path, word))
WHERE rank <= 3
"""

LINE_TOKENS_SQL = r"""
WITH kept AS (
    SELECT path, line_no, string_split(rtrim(line, ' '), ' ') AS pieces FROM text_lines
    WHERE regexp_matches(line, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
)
SELECT path, line_no, CAST(i - 1 AS INTEGER) AS pos, pieces[i] AS token
FROM kept, range(1, len(pieces) + 1) AS r(i)
"""

WHOLE_FILES_SQL = """
SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS content, count(*) AS n_lines
FROM text_lines GROUP BY path
"""

SYMBOL_TALLY_WORD_COUNT_SQL = r"""
WITH kept AS (
    SELECT line FROM text_lines
    WHERE regexp_matches(line, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), tokens AS (
    SELECT unnest(regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')) AS token
    FROM kept
)
SELECT 'word' AS kind, token AS word, count(*) AS n FROM tokens
WHERE token NOT IN (',', '.', '!', '#', '$', '%') GROUP BY token
UNION ALL
SELECT 'symbols', NULL, count(*) FROM tokens WHERE token IN (',', '.', '!', '#', '$', '%')
"""
