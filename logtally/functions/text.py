"""Text column expressions: blank tests, splitting, brackets and time fields.

All of these are Catalyst expressions, so they run inside whole-stage codegen
without moving rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as the JDK's ``\s``: space, tab, LF, VT, FF and CR.
ASCII_WS = r"[ \t\n\x0B\f\r]"
# White space of any kind: the Unicode White_Space property plus the
# information separators U+001C to U+001F that Java also counts as white space.
ANY_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_non_blank(c: Column | str) -> Column:
    """True when the text holds a character that is not white space in Java's sense.

    Java's white space covers tab, line and page breaks, U+001C to U+001F and the
    Unicode space separators such as U+3000, but not the no-break spaces U+00A0,
    U+2007 and U+202F. NULL is treated as blank.
    """
    c = _col(c)
    return F.coalesce(c.rlike(r"\P{javaWhitespace}"), F.lit(False))


def is_blank_any(c: Column | str) -> Column:
    """True for empty text or text made only of white space of any kind."""
    return _col(c).rlike(r"^" + ANY_WS + r"*\z")


def split_on_space(c: Column | str) -> Column:
    """Split at every single space, dropping trailing empty pieces.

    Leading and inner empty pieces are kept, so ``" a  b  "`` gives
    ``["", "a", "", "b"]``. Empty text gives ``[""]`` and text made only of spaces
    gives ``[]``, as splitting a Java string does.
    """
    c = _col(c)
    stripped = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def split_on_whitespace(c: Column | str) -> Column:
    """Split at runs of ASCII white space, dropping trailing empty pieces.

    A line that starts with white space yields a leading empty piece. Empty
    text gives ``[""]`` and text made only of such white space gives ``[]``.
    The pieces are extracted with one cached regex rather than ``split``,
    whose pattern Java compiles again for every row.
    """
    c = _col(c)
    pieces = F.regexp_extract_all(c, F.lit(NON_WS_RUN), 0)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(c.rlike(r"\A" + ASCII_WS) & (F.size(pieces) > 0), F.concat(F.array(F.lit("")), pieces))
        .otherwise(pieces)
    )


# A run of characters other than ASCII white space: one field of a record.
NON_WS_RUN = r"[^ \t\n\x0B\f\r]+"


def split_fields(c: Column | str) -> Column:
    """Split a record at runs of ASCII white space, ignoring it at either end."""
    return F.regexp_extract_all(_col(c), F.lit(NON_WS_RUN), 0)


def typed_field(fields: Column, index: int, dtype: str = "string") -> Column:
    """Field ``index`` (zero-based) of an array, NULL when absent or not convertible."""
    value = F.get(fields, index)
    return value if dtype == "string" else value.try_cast(dtype)


def strip_brackets(c: Column | str) -> Column:
    """Remove every ``[`` and ``]``, inner ones included."""
    return F.translate(_col(c), "[]", "")


def minute_of_day(c: Column | str) -> Column:
    """Cut ``HH:mm:ss`` to ``HH:mm``."""
    return F.substring(_col(c), 1, 5)


def hour_of_day(c: Column | str) -> Column:
    """Cut ``HH:mm:ss`` to ``HH``."""
    return F.substring(_col(c), 1, 2)


def day_in_path(c: Column | str) -> Column:
    """The ``YYYY-MM-DD`` folder of a path such as ``querylog/2026-11-01/a.log``."""
    day = F.regexp_extract(_col(c), r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1)
    return day.try_cast("date")


def is_clock_time(c: Column | str) -> Column:
    """True for ``HH:MM:SS`` with two digits each, hour 00-23, minute and second 00-59."""
    return _col(c).rlike(r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")


def _at_most(bound: str) -> str:
    """Regex for digit strings of len(bound) digits, no leading zero, at most ``bound``."""
    alts = []
    for i, digit in enumerate(bound):
        low = "1" if i == 0 else "0"
        high = int(digit) - 1
        if high >= int(low):
            rest = len(bound) - i - 1
            tail = f"[0-9]{{{rest}}}" if rest else ""
            alts.append(bound[:i] + f"[{low}-{high}]" + tail)
    alts.append(bound)
    return "|".join(alts)


def int32_pattern() -> str:
    """Regex for an optionally signed decimal integer in the 32-bit range."""
    shorter = "0|[1-9][0-9]{0,8}"
    positive = f"\\+?0*(?:{shorter}|{_at_most(str(2**31 - 1))})"
    negative = f"-0*(?:{shorter}|{_at_most(str(2**31))})"
    return f"(?:{positive}|{negative})"


def is_int32(c: Column | str) -> Column:
    """True for an optionally signed run of decimal digits in the 32-bit range."""
    return _col(c).rlike(r"\A" + int32_pattern() + r"\z")


def seconds_of_day(c: Column | str) -> Column:
    """Seconds since midnight of a valid ``HH:MM:SS`` text, NULL for other text.

    The optimizer may evaluate this before rows with invalid times are dropped,
    so it must not fail on them.
    """
    c = _col(c)
    return (
        F.substring(c, 1, 2).try_cast("int") * 3600
        + F.substring(c, 4, 2).try_cast("int") * 60
        + F.substring(c, 7, 2).try_cast("int")
    )


def url_host(c: Column | str) -> Column:
    """Host of a URL: drop ``scheme://``, cut before ``/ ? # :``, lower-case ASCII."""
    no_scheme = F.regexp_replace(_col(c), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_extract(no_scheme, r"^([^/?#:]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
