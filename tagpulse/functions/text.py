"""Text expressions: line splitting, tokenizing, hashtags and display lines.

All are built-in Spark expressions (regex and higher-order functions), so they
run inside the JVM with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tokenizer: a '#' or ASCII letter, then as many ASCII letters and digits as
# possible. Matches are taken left to right without overlap, then lower-cased.
TOKEN_PATTERN = "[#a-zA-Z][a-zA-Z0-9]*"
# Line breaks that cut a text into lines: CRLF counts once, then lone CR or LF.
LINE_BREAK = "\r\n|\r|\n"
# Shown instead when a part of the display line is missing.
DISPLAY_PLACEHOLDER = "*" * 24 + " bad or no tweet!" + "*" * 24
# Day-first header of a windowed leaderboard, around the window end.
REPORT_RULE = "-" * 18


def split_lines(text: Column) -> Column:
    """Array of the lines of a text: k breaks give k + 1 lines, empty ones kept."""
    return F.split(text, LINE_BREAK, -1)


def tokens(line: Column) -> Column:
    """Array of the lower-cased tokens of a line, in text order."""
    return F.transform(F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0), F.lower)


def is_hashtag(token: Column) -> Column:
    return token.startswith("#")


def hashtags(token_array: Column) -> Column:
    """The tokens of an array that start with '#', repeats kept."""
    return F.filter(token_array, is_hashtag)


def utc_time(ts: Column) -> dict[str, Column]:
    """Year, month, day and clock time of a timestamp in UTC, as text.

    They are cut from a timestamp without a zone, so neither the session's time zone
    nor its daylight-saving changes can shift them.
    """
    plain = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).cast("string")
    return {"year": F.substring(plain, 1, 4), "month": F.substring(plain, 6, 2), "day": F.substring(plain, 9, 2),
            "clock": F.substring(plain, 12, 8)}


def display_line(created_at: Column, screen_name: Column, text: Column) -> Column:
    """Month-first time, name and text joined by spaces; the placeholder when any is null."""
    t = utc_time(created_at)
    joined = F.concat(t["month"], F.lit("/"), t["day"], F.lit("/"), t["year"], F.lit(", "), t["clock"], F.lit(" "),
                      screen_name, F.lit(" "), text)
    return F.coalesce(joined, F.lit(DISPLAY_PLACEHOLDER))


def report_header(window_end: Column) -> Column:
    t = utc_time(window_end)
    return F.concat(F.lit(REPORT_RULE + " "), t["day"], F.lit("/"), t["month"], F.lit("/"), t["year"], F.lit(" "), t["clock"],
                    F.lit(" " + REPORT_RULE))
