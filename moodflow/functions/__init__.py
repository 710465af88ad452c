"""Column expressions shared by the operators; all are built-in Spark functions."""

from moodflow.functions.dates import (
    archive_stamp,
    parse_post_time,
    series_time,
    window_key,
)
from moodflow.functions.text import (
    ENGLISH_STOP_WORDS,
    clean_text,
    filtered_words,
    has_any_word,
    remove_stop_words,
    strip_commas,
    tokens,
)
from moodflow.functions.util import as_col, ascii_lower

__all__ = [
    "ENGLISH_STOP_WORDS",
    "archive_stamp",
    "as_col",
    "ascii_lower",
    "clean_text",
    "filtered_words",
    "has_any_word",
    "parse_post_time",
    "remove_stop_words",
    "series_time",
    "strip_commas",
    "tokens",
    "window_key",
]
