"""Post-time parsing and the text formats used for times.

Feed posts carry ``created_at`` as ``Mon May 05 13:04:07 +0000 2031``.  One
layout is accepted: an English weekday name (its agreement with the date is
not checked), month name, a one- or two-digit day, time, a +HHMM/-HHMM
offset and the year.  The instant is normalized to UTC.  Anything else,
including impossible dates such as 30 February, parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodflow.functions.util import as_col

# Layout of created_at after its "Www " weekday prefix (Spark datetime pattern).
POST_TIME_LAYOUT = "MMM d HH:mm:ss Z yyyy"

# English weekday abbreviations accepted as the first word of created_at.
WEEKDAY_PREFIXES = ("mon ", "tue ", "wed ", "thu ", "fri ", "sat ", "sun ")

# Window and score-record times: "2031-05-05 13:04:00".
WINDOW_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"

# Archive stamp, UTC with offset: "2031-05-05T13:04:07.000000+0000".
ARCHIVE_STAMP_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ"

# Series point time, no offset: "2031-05-05T13:05:00.000000".
SERIES_TIME_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_post_time(created_at) -> Column:
    """UTC instant of a created_at string, or null when it does not fit the layout."""
    text = as_col(created_at)
    weekday_ok = F.lower(F.substring(text, 1, 4)).isin(*WEEKDAY_PREFIXES)
    parsed = F.try_to_timestamp(F.substr(text, F.lit(5)), F.lit(POST_TIME_LAYOUT))
    return F.when(weekday_ok, parsed)


def archive_stamp(ts) -> Column:
    """Instant as ``yyyy-MM-ddTHH:mm:ss.SSSSSS+0000`` (the session zone is UTC)."""
    return F.date_format(as_col(ts), ARCHIVE_STAMP_LAYOUT)


def series_time(ts) -> Column:
    """Instant as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` with no offset."""
    return F.date_format(as_col(ts), SERIES_TIME_LAYOUT)


def window_key(start, end) -> Column:
    """Window as score-record key text: ``[start, end]``."""
    return F.format_string(
        "[%s, %s]",
        F.date_format(as_col(start), WINDOW_TIME_LAYOUT),
        F.date_format(as_col(end), WINDOW_TIME_LAYOUT),
    )
