"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value) -> Column:
    """Accept a column name or a Column."""
    return F.col(value) if isinstance(value, str) else value


def ascii_lower(value) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is.

    Handle and name matching ignores the case of ASCII letters and nothing
    else, so ``lower`` (which also folds accented and other letters) is not
    used.
    """
    return F.translate(as_col(value), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def evaluate_once(df, *columns):
    """Select ``df``'s columns plus ``columns``, each computed exactly once per row.

    Catalyst may push a later filter below a projection and inline the
    projected expressions into it, so an expensive expression (a JSON parse)
    would run once in the filter and again in the projection.  Filters are
    never pushed below a generator's output, so the new columns are produced
    by ``inline`` of a one-element array: one evaluation per input row, and
    the row count is unchanged.
    """
    bundle = F.inline(F.array(F.struct(*columns)))
    return df.select(*[F.col(c) for c in df.columns], bundle)
