"""Batch jobs over handles, accounts and the watchlist."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import feed as feed_ops
from moodflow.operators import watchlist as watch_ops
from moodflow.operators.indexing import with_consecutive_index
from moodflow.plans.inputs import feed_lines, table
from moodflow.session import fingerprint, join_path, workspace
from moodflow.sinks.files import path_exists, write_text_atomically
from moodflow.sinks.tables import write_csv_table, write_watchlist_csv
from moodflow.sinks.versions import publish_version
from moodflow.sources.tables import read_handles_csv, read_watchlist_csv, table_path


def watchlist_head(spark: SparkSession, tables_dir: str, n: int = watch_ops.FOLLOW_LIMIT) -> DataFrame:
    """The first ``n`` watchlist entries in list order."""
    return watch_ops.watchlist_head(table(spark, tables_dir, "watchlist"), n).select("position", "name", "id")


def followed_account_ids(spark: SparkSession, tables_dir: str, n: int = watch_ops.FOLLOW_LIMIT) -> DataFrame:
    """The follow list handed to the feed: head ids as plain decimal text."""
    head = watch_ops.watchlist_head(table(spark, tables_dir, "watchlist"), n)
    return head.select("position", F.col("id").cast("string").alias("id_text"))


def resolve_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed handle's matching accounts, keeping the list's spelling and repeats."""
    return watch_ops.resolve_handles(table(spark, tables_dir, "handles"), table(spark, tables_dir, "accounts"))


def unresolved_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed handles that match no account."""
    return watch_ops.unresolved_handles(table(spark, tables_dir, "handles"), table(spark, tables_dir, "accounts"))


def stale_watchlist_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist entries whose account is gone or renamed."""
    return watch_ops.stale_watchlist_entries(table(spark, tables_dir, "watchlist"), table(spark, tables_dir, "accounts"))


def watchlist_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids resolved from handles but not on the watchlist, and the reverse."""
    resolved = resolve_handles(spark, tables_dir)
    return watch_ops.watchlist_drift(resolved, table(spark, tables_dir, "watchlist"))


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed traffic of every watchlist entry."""
    posts = feed_ops.feed_posts(feed_lines(spark, tables_dir))
    return watch_ops.watchlist_coverage(
        table(spark, tables_dir, "watchlist"), posts, table(spark, tables_dir, "accounts")
    )


class NoHandleResolved(RuntimeError):
    """Raised when not one handle of the list matches an account."""


def resolve_watchlist(spark: SparkSession, tables_dir: str, target: str | None = None,
                      handles_csv: str | None = None) -> DataFrame:
    """Resolve the handle list into a saved watchlist CSV, or reuse the saved one.

    The handles come from the ``handles`` table, or from the file ``handles_csv``.

    Positions number the resolved (line, account) pairs from 0 in order of
    line then account id.  Unresolved handles are written, in line order,
    to a report beside the watchlist.  When nothing resolves the job raises
    and writes nothing.
    """
    if target is None:
        target = workspace(spark, "watchlist", fingerprint(handles_csv or table_path(tables_dir, "handles")))
    saved = target + "/watchlist"
    if path_exists(spark, saved + "/_SUCCESS"):
        return read_watchlist_csv(spark, saved)
    handles = read_handles_csv(spark, handles_csv) if handles_csv else table(spark, tables_dir, "handles")
    accounts = table(spark, tables_dir, "accounts")
    resolved = watch_ops.resolve_handles(handles, accounts)
    if resolved.isEmpty():
        raise NoHandleResolved("no handle of the list matches an account")
    numbered = with_consecutive_index(resolved, ["line_no", "account_id"], "position")
    rows = numbered.select(
        "position", F.col("handle").alias("name"), F.col("account_id").alias("id")
    )
    # The saved watchlist ends the job, so the report comes first.
    unresolved = watch_ops.unresolved_handles(handles, accounts).orderBy("line_no")
    write_csv_table(unresolved, target + "/unresolved")
    write_watchlist_csv(rows, saved)
    return read_watchlist_csv(spark, saved)


class EmptyWatchlist(RuntimeError):
    """Raised when a refreshed watchlist would have no account."""


def refresh_watchlist(spark: SparkSession, tables_dir: str, target: str | None = None,
                      handles_csv: str | None = None, versions: str | None = None,
                      valid_from: str | None = None) -> DataFrame:
    """Bring the watchlist up to date with the handle list and the account directory.

    Each refresh is a folder of its own under ``target``: the new watchlist as CSV, the
    changes, the removed entries and the unresolved handles.  The file ``_current``
    names the newest complete one, so a failed refresh leaves the old list in force.
    The handles come from the ``handles`` table, or from the file ``handles_csv``.

    ``versions`` names the folder of versions that a running ingest job follows.  The new
    list is added there and takes effect at ``valid_from``, a time in ISO format, or at once.
    """
    if target is None:
        target = workspace(spark, "refreshed", fingerprint(table_path(tables_dir, "watchlist")))
    watchlist, accounts = table(spark, tables_dir, "watchlist"), table(spark, tables_dir, "accounts")
    handles = read_handles_csv(spark, handles_csv) if handles_csv else table(spark, tables_dir, "handles")
    version = uuid.uuid4().hex
    folder = join_path(target, version)
    changes = watch_ops.refreshed_watchlist(watchlist, handles, accounts)
    changes.write.parquet(join_path(folder, "changes"))
    changes = spark.read.schema(changes.schema).parquet(join_path(folder, "changes"))
    if changes.isEmpty():
        raise EmptyWatchlist("no account of the watchlist or the handle list is in the directory")
    gone = watchlist.join(accounts, watchlist["id"] == accounts["account_id"], "left_anti")
    write_csv_table(gone.orderBy("position"), join_path(folder, "removed"))
    write_csv_table(watch_ops.unresolved_handles(handles, accounts).orderBy("line_no"), join_path(folder, "unresolved"))
    write_watchlist_csv(changes, join_path(folder, "watchlist"))
    write_text_atomically(spark, join_path(target, "_current"), version)
    if versions:
        start = dt.datetime.fromisoformat(valid_from) if valid_from else dt.datetime.now(dt.timezone.utc)
        publish_version(changes, versions, start)
    return changes


def suggest_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handles that watchlist accounts mention but that are not listed yet."""
    posts = feed_lines(spark, tables_dir).where("is_post")
    return watch_ops.suggested_handles(
        posts, *[table(spark, tables_dir, name) for name in ("watchlist", "handles", "accounts")]
    )
