"""Watchlist, handle and account operators.

The feed follows accounts by numeric id, while people curate handles.  These
operators resolve handles against the account directory, take the head of
the watchlist, restrict posts to followed accounts and report where the
lists drifted apart.

Handles match screen names ignoring the case of ASCII letters only; nothing
is trimmed, so a handle with ``@``, a space or a CR matches nothing, and null
or empty handles never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.functions.json import json_value, sealed_json
from moodflow.functions.util import ascii_lower, evaluate_once
from moodflow.operators.indexing import with_consecutive_index

# Number of watchlist accounts the feed follows.
FOLLOW_LIMIT = 50


def _handle_keys(handles: DataFrame) -> DataFrame:
    return handles.withColumn(
        "_match", F.when(F.length("handle") > 0, ascii_lower("handle"))
    )


def _account_keys(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "account_id",
        F.when(F.length("screen_name") > 0, ascii_lower("screen_name")).alias("_match"),
    ).where(F.col("_match").isNotNull())


def resolve_handles(handles: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per (handle line, matching account): ``line_no, handle, account_id``.

    Repeated handles match on every line; a handle matching screen names
    that differ only in case yields one row per account.  The join is an
    equi-join on the case-folded key, so Spark picks broadcast or sort-merge
    by the measured size of each side.
    """
    return (
        _handle_keys(handles)
        .join(_account_keys(accounts), "_match", "inner")
        .select("line_no", "handle", "account_id")
    )


def unresolved_handles(handles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Handle lines that match no account, null and empty handles included."""
    keyed = _handle_keys(handles)
    return keyed.join(_account_keys(accounts), "_match", "left_anti").select("line_no", "handle")


def watchlist_head(watchlist: DataFrame, n: int = FOLLOW_LIMIT) -> DataFrame:
    """The ``n`` entries at the smallest positions (all entries when fewer).

    Planned as a top-k: each partition keeps its own ``n`` smallest rows, so
    no more than ``n`` rows per partition ever meet in the final task.
    """
    return watchlist.orderBy("position").limit(n)


def followed_ids(watchlist: DataFrame, n: int | None = FOLLOW_LIMIT) -> DataFrame:
    """Distinct account ids followed: the head ``n`` entries, or every entry when n is None."""
    source = watchlist if n is None else watchlist_head(watchlist, n)
    return source.select(F.col("id").alias("_followed_id")).distinct()


def filter_followed(posts: DataFrame, watchlist: DataFrame, n: int | None = None,
                    author: str = "author_id") -> DataFrame:
    """Keep posts whose author is a followed account (an id listed twice still keeps one row).

    With a head limit the id list holds at most ``n`` rows, a proven bound,
    so it is broadcast.  Without one its size follows the watchlist, and
    Spark decides from measured sizes (broadcast below the threshold,
    sort-merge above it, with skew splitting for a hot author).
    """
    ids = followed_ids(watchlist, n)
    if n is not None:
        ids = F.broadcast(ids)
    return posts.join(ids, posts[author] == ids["_followed_id"], "left_semi")


def with_followed(posts: DataFrame, watchlist: DataFrame, n: int | None = None,
                  author: str = "author_id") -> DataFrame:
    """Add ``followed``: whether the post's author is a followed account.

    Followed ids are distinct, so no post is repeated; the id list is
    broadcast only under a head limit, whose size is proven.
    """
    ids = followed_ids(watchlist, n)
    if n is not None:
        ids = F.broadcast(ids)
    joined = posts.join(ids, posts[author] == ids["_followed_id"], "left")
    return joined.withColumn("followed", F.col("_followed_id").isNotNull()).drop("_followed_id")


def follow_periods(versions: DataFrame, n: int = FOLLOW_LIMIT) -> DataFrame:
    """Who is followed when: ``version``, ``followed_id``, and its period ``[valid_from, valid_until)``.

    ``versions`` has the watchlist's columns with ``version`` and ``valid_from`` (null:
    from the beginning).  A version holds until the next one takes effect; of two that
    start together the later one counts.
    """
    # One row for each version.
    ordered = Window.orderBy(F.col("valid_from").asc_nulls_first(), "version")
    periods = versions.groupBy("version").agg(F.min("valid_from").alias("valid_from"))
    periods = periods.withColumn("valid_until", F.lead("valid_from").over(ordered))
    place = F.row_number().over(Window.partitionBy("version").orderBy("position"))
    heads = versions.withColumn("place", place).where(F.col("place") <= n).select("version", F.col("id").alias("followed_id"))
    return heads.distinct().join(periods, "version")


def filter_followed_then(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep posts whose author was followed at the post's own time, and add that list's ``version``.

    Periods of one account never overlap, so no post is repeated.
    """
    at = F.col("created_ts")
    in_force = (F.col("valid_from").isNull() | (at >= F.col("valid_from"))) & (
        F.col("valid_until").isNull() | (at < F.col("valid_until"))
    )
    joined = posts.join(periods, (F.col("author_id") == F.col("followed_id")) & in_force)
    return joined.drop("followed_id", "valid_from", "valid_until")


def stale_watchlist_entries(watchlist: DataFrame, accounts: DataFrame) -> DataFrame:
    """Watchlist rows whose id is gone from the directory, or whose name was renamed."""
    directory = accounts.select(F.col("account_id"), F.col("screen_name").alias("current_name"))
    joined = watchlist.join(directory, watchlist["id"] == directory["account_id"], "left")
    reason = F.when(F.col("account_id").isNull(), F.lit("missing_account")).when(
        ascii_lower("name") != ascii_lower("current_name"), F.lit("renamed")
    )
    return (
        joined.select(
            "position",
            "id",
            "name",
            F.when(F.col("account_id").isNotNull(), F.col("current_name")).alias("current_name"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def watchlist_drift(resolved: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Ids found only among resolved handles, or only on the watchlist."""
    from_handles = resolved.select(F.col("account_id").alias("id")).distinct().withColumn("_h", F.lit(True))
    from_list = watchlist.select("id").distinct().withColumn("_w", F.lit(True))
    both = from_handles.join(from_list, "id", "full_outer")
    side = F.when(F.col("_w").isNull(), F.lit("handles_only")).when(
        F.col("_h").isNull(), F.lit("watchlist_only")
    )
    return both.select("id", side.alias("side")).where(F.col("side").isNotNull())


def watchlist_coverage(watchlist: DataFrame, posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per watchlist row: its posts, English posts, last post time and directory presence.

    Posts of other authors are dropped first; the rest are reduced per author
    before the join (a partial aggregate runs on each partition first, so a
    prolific author costs one row per partition), leaving a join between two
    tables of watchlist size.
    """
    per_author = filter_followed(posts, watchlist).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("lang") == "en", F.lit(1))).alias("en_posts"),
        F.max("created_ts").alias("last_post"),
    )
    # account_id is unique in the directory, so this join adds no rows.
    directory = accounts.select(F.col("account_id").alias("_dir_id"))
    joined = watchlist.join(per_author, watchlist["id"] == per_author["author_id"], "left").join(
        directory, watchlist["id"] == directory["_dir_id"], "left"
    )
    return joined.select(
        "position",
        "id",
        F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce(F.col("en_posts"), F.lit(0)).cast("bigint").alias("en_posts"),
        F.col("last_post"),
        F.col("_dir_id").isNotNull().alias("in_directory"),
    )


def followed_share_per_window(posts: DataFrame, watchlist: DataFrame, n: int | None = FOLLOW_LIMIT,
                              length: str = "1 minute", author: str = "author_id") -> DataFrame:
    """Per window of post time: all posts, those by followed accounts, and their share.

    Returns ``window_start, window_end, posts, followed_posts, followed_share``
    for every window holding a post.  Both counts come from one aggregation
    pass.
    """
    flagged = with_followed(posts, watchlist, n, author)
    return flagged.groupBy(F.window("created_ts", length).alias("_w")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("followed").alias("followed_posts"),
    ).select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "posts",
        "followed_posts",
        (F.col("followed_posts") / F.col("posts")).alias("followed_share"),
    )


def refreshed_watchlist(watchlist: DataFrame, handles: DataFrame, accounts: DataFrame) -> DataFrame:
    """The watchlist with current names, without gone accounts, and with newly listed ones at its end.

    Returns ``position, name, id, status``; ``status`` is ``kept``, ``renamed`` or
    ``added``.  An id listed twice keeps its first place.
    """
    listed = watchlist.groupBy("id").agg(F.min("position").alias("place"), F.min_by("name", "position").alias("listed_name"))
    renamed = ascii_lower("listed_name") != ascii_lower("screen_name")
    present = accounts.join(listed, accounts["account_id"] == listed["id"]).select(
        F.lit(0).alias("part"), "place", "id", F.col("screen_name").alias("name"),
        F.when(renamed, F.lit("renamed")).otherwise(F.lit("kept")).alias("status"),
    )
    named = resolve_handles(handles, accounts).groupBy("account_id").agg(F.min("line_no").alias("place"))
    new = named.join(listed, named["account_id"] == listed["id"], "left_anti").join(accounts, "account_id").select(
        F.lit(1).alias("part"), "place", F.col("account_id").alias("id"), F.col("screen_name").alias("name"),
        F.lit("added").alias("status"),
    )
    return with_consecutive_index(present.unionByName(new), ["part", "place", "id"], "position").select(
        "position", "name", "id", "status"
    )


def mentioned_handles(posts: DataFrame, raw: str = "raw") -> DataFrame:
    """Each post's ``author_id`` with every ``handle`` it mentions, once, ASCII letters in lower case."""
    parsed = evaluate_once(posts.select("author_id", raw), sealed_json(F.col(raw)).alias("_json"))
    mentions = F.try_variant_get("_json", "$[0].entities.user_mentions", "array<variant>")
    names = F.array_distinct(F.transform(mentions, lambda m: ascii_lower(json_value(m, "string", "$.screen_name"))))
    return parsed.select("author_id", F.explode(names).alias("handle")).where(F.length("handle") > 0)


def suggested_handles(posts: DataFrame, watchlist: DataFrame, handles: DataFrame, accounts: DataFrame,
                      raw: str = "raw") -> DataFrame:
    """Handles that watchlist accounts mention in their posts and that no list has yet.

    ``posts`` has ``author_id`` and the feed line.  Returns ``handle`` (ASCII letters in
    lower case), the ``posts`` and ``authors`` that mention it and whether it is
    ``in_directory``.
    """
    mentioned = mentioned_handles(filter_followed(posts, watchlist), raw)
    counts = mentioned.groupBy("handle").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("author_id").alias("authors")
    )
    directory = accounts.select("account_id", ascii_lower("screen_name").alias("handle"))
    known = (
        handles.select(ascii_lower("handle").alias("handle"))
        .union(watchlist.select(ascii_lower("name")))
        .union(directory.join(watchlist, directory["account_id"] == watchlist["id"], "left_semi").select("handle"))
    )
    in_directory = directory.select("handle").distinct().withColumn("in_directory", F.lit(True))
    return counts.join(known, "handle", "left_anti").join(in_directory, "handle", "left").select(
        "handle", "posts", "authors", F.coalesce("in_directory", F.lit(False)).alias("in_directory")
    )
