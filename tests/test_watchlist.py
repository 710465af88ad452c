"""Handles, accounts and watchlist operators; positions; CSV round trips.

Handles and account names are made up for the tests.
"""

import csv
import os

from pyspark.sql import functions as F

from moodflow.operators import watchlist as watch_ops
from moodflow.operators.indexing import with_consecutive_index
from moodflow.plans import watchlist as watch_plans
from moodflow.sinks.tables import write_csv_table
from moodflow.sources.tables import read_training_csv, read_watchlist_csv

BIG = 9007199254740993


def _handles(spark):
    rows = [
        (0, "﻿handles"), (1, "Alice"), (2, "alice"), (3, "@bob"), (4, " carol"),
        (5, "dave\r"), (6, ""), (7, None), (8, "ÉMILE"), (9, "Alice"), (10, "Zed"),
    ]
    return spark.createDataFrame(rows, "line_no BIGINT, handle STRING")


def _accounts(spark):
    rows = [(11, "alice"), (12, "ALICE"), (13, "bob"), (14, "carol"), (15, "dave"), (16, "émile"), (BIG, "zed")]
    return spark.createDataFrame(rows, "account_id BIGINT, screen_name STRING")


def test_resolve_and_unresolved_partition_the_lines(spark):
    handles, accounts = _handles(spark), _accounts(spark)
    resolved = {(r.line_no, r.account_id) for r in watch_ops.resolve_handles(handles, accounts).collect()}
    assert resolved == {(1, 11), (1, 12), (2, 11), (2, 12), (9, 11), (9, 12), (10, BIG)}
    unresolved = sorted(r.line_no for r in watch_ops.unresolved_handles(handles, accounts).collect())
    assert unresolved == [0, 3, 4, 5, 6, 7, 8]
    assert set(unresolved) | {line for line, _ in resolved} == set(range(11))


def test_case_of_handles_does_not_change_matches(spark):
    handles, accounts = _handles(spark), _accounts(spark)
    upper = handles.withColumn("handle", F.upper("handle"))
    before = {(r.line_no, r.account_id) for r in watch_ops.resolve_handles(handles, accounts).collect()}
    after = {(r.line_no, r.account_id) for r in watch_ops.resolve_handles(upper, accounts).collect()}
    # Upper-casing also folds "é" to "É", which ASCII-only matching must not equate.
    assert before == after


def test_stale_entries(spark):
    watchlist = spark.createDataFrame(
        [(0, "Alice", 11), (1, "bobby", 13), (2, "ghost", 99), (3, "CAROL", 14)],
        "position BIGINT, name STRING, id BIGINT",
    )
    rows = {r.position: (r.reason, r.current_name) for r in
            watch_ops.stale_watchlist_entries(watchlist, _accounts(spark)).collect()}
    assert rows == {1: ("renamed", "bob"), 2: ("missing_account", None)}


def test_head_and_followed_ids_keep_repeats_and_digits(spark):
    rows = [(i, f"n{i}", 1000 + (i % 40)) for i in range(120)] + [(500, "big", BIG)]
    watchlist = spark.createDataFrame(rows, "position BIGINT, name STRING, id BIGINT").repartition(7)
    head = watch_ops.watchlist_head(watchlist, 50).collect()
    assert sorted(r.position for r in head) == list(range(50))
    small = watch_ops.watchlist_head(watchlist.where("position >= 500"), 50).collect()
    assert [(r.position, r.id) for r in small] == [(500, BIG)]
    texts = watchlist.where("position = 500").select(F.col("id").cast("string").alias("t")).first().t
    assert texts == str(BIG)


def test_filter_followed_one_row_per_post(spark):
    posts = spark.createDataFrame(
        [(1, 1000), (2, 1000), (3, 2000), (4, None), (5, 1001)], "post_id BIGINT, author_id BIGINT"
    )
    watchlist = spark.createDataFrame(
        [(0, "a", 1000), (1, "a-again", 1000), (2, "b", 1001)], "position BIGINT, name STRING, id BIGINT"
    )
    everyone = sorted(r.post_id for r in watch_ops.filter_followed(posts, watchlist).collect())
    assert everyone == [1, 2, 5]
    first_two = sorted(r.post_id for r in watch_ops.filter_followed(posts, watchlist, n=2).collect())
    assert first_two == [1, 2]


def test_consecutive_index_matches_sorted_order(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.randrange(0, 500), rng.randrange(0, 10**18)) for _ in range(3000)]
    rows = list({(a, b) for a, b in rows})
    df = spark.createDataFrame(rows, "line_no BIGINT, account_id BIGINT").repartition(13)
    numbered = with_consecutive_index(df, ["line_no", "account_id"], "position").collect()
    expected = {row: i for i, row in enumerate(sorted(rows))}
    assert len(numbered) == len(rows)
    for r in numbered:
        assert r.position == expected[(r.line_no, r.account_id)]


def test_training_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up tweets with quotes, commas, newlines, padding and odd characters.
    texts = ['say "hi", ok', "line1\nline2", "", "  padded  ", 'back\\slash "q"', "cr\r\nx",
             " nbsp​", '"', ",,,", "emoji 🚀 and ñ", "\\N", "null"]
    df = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(texts)], "id BIGINT, label INT, tweet STRING")
    target = str(tmp_path / "training")
    write_csv_table(df, target)
    back = read_training_csv(spark, target).select("id", "label", F.coalesce("tweet", F.lit("")).alias("tweet"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_resolve_watchlist_writes_and_reuses(spark, tmp_path):
    tables = tmp_path / "tables"
    os.makedirs(tables)
    _handles(spark).write.parquet(str(tables / "handles.parquet"))
    _accounts(spark).withColumn("display_name", F.lit(None).cast("string")).write.parquet(
        str(tables / "accounts.parquet"))
    target = str(tmp_path / "out")
    first = watch_plans.resolve_watchlist(spark, str(tables), target).orderBy("position").collect()
    assert [(r.position, r.name, r.id) for r in first] == [
        (0, "Alice", 11), (1, "Alice", 12), (2, "alice", 11), (3, "alice", 12),
        (4, "Alice", 11), (5, "Alice", 12), (6, "Zed", BIG),
    ]
    again = watch_plans.resolve_watchlist(spark, str(tables), target).orderBy("position").collect()
    assert again == first
    written = []
    for part in sorted((tmp_path / "out" / "unresolved").glob("part-*.csv")):
        with open(part, newline="", encoding="utf-8") as file:
            written += [int(row["line_no"]) for row in csv.DictReader(file)]
    assert written == [0, 3, 4, 5, 6, 7, 8]
    assert read_watchlist_csv(spark, target + "/watchlist").where(F.col("id") == BIG).count() == 1


def test_resolve_watchlist_reads_a_handle_file(spark, tmp_path):
    _accounts(spark).write.parquet(str(tmp_path / "accounts.parquet"))
    handles = tmp_path / "handles.csv"
    handles.write_text("handle\nZed\nnobody\nalice\n")
    found = watch_plans.resolve_watchlist(spark, str(tmp_path), str(tmp_path / "out"), handles_csv=str(handles))
    assert sorted((r.position, r.name, r.id) for r in found.collect()) == [(0, "Zed", BIG), (1, "alice", 11), (2, "alice", 12)]


def test_resolve_watchlist_fails_and_writes_nothing_when_nothing_matches(spark, tmp_path):
    import pytest

    tables = tmp_path / "tables"
    os.makedirs(tables)
    spark.createDataFrame([(0, "nobody"), (1, None)], "line_no BIGINT, handle STRING").write.parquet(
        str(tables / "handles.parquet"))
    _accounts(spark).write.parquet(str(tables / "accounts.parquet"))
    target = tmp_path / "out"
    with pytest.raises(watch_plans.NoHandleResolved):
        watch_plans.resolve_watchlist(spark, str(tables), str(target))
    assert not target.exists()


def test_training_csv_reader_on_awkward_lines(spark, tmp_path):
    # A made-up training file: doubled quotes, a quoted newline, a bad label and an empty text.
    path = tmp_path / "train.csv"
    path.write_text('id,label,tweet\n1,0,"say ""hi"", ok"\n2,x,bad\n3,1,\n4,1,"two\nlines"\n')
    rows = {r.id: (r.label, r.tweet) for r in read_training_csv(spark, str(path)).collect()}
    assert rows == {1: (0, 'say "hi", ok'), 2: (None, "bad"), 3: (1, None), 4: (1, "two\nlines")}
