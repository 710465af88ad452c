"""Column functions on small hand-built rows, including awkward text."""

import hashlib
import math

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from moodflow.functions import (
    ENGLISH_STOP_WORDS,
    clean_text,
    filtered_words,
    has_any_word,
    parse_post_time,
    strip_commas,
    tokens,
)
from moodflow.functions.util import ascii_lower

CLEANING_CASES = [
    ("  Up 5%, BUY! https://t.co/Ab1 now ", "up  buy  now"),
    ("see www.example.org/x ok", "see  ok"),
    ("awww so cute", "a cute"),
    ("Don't @Bob #Win $ABC", "dont bob win abc"),
    ("a,b\tc\nd", "abc\nd"),
    ("café 😀", "caf "),
    ("123 !!!", " "),
    ("http", "http"),
    ("www\rab cd", " cd"),
    ("\n hi \t", "hi"),
    ("http://a.b next word", "next word"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CLEANING_CASES)], "i INT, s STRING")
    got = {r.i: r.c for r in df.select("i", clean_text("s").alias("c")).collect()}
    for i, (_, expected) in enumerate(CLEANING_CASES):
        assert got[i] == expected, CLEANING_CASES[i]


def test_clean_text_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "s STRING")
    assert df.select(clean_text("s").alias("c")).first().c is None


TOKEN_CASES = [
    ("Up 5%, BUY! https://t.co/Ab1 now", ["up", "5", "buy", "https", "t", "co", "ab1", "now"],
     ["5", "buy", "https", "co", "ab1"]),
    ("Don't @Bob #Win", ["don", "t", "bob", "win"], ["bob", "win"]),
    ("café", ["caf"], ["caf"]),
    ("not no up down NOT", ["not", "no", "up", "down", "not"], []),
    ("", [], []),
    (",,,", [], []),
    ("snake_case x2 x2", ["snake_case", "x2", "x2"], ["snake_case", "x2", "x2"]),
]


def test_tokens_and_filtered_words(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TOKEN_CASES)], "i INT, t STRING")
    rows = {r.i: r for r in df.select("i", tokens("t").alias("tk"), filtered_words("t").alias("fw")).collect()}
    for i, (_, expected_tokens, expected_words) in enumerate(TOKEN_CASES):
        assert rows[i].tk == expected_tokens
        assert rows[i].fw == expected_words


def test_tokens_agree_with_mllib_stages(spark):
    # Made-up texts with mixed scripts, emoji, tabs and odd white space.
    texts = [
        "İstanbul KELVIN straße",
        "tab\there nbsp​zero width",
        "Émile's \U0001F680 rocket #Crypto @me $TICK +5%",
        "UPPER lower MiXeD 123abc_DEF",
        " line sep",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "tweet STRING")
    staged = RegexTokenizer(inputCol="tweet", outputCol="tk", pattern="\\W").transform(df)
    staged = StopWordsRemover(inputCol="tk", outputCol="fw").transform(staged)
    out = staged.select("tk", "fw", tokens("tweet").alias("tk2"), filtered_words("tweet").alias("fw2")).collect()
    for row in out:
        assert row.tk == row.tk2
        assert row.fw == row.fw2


def test_stop_list_is_mllib_default():
    from pyspark.ml.feature import StopWordsRemover as Remover

    assert list(ENGLISH_STOP_WORDS) == Remover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_strip_commas_only_removes_commas(spark):
    df = spark.createDataFrame([("a,b，c ,, d",), (",,,",), (None,)], "s STRING")
    got = [r.s2 for r in df.select(strip_commas("s").alias("s2")).collect()]
    assert got == ["ab，c  d", "", None]


POST_TIME_CASES = [
    ("Mon Jan 01 00:00:07 +0000 2024", "2024-01-01 00:00:07"),
    ("Mon Jan 1 00:00:07 +0000 2024", "2024-01-01 00:00:07"),
    ("Fri Jan 01 00:00:07 +0000 2024", "2024-01-01 00:00:07"),
    ("Mon Jan 01 00:00:07 +0100 2024", "2023-12-31 23:00:07"),
    ("Mon May 05 01:00:07 +0100 2031", "2031-05-05 00:00:07"),
    ("Mon May 05 13:04:07 -0500 2031", "2031-05-05 18:04:07"),
    ("Mon May 05 13:04:07 +0530 2031", "2031-05-05 07:34:07"),
    ("Fri Feb 30 00:00:07 +0000 2024", None),
    ("junk", None),
    ("", None),
    ("2031-05-05T00:00:07Z", None),
    ("Xyz May 05 13:04:07 +0000 2031", None),
    (None, None),
]


def test_parse_post_time_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(POST_TIME_CASES)], "i INT, s STRING")
    got = {
        r.i: r.t
        for r in df.select("i", F.date_format(parse_post_time("s"), "yyyy-MM-dd HH:mm:ss").alias("t")).collect()
    }
    for i, (_, expected) in enumerate(POST_TIME_CASES):
        assert got[i] == expected, POST_TIME_CASES[i]


def _python_weight(word: str) -> float:
    return (hashlib.md5(word.encode("utf-8")).digest()[0] - 128) / 32


def test_keyword_match_is_whole_word_and_case_free(spark):
    df = spark.createDataFrame(
        [(1, "Huge RALLY today"), (2, "rallying cry"), (3, "crash."), (4, None), (5, ""), (6, "Crash_test")],
        "i INT, t STRING",
    )
    kept = sorted(r.i for r in df.where(has_any_word(F.col("t"), ["Rally", "CRASH"])).collect())
    assert kept == [1, 3]


def test_ascii_lower_leaves_other_letters(spark):
    df = spark.createDataFrame([("AbÇÉ_Z",)], "s STRING")
    assert df.select(ascii_lower("s").alias("x")).first().x == "abÇÉ_z"
