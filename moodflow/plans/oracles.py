"""Oracle SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the job code states what that job returns,
over views named after the tables.  They are used to test the Spark jobs,
not to run them.  Parts shared by many statements are written once here and
substituted where a file says ``@name@`` (a fragment) or ``@name(expr)@``
(an expression over ``expr``):

* ``@feed_lines@``   CTEs ``feed_lines`` and ``feed``: each raw line's fields,
  post flag, selected text and quarantine reason
* ``@messages@``     CTEs ``topic_records`` and ``messages``: decoded post-topic records
* ``@score_records@``  CTE ``score_records``: validated score records
* ``@filtered_words(x)@``  lower-cased tokens of ``x`` without stop words
* ``@cleaned(x)@``         ``x`` cleaned: lower case, trimmed, links and symbols removed
* ``@stand_in(words)@``    stand-in probability of a word list
"""

from __future__ import annotations

import re
from pathlib import Path

from moodflow.functions.text import ENGLISH_STOP_WORDS

SQL_DIR = Path(__file__).parent

POST_TIME_FORMAT = "%a %b %d %H:%M:%S %z %Y"


def _stop_list() -> str:
    quoted = ", ".join("'" + word.replace("'", "''") + "'" for word in ENGLISH_STOP_WORDS)
    return f"[{quoted}]"


FRAGMENTS = {
    "feed_lines": f"""
feed_lines AS (
  SELECT received_at, raw, keys,
         keys IS NOT NULL AS is_object,
         list_contains(keys, 'created_at') AS has_created_at,
         js ->> '$.created_at' AS created_at,
         timezone('UTC', try_strptime(js ->> '$.created_at', '{POST_TIME_FORMAT}')) AS created_ts,
         TRY_CAST(js ->> '$.id' AS BIGINT) AS post_id,
         TRY_CAST(js ->> '$.user.id' AS BIGINT) AS author_id,
         js ->> '$.lang' AS lang,
         list_contains(keys, 'extended_tweet') AS has_ext,
         list_contains(keys, 'text') AS has_text,
         js ->> '$.extended_tweet.full_text' AS full_text,
         js ->> '$.text' AS short_text
  FROM (
    SELECT *, json_keys(js) AS keys
    FROM (
      SELECT timezone('UTC', received_at) AS received_at, raw,
             CASE WHEN json_valid(raw) AND json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT'
                  THEN raw END AS js
      FROM feed_posts
    )
  )
),
feed AS (
  SELECT *,
         coalesce(is_object AND created_ts IS NOT NULL, false) AS is_post,
         CASE WHEN has_ext THEN full_text WHEN has_text THEN short_text END AS text,
         CASE WHEN NOT is_object THEN 'not_json'
              WHEN NOT has_created_at THEN 'no_created_at'
              WHEN created_ts IS NULL THEN 'bad_created_at'
              WHEN has_ext AND full_text IS NULL THEN 'bad_extended'
              WHEN NOT has_ext AND NOT has_text THEN 'no_text_field' END AS reason
  FROM feed_lines
)""",
    "messages": f"""
topic_records AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS broker_ts, value, payload,
         js ->> '$.created_at' AS created_at,
         timezone('UTC', try_strptime(js ->> '$.created_at', '{POST_TIME_FORMAT}')) AS created_ts,
         js ->> '$.tweet' AS tweet,
         js IS NOT NULL AS obj
  FROM (
    SELECT *,
           CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
                THEN payload END AS js
    FROM (SELECT *, decode(value) AS payload FROM post_topic)
  )
),
topic_checked AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT obj THEN 'not_json'
              WHEN created_at IS NULL THEN 'no_created_at'
              WHEN created_ts IS NULL THEN 'bad_created_at'
              WHEN tweet IS NULL THEN 'no_tweet' END AS reason
  FROM topic_records
),
messages AS (
  SELECT "partition", "offset", broker_ts, created_ts, tweet FROM topic_checked WHERE reason IS NULL
)""",
    "score_records": r"""
score_parts AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS published_at, key, value,
         decode(key) AS key_text, decode(value) AS value_text,
         regexp_extract(decode(key),
           '^([\[{])([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}), ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})([\]}])$',
           ['open', 's', 'e', 'close']) AS k
  FROM score_topic
),
score_records AS (
  SELECT *,
         CASE WHEN key IS NULL THEN 'null_key'
              WHEN NOT key_ok THEN 'bad_key'
              WHEN value IS NULL THEN 'null_value'
              WHEN NOT coalesce(regexp_full_match(value_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                THEN 'bad_value' END AS reason
  FROM (
    SELECT *,
           coalesce(((k.open = '[' AND k.close = ']') OR (k.open = '{' AND k.close = '}'))
                    AND try_strptime(k.s, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                    AND try_strptime(k.e, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS key_ok,
           try_strptime(k.s, '%Y-%m-%d %H:%M:%S') AS window_start,
           try_strptime(k.e, '%Y-%m-%d %H:%M:%S') AS window_end
    FROM score_parts
  )
),
score_points AS (
  SELECT "partition", "offset", published_at,
         '[' || k.s || ', ' || k.e || ']' AS id,
         window_end,
         strftime(window_end, '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp",
         CAST(value_text AS DOUBLE) AS sentiment_score
  FROM score_records WHERE reason IS NULL
)""",
    "stop_words": _stop_list(),
    # Unicode white space (the White_Space property), for RE2 patterns whose \s is ASCII only.
    "unicode_space": r"\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}",
}

EXPRESSIONS = {
    "filtered_words": lambda x: (
        f"list_filter(list_filter(regexp_split_to_array(lower({x}), '[^A-Za-z0-9_]'), lambda w: w <> ''), "
        f"lambda w: NOT list_contains({_stop_list()}, w))"
    ),
    "cleaned": lambda x: (
        f"regexp_replace(regexp_replace(lower({x}), '^[{{space}}]+|[{{space}}]+$', '', 'g'), "
        f"'http[^{{space}}]+|www.[^{{space}}]+|[^a-z\\n ]', '', 'g')"
    ).replace("{space}", FRAGMENTS["unicode_space"]),
    "stand_in": lambda words: (
        f"(1.0 / (1.0 + exp(-(-0.25 + CASE WHEN len({words}) > 0 THEN "
        f"list_sum(list_transform({words}, lambda w: (('0x' || substr(md5(w), 1, 2))::INTEGER - 128) / 32.0)) "
        f"/ len({words}) ELSE 0.0 END))))"
    ),
}

_EXPRESSION = re.compile(r"@(\w+)\(([^@]*)\)@")
_FRAGMENT = re.compile(r"@(\w+)@")


def render(sql: str) -> str:
    """Substitute shared fragments and expressions into a statement.

    Expressions may nest; the innermost is expanded first, until none is left.
    """
    while True:
        expanded = _EXPRESSION.sub(lambda m: EXPRESSIONS[m.group(1)](m.group(2)), sql)
        if expanded == sql:
            break
        sql = expanded
    return _FRAGMENT.sub(lambda m: FRAGMENTS[m.group(1)].strip(), sql)


def oracle_queries() -> dict[str, str]:
    """Every job's oracle SQL, keyed by the job's name."""
    return {path.stem: render(path.read_text()) for path in sorted(SQL_DIR.glob("*.sql"))}
