"""Resolution of not-modified revisits in web archives.

A crawler that asks for an unchanged page again gets no content, only a note that
an earlier response still holds.  Each such revisit is matched by canonical URL to
the latest earlier full response; if its validators agree, the record is completed
with that response's content and with the headers that a not-modified answer may
renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored content or the connection stay those of the full response.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer",
    "transfer-encoding", "upgrade",
]
TRACKING = r"(?:utm_[^=&]*|ref|fbclid|gclid)"


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page.

    Scheme, ``www.``, default port, fragment, tracking parameters and a final slash
    go; the host is lower-cased and the other parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(f"^{TRACKING}(?:=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.element_at(headers, name)


def _plain_tag(tag: Column) -> Column:
    """An entity tag without its mark for weak validation."""
    return F.regexp_replace(tag, r"^W/", "")


def merged_headers(stored: Column, renewed: Column) -> Column:
    """The stored headers, with those that the revisit may renew taken from it."""
    allowed = F.map_filter(renewed, lambda name, _: ~name.isin(FIXED_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(allowed), name)), allowed)


def resolve_revisits(records: DataFrame, slice_seconds: int = 6 * 3600) -> DataFrame:
    """Complete each revisit from the latest earlier full response for its page.

    ``records`` has ``record_id`` (unique), ``url``, ``fetched_at``, ``kind``
    ('response' or 'revisit'), ``headers`` (a map with lower-case names) and
    ``body``; other columns are ignored.  Returns one row for each revisit:
    ``record_id``, ``url``, ``page`` (the canonical URL), ``fetched_at``,
    ``response_id``, ``outcome``, ``headers`` and ``body``.

    ``outcome`` is 'resolved'; 'changed' if entity tags, or in their absence times
    of last change, differ; 'unvalidated' if neither can be compared; or 'missing'
    without an earlier response.  Only resolved rows have a body; the others keep
    their own headers.  Records without URL or time can't be matched.  Of responses
    at one time the one with the greatest id counts.

    A page's records are searched by slices of time, and the last response of the
    slices before is carried over, so a page that is fetched all the time is spread.
    """
    own = F.coalesce(F.col("headers"), F.create_map().cast("map<string,string>"))
    events = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "url", "fetched_at", "kind",
        F.when(F.col("fetched_at").isNotNull(), canonical_url(F.col("url"))).alias("page"),
        F.floor(F.unix_seconds("fetched_at") / slice_seconds).alias("slice"),
        F.struct(_header(own, "etag").alias("tag"), _header(own, "last-modified").alias("changed")).alias("mark"),
    )
    found = F.struct("fetched_at", "record_id", "mark")
    responses = events.where("kind = 'response' AND page IS NOT NULL")
    ends = responses.groupBy("page", "slice").agg(F.max(found).alias("last"))
    slices = events.where("page IS NOT NULL").select("page", "slice").distinct().join(ends, ["page", "slice"], "left")
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    # Revisits come first among records of one time: a response must be earlier.
    order = Window.partitionBy("page", "slice").orderBy("fetched_at", F.desc("kind"), "record_id")
    within = F.last(F.when(F.col("kind") == "response", found), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    dated = events.where("page IS NOT NULL").withColumn("within", within).where("kind = 'revisit'")
    matched = dated.join(carried, ["page", "slice"], "left").withColumn("response", F.coalesce("within", "carried")).select(
        "record_id", "url", "page", "fetched_at", "mark", "response"
    )
    lost = events.where("kind = 'revisit' AND page IS NULL").select(
        "record_id", "url", "page", "fetched_at", "mark", F.lit(None).cast(matched.schema["response"].dataType)
    )
    tag, stored_tag = F.col("mark.tag"), F.col("response.mark.tag")
    changed, stored_changed = F.col("mark.changed"), F.col("response.mark.changed")
    outcome = (
        F.when(F.col("response").isNull(), "missing")
        .when(tag.isNotNull() & stored_tag.isNotNull(), F.when(_plain_tag(tag) == _plain_tag(stored_tag), "resolved").otherwise("changed"))
        .when(changed.isNotNull() & stored_changed.isNotNull(), F.when(changed == stored_changed, "resolved").otherwise("changed"))
        .otherwise("unvalidated")
    )
    judged = matched.union(lost).select(
        "record_id", "url", "page", "fetched_at", F.col("response.record_id").alias("response_id"), outcome.alias("outcome")
    )
    renewed = records.where("kind = 'revisit'").select("record_id", own.alias("renewed"))
    content = records.where("kind = 'response'").select(
        F.col("record_id").alias("content_id"), own.alias("stored"), "body"
    )
    completed = judged.join(renewed, "record_id").join(
        content, (F.col("outcome") == "resolved") & (F.col("response_id") == F.col("content_id")), "left"
    )
    return completed.select(
        "record_id", "url", "page", "fetched_at", "response_id", "outcome",
        F.when(F.col("outcome") == "resolved", merged_headers(F.col("stored"), F.col("renewed")))
        .otherwise(F.col("renewed")).alias("headers"),
        "body",
    )
