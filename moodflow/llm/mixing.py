"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's documents are spread over hash shards, and each shard's words form
one stream in seeded order, cut into blocks of equal size.  Blocks of the mix are
given to sources one by one to the highest quotient of target and odd divisor,
and a source's blocks to its shards in the same way; each shard then takes its
quota from a seeded block on, going round as often as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.common import column, packed, scratch_table, unpacked

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def capped_targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Share the total size among sources by weight, none above ``repeats`` times its own size.

    ``sources`` has ``source``, ``weight`` and ``source_size``; the result adds
    ``target``.  Sources are ordered by how soon they reach their limit: those up
    to some point take it, and the rest share what remains by weight.
    """
    limit = F.col("source_size") * repeats
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(from_here)
    fits = level * F.col("weight") <= limit
    shared = sources.withColumn("level", level).withColumn("fits", fits)
    # The first level that its own source can take holds for all sources after it.
    common = F.min(F.when(F.col("fits"), F.struct(F.col("source_size") * repeats / F.col("weight"), "level")))
    return shared.withColumn("common", common.over(everything).getField("level")).select(
        "source", "weight", "source_size",
        F.least(F.col("source_size") * float(repeats), F.coalesce(F.col("common") * F.col("weight"), F.lit(float("inf"))))
        .alias("target"),
    )


def apportioned(df: DataFrame, group: list[str], claim: str, seats: str, name: str) -> DataFrame:
    """Give the ``seats`` of each group to its rows by the highest quotients claim / (1, 3, 5, ...).

    ``name`` is unique within a group and settles ties.  A row surely gets the
    seats it would have at a divisor too coarse to give out all, and none beyond
    those at one too fine; only quotients between are ranked.  Adds ``quota``.
    """
    window = Window.partitionBy(*group)
    # In double precision, as the product of two counts can pass 64 bits; null where nobody claims anything.
    fair = F.try_divide(F.col(seats).cast("double") * F.col(claim), F.sum(claim).over(window))
    slack = F.count(F.lit(1)).over(window) / (2 * F.greatest(F.col(seats), F.lit(1)))
    bounded = (
        df.withColumn("fair", F.coalesce(fair, F.lit(0.0)))
        .withColumn("slack", slack)
        .withColumn("sure", F.greatest(F.floor(F.col("fair") * (1 - F.col("slack")) + 0.5), F.lit(0)))
        .withColumn("most", F.floor(F.col("fair") * (1 + F.col("slack")) + 0.5) + 1)
        .withColumn("open", F.col(seats) - F.sum("sure").over(window))
    )
    ranked = bounded.withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("most")))).withColumn(
        "rank",
        F.row_number().over(
            window.orderBy(
                (F.col("seat") > F.col("sure")).asc(),  # the seat already sure stands for the row itself
                F.desc(F.col(claim) / (2 * F.col("seat") - 1)), F.col(name), F.col("seat"),
            )
        )
        - F.count(F.when(F.col("seat") == F.col("sure"), 1)).over(window),
    )
    won = F.sum(F.when((F.col("seat") > F.col("sure")) & (F.col("rank") <= F.col("open")), 1).otherwise(0))
    return ranked.groupBy(*df.columns).agg((F.max("sure") + won).alias("quota"))


def mix_sources(df: DataFrame, weights: DataFrame, repeats: int = 3, block: int = 32, shards: int = 64,
                seed: int = 11, key: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """Add how much of each row the mix takes.

    ``size`` is a row's size in words or tokens, and ``weights`` has one row for
    each ``source`` (null included) with its ``weight``; sources without one get
    nothing.  The mix is as large as all rows together.  Adds ``source_size``,
    ``target`` (the source's share) and ``taken`` (repeats counted, at most
    ``repeats`` times the row's size).  Blocks have ``block`` words, or fewer if
    the smallest source would get too few of them.  Rows of null or equal keys are told apart by
    size only, and rows alike in both may swap places between runs.  Columns named
    like a result are replaced.

    Only the tables of sources and of sources by shard, bounded by their number,
    pass through single groups.
    """
    order = F.xxhash64(column(key), column(size), F.lit(seed))
    rows = packed(
        df, source=column(source), size=F.coalesce(column(size), F.lit(0)), order=order, shard=F.pmod(order, F.lit(shards))
    )
    held = scratch_table(rows.groupBy("source", "shard").agg(F.sum("size").alias("held")), "shares")
    sized = held.groupBy("source").agg(F.sum("held").alias("source_size"))
    weighed = sized.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", F.coalesce("w.weight", F.lit(0)).alias("weight"), "source_size"
    )
    targets = capped_targets(weighed.where("weight > 0"), repeats)
    # The smallest source, too, gets a few blocks in each of its shards.
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(Window.partitionBy())
    size_of_block = F.greatest(F.least(F.floor(smallest / (16 * shards)), F.lit(block)), F.lit(1))
    targets = targets.withColumn("block", F.coalesce(size_of_block, F.lit(1)).cast("bigint"))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / F.col("block")).cast("bigint")
    quotas = apportioned(targets.withColumn("blocks", blocks), [], "target", "blocks", "source")
    split = held.alias("h").join(quotas.alias("q"), F.col("h.source").eqNullSafe(F.col("q.source")), "left").select(
        F.coalesce("h.source", F.lit("")).alias("name"), F.col("h.source").isNull().alias("unnamed"), "shard", "held",
        "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce("quota", F.lit(0)).alias("total"),
        F.coalesce("block", F.lit(1)).alias("block"),
    )
    split = apportioned(split, ["name", "unnamed"], "held", "total", "shard")
    most = F.col("held") * repeats
    words = F.col("quota") * F.col("block")
    wanted = F.when(words > most - F.col("block"), F.when(F.col("quota") > 0, most).otherwise(0)).otherwise(words)
    seeded = F.pmod(F.xxhash64("name", "shard", F.lit(seed)), F.greatest(F.call_function("div", F.col("held"), F.col("block")), F.lit(1)))
    plan = split.select(
        "name", "unnamed", "shard", "held", "source_size", "target",
        wanted.alias("wanted"), (seeded * F.col("block")).alias("start"),
    )
    plan = scratch_table(plan, "quotas")
    stream = Window.partitionBy("source", "shard").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum("size").over(stream))
    matched = placed.join(
        F.broadcast(plan),
        (F.coalesce(placed["source"], F.lit("")) == plan["name"])
        & (placed["source"].isNull() == plan["unnamed"])
        & (placed["shard"] == plan["shard"]),
    )
    rounds = F.call_function("div", F.col("wanted"), F.greatest(F.col("held"), F.lit(1)))
    rest = F.col("wanted") - rounds * F.col("held")

    def inside(shift: Column) -> Column:
        """Words of the row within the run of ``rest`` words from ``start`` on, moved by ``shift``."""
        first = F.greatest(F.col("end") - F.col("size"), F.col("start") + shift)
        last = F.least(F.col("end"), F.col("start") + rest + shift)
        return F.greatest(last - first, F.lit(0))

    taken = rounds * F.col("size") + inside(F.lit(0)) + inside(-F.col("held"))
    return unpacked(
        matched, df.columns,
        source_size=F.col("source_size"), target=F.col("target"), taken=taken.cast("bigint"),
    )


def cycled_weights(df: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, 1, ... for the sources in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return df.groupBy("source").agg(F.lit(1)).select("source", ((place - 1) % cycle + 1).alias("weight"))


def sized_documents(df: DataFrame) -> DataFrame:
    """Each document's key, source and number of words, counted once and kept."""
    return scratch_table(df.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def source_mix(df: DataFrame) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2 and 3 in turn."""
    documents = sized_documents(df)
    mixed = mix_sources(documents, cycled_weights(documents))
    return mixed.select("doc_id", "size", F.coalesce("source_size", "size").alias("source_size"), "target", "taken")


def whole_copies(mixed: DataFrame, parts: int = 64) -> DataFrame:
    """The ``copies`` of each ``number`` that come closest to what the mix takes of its source.

    Shares of documents are summed over each source from its shortest document to its
    longest, and the running total is rounded.  So a source's copies have as many words
    as the mix takes of it, but for one document at most.
    """
    whole = 1_000_000_000  # shares are whole numbers of this part, so sums are exact
    share = F.round(F.col("taken") / F.col("size") * whole).cast("bigint")
    ranged = mixed.where("size > 0").select("number", "source", "size", "key", share.alias("share")).repartitionByRange(
        parts, "source", "size", "key"
    )
    ranged = scratch_table(ranged.withColumn("part", F.spark_partition_id()), "shares")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("source", "part").agg(F.sum("share").alias("sum"))
    # One row for each source and range.
    starts = sums.select(
        F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "part").orderBy("size", "key").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("end", F.sum("share").over(inside)).join(
        F.broadcast(starts), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))
    )
    rounded = lambda total: F.call_function("div", total + whole // 2, F.lit(whole))
    end = F.col("start") + F.col("end")
    return summed.select("number", (rounded(end) - rounded(end - F.col("share"))).cast("int").alias("copies"))


def mixed_documents(df: DataFrame) -> DataFrame:
    """Repeat or leave out documents as the mix takes them, whole.

    Documents without a key are taken like others.  Those without words are left out.
    """
    key = F.xxhash64(column("doc_id"), F.when(column("doc_id").isNull(), column("text")))
    # Keys can be missing or repeated, so each row has a number of its own.
    rows = scratch_table(
        packed(df, number=F.monotonically_increasing_id(), key=key, source=column("source"), size=word_count(column("text"))),
        "numbered",
    )
    mixed = mix_sources(rows.select("number", "key", "source", "size"), cycled_weights(rows), key="key")
    copies = whole_copies(mixed).where("copies > 0")
    repeated = rows.select("number", "row").join(copies, "number")
    return unpacked(repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), df.columns)
