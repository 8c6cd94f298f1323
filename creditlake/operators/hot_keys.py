"""Left joins in which one key holds a large share of the rows.

A join sends all rows of a key to one task. Here the rows of every hot key, one
with more rows than a task's fair share, are dealt over several tasks, and the few
rows that they join are repeated for each of these. The result is that of the
plain join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Working column: which share of its key's rows a row belongs to.
SHARE = "_share"
#: Bits in which the keys of a table are marked. They take at most 2**21 rows of 64 bits, however many keys there are.
KEY_BITS = 2**27


def hot_keys(rows: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Keys with more than a ``tasks``-th of all rows, and how many ``shares`` to deal them in.

    There are fewer of them than ``tasks``, by default the number of shuffle partitions.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    fair = rows.agg((F.count(F.lit(1)) / tasks).alias("_fair"))
    return (
        counts.join(F.broadcast(fair), F.col("_n") > F.col("_fair"))
        .where(reduce(Column.__and__, (F.col(k).isNotNull() for k in keys)))
        .select(*keys, F.ceil(F.col("_n") / F.col("_fair")).cast("int").alias("_shares"))
    )


def dealt(rows: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the share that each belongs to, by its content; 0 for keys that aren't hot."""
    content = F.xxhash64(*(F.col(c) for c in rows.columns))
    share = F.coalesce(F.pmod(content, F.col("_shares")).cast("int"), F.lit(0))
    return rows.join(F.broadcast(hot), keys, "left").select(*rows.columns, share.alias(SHARE))


def repeated(rows: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` once for each share of their key."""
    shares = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_shares"), F.lit(1)) - 1))
    return rows.join(F.broadcast(hot), keys, "left").select(*rows.columns, shares.alias(SHARE))


def likely_partners(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without most of those whose key isn't in ``other``, and with all whose key is.

    The keys of ``other`` are marked in a broadcast table of bits by their hash, so no row is shuffled.
    """
    mark = F.pmod(F.xxhash64(*keys), F.lit(KEY_BITS))
    place, bit = F.floor(mark / 64).cast("long"), F.expr("shiftleft(1L, cast(_mark % 64 as int))")
    marked = other.select(mark.alias("_mark")).groupBy(F.floor(F.col("_mark") / 64).cast("long").alias("_place")).agg(F.bit_or(bit).alias("_bits"))
    placed = rows.withColumns({"_mark": mark, "_place": place})
    return placed.join(F.broadcast(marked), "_place").where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


def join_hot_left(left: DataFrame, others: list[DataFrame], keys: list[str], tasks: int | None = None) -> DataFrame:
    """``left`` left-joined to each of ``others`` on ``keys``, its hot keys dealt over several tasks.

    Only rows of ``others`` that are likely to have a partner are sent to these tasks.
    """
    hot = hot_keys(left, keys, tasks)
    out = dealt(left, hot, keys)
    for other in others:
        out = out.join(repeated(likely_partners(other, left, keys), hot, keys), [*keys, SHARE], "left")
    return out.drop(SHARE)


def join_hot_right(left: DataFrame, right: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``keys``, the hot keys of ``right`` dealt over several tasks.

    Rows of ``left`` with a hot key surely have a partner, so an inner join does for them.
    """
    hot = hot_keys(right, keys, tasks)
    few = left.join(F.broadcast(hot), keys, "left_anti").join(right.join(F.broadcast(hot), keys, "left_anti"), keys, "left")
    many = repeated(left.join(F.broadcast(hot), keys, "left_semi"), hot, keys).join(
        dealt(right.join(F.broadcast(hot), keys, "left_semi"), hot, keys), [*keys, SHARE]
    )
    return few.unionByName(many.drop(SHARE))
