"""Ordering operators: dense numbering, file order, first-per-key, sequencing.

Numbering a file's rows is the one place where order must be global within a
group. A plain ``row_number()`` window would sort each file in a single task,
and one file may hold a large share of all rows. ``number_within`` instead
counts rows per fixed-size block of the ordering key, turns the block counts
into offsets (a window over the small count table) and numbers rows inside
each block, so no task ever sees more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def number_within(df: DataFrame, group: list[str], order: str, out: str = "item",
                  start: int = 1, block: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out`` = ``start`` + number of rows of the same group with a smaller ``order``.

    ``order`` must be a non-negative integral column that is unique within the group.
    """
    blk = F.floor(F.col(order) / F.lit(block)).alias("_blk")
    with_blk = df.withColumn("_blk", blk)
    counts = with_blk.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*group, "_blk").orderBy(order)
    return (
        with_blk.join(offsets, [*group, "_blk"])
        .withColumn(out, (F.col("_off") + F.row_number().over(inner) - 1 + start).cast("bigint"))
        .drop("_blk", "_off")
    )


def running_total(df: DataFrame, group: list[str], block: Column, order: list[str], value: Column | int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same group, by ``block`` and then ``order``.

    Totals of whole blocks are added up first, so no task holds more than one block of a group, or
    one row for each of its blocks. ``block`` must not be null and must rise with the order.
    """
    counted = df.withColumns({"_block": block, "_value": F.lit(value)})
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy(*group, "_block").agg(F.sum("_value").alias("_sum")).select(
        *group, "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier"))
    inner = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (counted.join(blocks, [*group, "_block"])
            .withColumn(out, (F.col("_earlier") + F.coalesce(F.sum("_value").over(inner), F.lit(0))).cast("bigint"))
            .drop("_block", "_value", "_earlier"))


def file_day(time: str = "file_time") -> Column:
    """The UTC day of a file's time as a block of the file order; files without a time come last."""
    return F.coalesce(F.floor(F.unix_seconds(time) / 86400), F.lit(1 << 40))


def created_notices(feed_files: DataFrame) -> DataFrame:
    """Notices that wrote an object (``ObjectCreated:*``)."""
    return feed_files.where(F.col("event_type").startswith("ObjectCreated"))


def file_times(feed_files: DataFrame, how: str = "latest") -> DataFrame:
    """Per path, the latest (or earliest) modification time among its created notices.

    One row per file, so it is small next to the record tables; the join that
    uses it is left to adaptive execution, which broadcasts it when it is small.
    """
    agg = F.max if how == "latest" else F.min
    return created_notices(feed_files).groupBy(F.col("path").alias("file_path")).agg(
        agg("modification_time").alias("file_time"))


def with_file_order(records: DataFrame, feed_files: DataFrame, row_col: str,
                    out: str = "_order") -> DataFrame:
    """Add ``out`` = struct(file time, path, row): the load order of records.

    Files with no created notice sort last.
    """
    times = file_times(feed_files)
    key = F.struct(
        F.col("file_time").isNull().alias("no_time"),
        F.col("file_time").alias("time"),
        F.col("file_path").alias("path"),
        F.col(row_col).alias("row"),
    )
    return records.join(times, "file_path", "left").withColumn(out, key).drop("file_time")


def first_per_key(df: DataFrame, keys: list[str], order: Column | str, value_cols: list[str]) -> DataFrame:
    """One row per key holding ``value_cols`` of the row with the smallest ``order``.

    An aggregate (``min_by``) rather than a ranking window, so a hot key is
    combined map-side instead of being sorted in one task.
    """
    o = F.col(order) if isinstance(order, str) else order
    packed = F.min_by(F.struct(*[F.col(c) for c in value_cols]), o).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_first")[c].alias(c) for c in value_cols])


def dedupe_by_keys(df: DataFrame, keys: list[str], order: str, ignore_case: bool = False) -> DataFrame:
    """The first row (smallest ``order``) per composite key, optionally comparing keys without case.

    Rows keep their own values; only the comparison is case-folded.
    """
    folded = {f"_k{i}": (F.upper(F.col(k)) if ignore_case else F.col(k)) for i, k in enumerate(keys)}
    return first_per_key(df.withColumns(folded), list(folded), order, df.columns).select(*df.columns)
