"""Row numbering within groups of any size.

``Window.partitionBy(g).orderBy(o)`` pulls each whole group into one task,
which is fine for a bracket of 64 teams but not for "every team of a season"
or "every row of the table". :func:`positions` numbers rows with a total
sort instead: the sort range-partitions the rows across tasks, each task
numbers its own contiguous slice, and a small table of per-slice counts gives
every slice its offset within its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.session import materialize


def positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1..n within each group, following ``order``.

    Rows that tie on ``order`` are ordered by their position in the input. That
    tiebreaker is also the last sort key, so even a run of identical rows (a
    group of copies) is split across slices by the range partitioner instead
    of landing in one task. The sorted, tagged rows are checkpointed to the
    shared folder, so the slice ids survive a lost executor and both uses
    below see the same rows.
    """
    sort_keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order) + [F.col("_tiebreak").asc()]
    tagged = materialize(
        df.withColumn("_tiebreak", F.monotonically_increasing_id())
        .orderBy(*sort_keys)
        .drop("_tiebreak")
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_rowid", F.monotonically_increasing_id())
    )
    per_slice = tagged.groupBy(*group_cols, "_slice").agg(
        F.min("_rowid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # One row per (group, slice): at most groups + slices rows, since each
    # slice holds a contiguous run of groups. Each window partition holds at
    # most one row per slice (with no group columns, the one partition holds
    # exactly one row per slice).
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *[F.col(g).alias(f"_g_{g}") for g in group_cols],
        F.col("_slice").alias("_o_slice"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [tagged["_slice"] == offsets["_o_slice"]]
    cond += [tagged[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group_cols]
    joined = tagged.join(offsets, cond, "inner")
    position = (F.col("_offset") + (F.col("_rowid") - F.col("_first")) + 1).cast("long")
    return joined.select(*[tagged[c] for c in df.columns], position.alias(name))
