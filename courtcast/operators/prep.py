"""Fitted column statistics (medians, means, deviations) and their application.

Statistics are fitted as small long tables (one row per column) and applied by
turning them into a single row that is broadcast and cross-joined. That row's
size is fixed by the number of columns, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APPROX_MEDIAN_ACCURACY = 10000


def long_values(df: DataFrame, columns: list[str], name_col: str = "feature") -> DataFrame:
    """(name, value) rows for every non-null value of the given columns."""
    cells = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def _names(df: DataFrame, columns: list[str], name_col: str) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], f"{name_col} string, _ord int")


def exact_medians(df: DataFrame, columns: list[str], name_col: str = "feature") -> DataFrame:
    """Exact median of each column's non-null values: the middle value, or the
    mean of the two middle values for an even count; null for no values.

    Nothing is sorted as a whole. Quantile sketches first give two values that the median surely lies
    between, and only the distinct values between them, a small share of all, are counted and put in
    order. ``df`` is read twice.
    """
    values = long_values(df, columns, name_col)
    margin = 2 / APPROX_MEDIAN_ACCURACY  # twice the sketches' error
    near = F.percentile_approx("value", [0.5 - margin, 0.5 + margin], APPROX_MEDIAN_ACCURACY)
    ends = values.groupBy(name_col).agg(
        F.count("value").alias("_n"), near.alias("_near"), F.min("value").alias("_least"), F.max("value").alias("_most")
    )
    few = F.col("_n") <= APPROX_MEDIAN_ACCURACY  # margins are below one value then
    low, high = (F.when(few, F.col(end)).otherwise(F.col("_near")[i]) for i, end in enumerate(("_least", "_most")))
    ends = ends.select(name_col, "_n", low.alias("_low"), high.alias("_high"))
    # One row per column is broadcast. Values below the range only count, so they can stand at its lower end.
    counted = (
        values.join(F.broadcast(ends), name_col)
        .where(F.col("value") <= F.col("_high"))
        .groupBy(name_col, "_n", F.greatest("value", "_low").alias("value"))
        .agg(F.count(F.lit(1)).alias("_times"))
    )
    last = F.sum("_times").over(Window.partitionBy(name_col).orderBy("value"))
    placed = counted.withColumn("_last", last)

    def holds(place: Column) -> Column:
        return ((place <= F.col("_last")) & (place > F.col("_last") - F.col("_times"))).cast("int")

    middle = holds(F.floor((F.col("_n") + 1) / 2)) + holds(F.floor(F.col("_n") / 2) + 1)
    medians = placed.where(middle > 0).groupBy(name_col).agg((F.sum(F.col("value") * middle) / 2).alias("median"))
    return _names(df, columns, name_col).join(medians, name_col, "left").select(name_col, "median")


def approx_medians(
    df: DataFrame, columns: list[str], accuracy: int = APPROX_MEDIAN_ACCURACY, name_col: str = "feature"
) -> DataFrame:
    """Median estimates from mergeable quantile sketches, rank error at most n / accuracy."""
    values = long_values(df, columns, name_col)
    est = values.groupBy(name_col).agg(F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))
    return _names(df, columns, name_col).join(est, name_col, "left").select(
        name_col, "approx_median"
    )


def as_single_row(stats: DataFrame, name_col: str, value_cols: list[str], columns: list[str]) -> DataFrame:
    """Pivot a (name, values...) statistics table into one row, ``<value>__<name>`` per cell."""
    cells = [
        F.max(F.when(F.col(name_col) == c, F.col(v))).alias(f"{v}__{c}") for c in columns for v in value_cols
    ]
    return stats.agg(*cells)


def fill_nulls(df: DataFrame, medians: DataFrame, columns: list[str], name_col: str = "feature") -> DataFrame:
    """Replace nulls in each column by that column's fitted median."""
    row = F.broadcast(as_single_row(medians, name_col, ["median"], columns))
    filled = df.crossJoin(row)
    out = [F.coalesce(F.col(c), F.col(f"median__{c}")).alias(c) if c in columns else F.col(c) for c in df.columns]
    return filled.select(*out)


def fit_scaler(df: DataFrame, columns: list[str], name_col: str = "feature") -> DataFrame:
    """Mean and population deviation per column (scale 1 when the deviation is 0)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"mean__{c}"), F.stddev_pop(c).alias(f"std__{c}")]
    row = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias(name_col),
                F.col(f"mean__{c}").alias("mean"),
                F.when(F.col(f"std__{c}") == 0, F.lit(1.0)).otherwise(F.col(f"std__{c}")).alias("scale"),
            )
            for c in columns
        ]
    )
    return row.select(F.inline(cells))


def standardize(df: DataFrame, scaler: DataFrame, columns: list[str], name_col: str = "feature") -> DataFrame:
    """(x - mean) / scale for each column, with the fitted statistics."""
    row = F.broadcast(as_single_row(scaler, name_col, ["mean", "scale"], columns))
    joined = df.crossJoin(row)

    def z(c: str) -> Column:
        return ((F.col(c) - F.col(f"mean__{c}")) / F.col(f"scale__{c}")).alias(c)

    return joined.select(*[z(c) if c in columns else F.col(c) for c in df.columns])
