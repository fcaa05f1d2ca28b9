"""A distributed exact median. Unlike Spark's ``median``, it does not buffer a group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, signum

from hazeline.operators.joins import join_summary

# Log-scale bins per factor of e, giving a relative bin width of about 0.5 percent.
_BIN_RESOLUTION = 200


def exact_median(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Compute each group's ``size`` and the exact ``median`` of ``value_col``.

    The group and value columns must not contain nulls. A histogram with a bounded number of bins
    locates the median ranks. Only the distinct values in those one or two bins are then sorted.
    """
    value = col(value_col)
    bin_number = floor(signum(value) * log1p(F.abs(value)) * _BIN_RESOLUTION)
    binned = df.select(*group_cols, value_col, bin_number.alias("bin"))

    histogram = binned.groupBy(*group_cols, "bin").count()
    group_window = Window.partitionBy(*group_cols)
    median_bins = (
        histogram.withColumn("size", F.sum("count").over(group_window))
        .withColumn(
            "before", F.sum("count").over(group_window.orderBy("bin")) - col("count")
        )
        .where(_contains_median_rank())
        .drop("count")
    )

    candidates = join_summary(binned, median_bins, [*group_cols, "bin"])
    value_counts = candidates.groupBy(*median_bins.columns, value_col).count()
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "bin").orderBy(value_col)
    )
    ranked = value_counts.withColumn(
        "before", col("before") + running_count - col("count")
    )
    return (
        ranked.where(_contains_median_rank())
        .groupBy(*group_cols, "size")
        .agg(avg(value_col).alias("median"))
    )


def _contains_median_rank() -> Column:
    """Check whether ranks ``before + 1`` through ``before + count`` include a median rank."""
    rank_offset = col("before")
    count = col("count")
    size = col("size")
    return (2 * rank_offset <= size) & (2 * (rank_offset + count) >= size)
