"""Aggregates that Spark does not offer in exactly the needed form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteselect.session import stored


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                 count: str | None = None) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values); no keys: one row for all.

    Repeated values are first reduced to (keys, value, count). These are range-partitioned into sorted
    slices, so a group of any size is spread over tasks. The totals of the slices show where the middle
    ranks lie, and only those slices are sorted. Null values are ignored; null keys form a group.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    values = stored(counted.repartitionByRange(slices, *keys, value).withColumn("_slice", F.spark_partition_id()), "sorted-values").alias("v")
    group = Window.partitionBy(*keys)
    parts = values.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_held")).select(
        *keys, "_slice", "_held", F.sum("_held").over(group).alias("_tot"),
        (F.sum("_held").over(group.orderBy("_slice")) - F.col("_held")).alias("_before"))
    lo, hi = F.floor((F.col("_tot") + 1) / 2), F.floor(F.col("_tot") / 2) + 1
    middle = parts.where((F.col("_before") < hi) & (F.col("_before") + F.col("_held") >= lo)).alias("m")
    same = [F.col(f"v.{k}").eqNullSafe(F.col(f"m.{k}")) for k in (*keys, "_slice")]
    upto = Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.join(middle, same).select("v.*", "_tot", "_before").withColumn("_cum", F.sum("_n").over(upto) + F.col("_before"))
    found = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(value))).cast("double").alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value))).cast("double").alias("_hi"), F.max("_tot").cast("bigint").alias("_tot"))
    return found.select(*keys, *([F.col("_tot").alias(count)] if count else []), ((F.col("_lo") + F.col("_hi")) / 2).alias(out))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column in one pass, as (column_name, null_count) rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}")
                      for i, c in enumerate(df.columns)])
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_{i}").cast("bigint").alias("null_count"))
                      for i, c in enumerate(df.columns)])
    return counts.select(F.explode(stack).alias("s")).select("s.column_name", "s.null_count")
