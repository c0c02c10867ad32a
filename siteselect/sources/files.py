"""Text files in and out: CSV with a byte-order mark, and the partitioned lake layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"


def read_csv_text(spark: SparkSession, path: str | list[str], columns: list[str]) -> DataFrame:
    """Read CSV files with a header under an all-text schema.

    Nothing is inferred; quoted fields may hold commas and quotes; a UTF-8
    byte-order mark before the header is dropped; leading and trailing
    spaces in fields are kept.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
          .option("quote", '"').option("escape", '"').option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip(BOM)) if first.startswith(BOM) else df


def write_csv_bom(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Write CSV with a header that starts with a UTF-8 byte-order mark; return the row count.

    Spark's writer has no BOM option, so the mark is put in front of the first
    column name, which is the first text of the file. No index column is
    written and values are not trimmed. ``single_file`` writes one part file,
    for reports meant to be downloaded as one CSV; the row count is observed
    during the write, without a second pass.
    """
    cols = df.columns
    out = df.withColumnRenamed(cols[0], BOM + cols[0])
    if single_file:
        out = out.repartition(1)
    obs = Observation("rows")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').csv(path))
    return int(obs.get["rows"])


def _csv_field(name: str, kind: str) -> Column:
    """A field as text: doubles with six decimals and never -0, quotes only where they are needed."""
    c = F.col(f"`{name}`")
    if kind == "double":
        c = F.when(c.isNotNull(), F.regexp_replace(F.format_string("%.6f", c), r"^-(0\.0+)$", "$1"))
    text = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def write_report(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Write a report as one CSV file for download and return its ``content``, a row of bytes.

    The file starts with a byte-order mark and a header; lines are sorted by ``order`` and end in
    a line feed. For reports only: all rows go through the task that writes the file.
    """
    line = F.concat_ws(",", *[_csv_field(name, kind) for name, kind in df.dtypes])
    keys = [F.col(c).alias(f"k{i}") for i, c in enumerate(order)]
    body = df.select(F.lit(1).alias("part"), *keys, line.alias("value"))
    header = df.sparkSession.range(1).select(
        F.lit(0).alias("part"), *[F.lit(None).alias(f"k{i}") for i in range(len(order))],
        F.lit(BOM + ",".join(df.columns)).alias("value"))
    (header.unionByName(body).repartition(1).sortWithinPartitions("part", *[f"k{i}" for i in range(len(order))])
     .select("value").write.option("lineSep", "\n").text(path))
    return df.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")


def write_lake(df: DataFrame, root: str, layer: str, partition_by: list[str]) -> str:
    """Write ``df`` to ``root/layer`` partitioned by ``partition_by``.

    Dynamic partition overwrite replaces only the partitions present in
    ``df``, so rerunning a job for some source files leaves the rest intact.
    """
    path = f"{root.rstrip('/')}/{layer}"
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path
