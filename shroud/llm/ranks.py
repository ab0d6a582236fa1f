"""Gapless numbering of rows within groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    A group may hold most of the table, so its rows are first dealt into
    buckets by a hash of ``order``; a bucket's rows follow those of the
    buckets before it.  Give a stored table: it is read twice.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = df.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (
        df.withColumn("_place", place)
        .join(starts, [group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_bucket", "_place", "_start")
    )
