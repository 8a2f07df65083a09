"""Incremental Silver comments: merge new Bronze loads into the stored table.

The stored table is partitioned by id range (``id div range_size``). Item ids
roughly rise with creation time, so a new load touches the newest ranges plus the
few older ranges of re-sent items; only those partitions are recomputed and
replaced (dynamic partition overwrite), every other file stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.operators.silver import silver_comments, upsert_comments, valid_ids
from threadlens.sources.tables import table_scan

RANGE = "_id_range"


def with_range(df: DataFrame, range_size: int = 1_000_000) -> DataFrame:
    """Add the id range that a row is stored in."""
    return df.withColumn(RANGE, F.floor(F.col("id") / F.lit(range_size)).cast("long"))


def build_table(bronze: DataFrame, path: str, range_size: int = 1_000_000) -> None:
    """Write Silver comments of ``bronze`` as a range-partitioned table."""
    (with_range(silver_comments(bronze), range_size).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(RANGE).parquet(path))


def merge_increment(spark: SparkSession, path: str, increment: DataFrame, history: DataFrame,
                    staging: str, range_size: int = 1_000_000) -> DataFrame:
    """Merge ``increment`` (new Bronze loads) into the table at ``path``.

    ``history`` is all of Bronze including the increment; ids touched by the
    increment are recomputed from it. The touched ranges are staged first, since a
    table cannot be overwritten while it is read, then swapped in by partition.
    Merging the same increment again changes nothing.
    """
    touched = with_range(valid_ids(increment).select("id").distinct(), range_size)
    ranges = touched.select(RANGE).distinct()
    current = table_scan(spark, path)
    affected = current.join(ranges, RANGE, "left_semi").drop(RANGE)
    merged = upsert_comments(affected, increment, history)
    replace_ranges(spark, path, with_range(merged, range_size), ranges, staging)
    return table_scan(spark, path, schema=current.schema).drop(RANGE)


def replace_ranges(spark: SparkSession, path: str, rows: DataFrame, ranges: DataFrame, staging: str) -> None:
    """Replace the id ``ranges`` of the table at ``path`` by ``rows``; all other files stay.

    The rows are staged first, since a table cannot be overwritten while it is read. A range
    without new rows gets an empty file.
    """
    shape = table_scan(spark, path).schema
    rows.write.mode("overwrite").partitionBy(RANGE).parquet(staging)
    staged = table_scan(spark, staging, schema=shape)
    emptied = (ranges.where(F.col(RANGE).isNotNull()).distinct()
               .join(staged.select(RANGE).distinct(), RANGE, "left_anti").collect())
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(path)
    nothing = spark.createDataFrame([], StructType([f for f in shape if f.name != RANGE]))
    for row in emptied:
        nothing.write.mode("overwrite").parquet(f"{path}/{RANGE}={row[0]}")
