"""Read folders of CSV export files line by line.

Every file has a header of its own, so a line means nothing without the file it
stands in and its place there. Spark splits large files over several tasks and
puts small ones together in one. A line is therefore placed by the part of the
file that it was read from and by its turn within that part; how many lines the
earlier parts hold gives its number in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmpulse.sources.tables import store_table


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (file_name, line_no, line) for every line of the files in ``folder`` and its subfolders.

    ``line_no`` starts at 1 in each file; ``line`` has no line feed. Files
    without any line give no rows. The lines are stored once, so that every
    later step sees the same files split in the same way.
    """
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    lines = store_table(
        files.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("turn"),
            F.col("value").alias("line"),
        ),
        "csv-lines",
    )
    parts = lines.groupBy("file_name", "part").agg(F.min("turn").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("file_name", "part", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file_name", "part"]).select("file_name", (F.col("turn") + F.col("shift")).alias("line_no"), "line")
