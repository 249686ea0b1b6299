"""A keyed table kept current by micro-batches, without a table format that supports MERGE.

Each micro-batch of an ``update``-mode streaming aggregation carries the full
new values of the keys it changed. They are stored under the batch's own
folder, ``batch_id=N``, written in overwrite mode: a batch replayed after a
failure rewrites the same folder with the same rows, so nothing is lost or
counted twice. The current table is, for every key, its row from the newest
batch that touched it.

Every few batches the current table is also written whole as a snapshot,
``_snapshots/upto=N`` (hidden from readers of the batch folders). Readers
take the newest complete snapshot and only the batch folders after it, so a
long-running stream does not re-read its whole history on every refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmpulse.sources.tables import path_exists

SNAPSHOTS = "_snapshots"


def store_changes(changed: DataFrame, batch_id: int, table_dir: str) -> None:
    """Store one micro-batch's changed keys with their full values."""
    changed.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")


def newest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """Batch id covered by the newest completely written snapshot, if any."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{SNAPSHOTS}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    done = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[len("upto="):]))
    return max(done) if done else None


def later_batches(spark: SparkSession, table_dir: str, upto: int) -> list[str]:
    """Folders of the batches after ``upto``."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(table_dir)
    names = [s.getPath().getName() for s in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
    return [f"{table_dir.rstrip('/')}/{n}" for n in names if n.startswith("batch_id=") and int(n.removeprefix("batch_id=")) > upto]


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table: for every key its values from the newest batch that changed it.

    Only the newest snapshot and the folders of the batches after it are opened.
    """
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    stored = spark.createDataFrame([], full)
    if not path_exists(spark, table_dir):
        return stored.drop("batch_id")
    upto = newest_snapshot(spark, table_dir)
    if batches := later_batches(spark, table_dir, -1 if upto is None else upto):
        stored = spark.read.schema(full).option("basePath", table_dir).parquet(*batches)
    if upto is not None:
        snapshot = spark.read.schema(schema).parquet(f"{table_dir.rstrip('/')}/{SNAPSHOTS}/upto={upto}")
        stored = stored.unionByName(snapshot.withColumn("batch_id", F.lit(upto).cast("bigint")))
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str], batch_id: int) -> None:
    """Write the current table as the snapshot of everything up to ``batch_id`` (idempotent)."""
    current = read_current(spark, table_dir, schema, keys)
    current.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{SNAPSHOTS}/upto={batch_id}")
