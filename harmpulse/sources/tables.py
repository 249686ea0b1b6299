"""Table locations, readers and the overwrite-style writer shared by all jobs."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored layout of the incident reports.
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("unit", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("harm_level", T.StringType()),
        T.StructField("narrative", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per submitted incident report."""
    return spark.read.parquet(table_path(tables_dir, "incidents"))


def read_incident_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of CSV exports: file_name, line_no, line."""
    return spark.read.parquet(table_path(tables_dir, "incident_csv"))


def read_brief_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status briefs requested by managers."""
    return spark.read.parquet(table_path(tables_dir, "brief_requests"))


# Folders in which replace_table keeps the versions of an output start with this.
VERSION = "harmpulse-version-"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path`` in the store that it names."""
    fs, target, _ = _hadoop_path(spark, path)
    return fs.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file."""
    fs, target, _ = _hadoop_path(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isFile()


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The versions of an output, complete or not, oldest first."""
    fs, target, _ = _hadoop_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(target)] if fs.exists(target) else []
    ours = sorted(n for n in names if n.startswith(VERSION))
    if names and not ours:
        raise ValueError(f"{path} exists and was not written by harmpulse; refusing to replace it")
    return ours


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of an output that ``replace_table`` keeps at ``path``."""
    done = [v for v in _versions(spark, path) if path_exists(spark, f"{path}/{v}/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"{path} holds no complete output")
    return f"{path}/{done[-1]}"


def _new_version(spark: SparkSession, path: str) -> str:
    _versions(spark, path)
    return f"{path}/{VERSION}{time.time_ns():020}-{uuid.uuid4().hex[:8]}"


def replace_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write several tables as one new version of the output at ``path`` and read them back.

    The version counts once all of them are complete. Its folder
    (``current_version``) is laid out as a folder of tables, so any job can run
    on it in place of the original one.
    """
    spark = next(iter(tables.values())).sparkSession
    version = _new_version(spark, path)
    for name, df in tables.items():
        df.write.parquet(table_path(version, name))
    fs, done, _ = _hadoop_path(spark, f"{version}/_SUCCESS")
    fs.create(done).close()
    return {name: spark.read.schema(df.schema).parquet(table_path(version, name)) for name, df in tables.items()}


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the output at ``path`` and read it back.

    A version counts once it is complete, so after a failed or stopped write the
    one before it still stands, and the next run succeeds. Results held from
    earlier versions stay readable; their folders can be deleted once nobody
    reads them. A folder with other content is never touched. Files keep the
    columns that they are partitioned by, so empty and odd values survive.
    """
    spark = df.sparkSession
    version = _new_version(spark, path)
    folders = {f"by_{c}": F.col(c) for c in partition_by or []}
    df.withColumns(folders).write.partitionBy(*folders).parquet(version) if folders else df.write.parquet(version)
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Stored outputs and intermediate tables go there, where the driver and every
    executor can read them. Without the setting there is no such place, so the
    caller gets an error that names it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "this job stores intermediate tables: set spark.checkpoint.dir to a folder that the driver "
            "and all executors share, e.g. SparkSession.builder.config('spark.checkpoint.dir', 'hdfs:///tmp/harmpulse')"
        )
    return root.rstrip("/")


def store_table(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back, which cuts its lineage.

    ``options`` are those of Spark's Parquet writer.

    The files outlive a lost executor. Every call takes a folder of its own, so
    results held from an earlier call stay readable.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/harmpulse-tables/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_folder(spark: SparkSession, job: str, source: str) -> str:
    """Shared folder for a job's stored outputs and checkpoints.

    It lives under the cluster's ``spark.checkpoint.dir``. The name is stable
    for a given job and source, so a rerun replaces (batch jobs) or resumes
    (streaming jobs) its own outputs.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/harmpulse-outputs/{job}-{tag}"


_FILES = "name string, size long, time long"


def table_files(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Name, size and time of every data file of a table, in subfolders too."""
    fs, target, _ = _hadoop_path(spark, path)
    found = set()
    if fs.exists(target):
        top = fs.getFileStatus(target).getPath().toString()
        files = fs.listFiles(target, True)
        while files.hasNext():
            file = files.next()
            name = file.getPath().toString().removeprefix(top).lstrip("/")
            if not any(part.startswith(("_", ".")) for part in name.split("/")):
                found.add((name, file.getLen(), file.getModificationTime()))
    return found


def _files_read(spark: SparkSession, state: str) -> set[tuple[str, int, int]]:
    return {tuple(row) for row in spark.read.schema(_FILES).parquet(f"{state}/files").collect()} if path_exists(spark, f"{state}/files") else set()


def note_files(spark: SparkSession, state: str, table: str) -> None:
    """Note in the state folder of a stream which files the table has now; earlier notes stay."""
    new = table_files(spark, table) - _files_read(spark, state)
    if new:
        spark.createDataFrame(sorted(new), _FILES).coalesce(1).write.mode("append").parquet(f"{state}/files")


def stream_state(spark: SparkSession, root: str, table: str) -> str:
    """The folder under ``root`` in which a stream over ``table`` keeps its state.

    It is the newest one, as long as all files noted there are unchanged. Once
    one was replaced, merged into another or deleted, a new folder is begun.
    """
    fs, target, _ = _hadoop_path(spark, root)
    last = max((int(s.getPath().getName().removeprefix("run-")) for s in fs.listStatus(target)), default=0) if fs.exists(target) else 0
    fresh = last == 0 or not _files_read(spark, f"{root}/run-{last}") <= table_files(spark, table)
    state = f"{root}/run-{last + fresh}"
    note_files(spark, state, table)
    return state
