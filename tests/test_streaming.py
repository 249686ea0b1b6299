"""Streaming jobs: restart-safe, late reports kept, final tables equal the batch jobs."""

import os
import shutil
import tempfile

import pandas as pd
import pytest

from harmpulse import streaming as ST
from harmpulse.operators import aggregates as A
from harmpulse.plans import dashboard as D
from harmpulse.plans import median as MD
from harmpulse.sources.tables import read_incidents
from harmpulse.functions.scoring import with_scores
from tests.support import data_dir, normalized


def landing_copy(copy: str, parts: int) -> tuple[str, list[str]]:
    """Split a copy's incidents into ``parts`` files in arrival (reported_at) order, outside the landing folder."""
    src = pd.read_parquet(os.path.join(data_dir(copy), "incidents.parquet"))
    src = src.sort_values("reported_at", kind="stable").reset_index(drop=True)
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = []
    bounds = [round(i * len(src) / parts) for i in range(parts + 1)]
    for i in range(parts):
        path = os.path.join(staging, f"incidents-{i:03d}.parquet")
        src.iloc[bounds[i]:bounds[i + 1]].to_parquet(path, index=False)
        files.append(path)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return landing, files


def arrive(landing: str, files: list[str]) -> None:
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return {k: os.path.join(root, k) for k in ("table_dir", "checkpoint_dir", "history_dir")}


def test_daily_totals_survive_restart_and_late_reports(spark, folders):
    landing, files = landing_copy("odd", 6)
    arrive(landing, files[:3])
    first = ST.run_daily_totals_stream(spark, landing, folders["table_dir"], folders["checkpoint_dir"], files_per_batch=1).count()
    assert first > 0
    arrive(landing, files[3:])
    final = ST.run_daily_totals_stream(spark, landing, folders["table_dir"], folders["checkpoint_dir"], files_per_batch=1)
    # A run with nothing new changes nothing.
    again = ST.run_daily_totals_stream(spark, landing, folders["table_dir"], folders["checkpoint_dir"], files_per_batch=1)
    batch = A.daily_totals(with_scores(read_incidents(spark, data_dir("odd"))))
    assert normalized(final.collect()) == normalized(batch.collect())
    assert normalized(again.collect()) == normalized(batch.collect())
    batches = [d for d in os.listdir(folders["table_dir"]) if d.startswith("batch_id=")]
    assert len(batches) == 6


def test_unit_daily_stream_equals_batch(spark, folders):
    landing, files = landing_copy("sf0.001", 4)
    arrive(landing, files)
    final = ST.run_unit_daily_stream(spark, landing, folders["table_dir"], folders["checkpoint_dir"], files_per_batch=1)
    batch = A.unit_daily_rpn(with_scores(read_incidents(spark, data_dir("sf0.001"))))
    assert normalized(final.collect()) == normalized(batch.collect())


def test_control_status_history_and_final_verdict(spark, folders):
    landing, files = landing_copy("sf0.001", 3)
    arrive(landing, files[:1])
    ST.run_control_status_stream(spark, landing, folders["table_dir"], folders["history_dir"], folders["checkpoint_dir"], files_per_batch=1)
    arrive(landing, files[1:])
    final = ST.run_control_status_stream(
        spark, landing, folders["table_dir"], folders["history_dir"], folders["checkpoint_dir"], files_per_batch=1)
    scored = with_scores(read_incidents(spark, data_dir("sf0.001")))
    batch = D.strategic_status(D.control_series(scored, 7, 2), 2)
    assert normalized(final.collect()) == normalized(batch.collect())
    history = spark.read.parquet(folders["history_dir"])
    assert history.select("batch_id").distinct().count() == 3


def test_hotspot_watch_final_pick_equals_batch(spark, folders):
    landing, files = landing_copy("sf0.001", 3)
    arrive(landing, files)
    final = ST.run_hotspot_watch_stream(
        spark, landing, folders["table_dir"], folders["history_dir"], folders["checkpoint_dir"], files_per_batch=1)
    scored = with_scores(read_incidents(spark, data_dir("sf0.001")))
    batch = MD.hotspot_brief(MD.unit_kinetics(scored, 7))
    assert normalized(final.collect()) == normalized(batch.collect())


def test_batch_failing_after_its_write_is_replayed_without_double_counting(spark, folders):
    from harmpulse.streaming.jobs import daily_sums
    from harmpulse.streaming.upsert import store_changes

    landing, files = landing_copy("sf0.001", 4)
    arrive(landing, files)
    failed = []

    def store_then_fail(changed, batch_id):
        store_changes(changed, batch_id, folders["table_dir"])
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped after the write, before the commit")

    query = (
        daily_sums(ST.incident_stream(spark, landing, files_per_batch=1))
        .writeStream.outputMode("update")
        .foreachBatch(store_then_fail)
        .option("checkpointLocation", folders["checkpoint_dir"])
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        query.awaitTermination()
    assert failed == [2]
    final = ST.run_daily_totals_stream(spark, landing, folders["table_dir"], folders["checkpoint_dir"], files_per_batch=1)
    batch = A.daily_totals(with_scores(read_incidents(spark, data_dir("sf0.001"))))
    assert normalized(final.collect()) == normalized(batch.collect())


def test_compacted_table_reads_the_same(spark, folders):
    landing, files = landing_copy("odd", 7)
    arrive(landing, files[:4])
    ST.run_daily_totals_stream(spark, landing, folders["table_dir"], folders["checkpoint_dir"], compact_every=2, files_per_batch=1)
    arrive(landing, files[4:])
    final = ST.run_daily_totals_stream(spark, landing, folders["table_dir"], folders["checkpoint_dir"], compact_every=2, files_per_batch=1)
    snapshots = sorted(os.listdir(os.path.join(folders["table_dir"], "_snapshots")))
    assert snapshots == ["upto=1", "upto=3", "upto=5"]
    batch = A.daily_totals(with_scores(read_incidents(spark, data_dir("odd"))))
    assert normalized(final.collect()) == normalized(batch.collect())


def test_streams_read_the_whole_table_as_a_file_or_a_folder(spark, tmp_path):
    from harmpulse import jobs
    from harmpulse.sources.tables import read_incidents

    rows = read_incidents(spark, data_dir("sf0.001"))
    for kind in ("folder", "file"):
        tables = tmp_path / kind
        tables.mkdir()
        rows.limit(10).write.parquet(str(tables / "incidents_old.parquet"))  # a neighbour that must not count
        if kind == "folder":
            rows.repartition(3).write.parquet(str(tables / "incidents.parquet"))
        else:
            shutil.copy(os.path.join(data_dir("sf0.001"), "incidents.parquet"), tables / "incidents.parquet")
        assert normalized(jobs.stream_daily_totals(spark, str(tables)).collect()) == normalized(jobs.daily_totals(spark, str(tables)).collect())
    # The file is replaced by a fuller one: nothing of the old table remains.
    shutil.copy(os.path.join(data_dir("odd"), "incidents.parquet"), tables / "new")
    os.replace(tables / "new", tables / "incidents.parquet")
    assert normalized(jobs.stream_daily_totals(spark, str(tables)).collect()) == normalized(jobs.daily_totals(spark, str(tables)).collect())


def test_replaced_and_merged_parts_start_a_stream_anew(spark, tmp_path):
    from harmpulse import jobs

    table = tmp_path / "incidents.parquet"
    table.mkdir()
    rows = read_incidents(spark, data_dir("sf0.001")).toPandas()

    def put(name, part):
        part.to_parquet(tmp_path / "new", coerce_timestamps="us")
        os.replace(tmp_path / "new", table / name)

    def current():
        return normalized(jobs.stream_daily_totals(spark, str(tmp_path)).collect()) == normalized(jobs.daily_totals(spark, str(tmp_path)).collect())

    put("a.parquet", rows[:100])
    put("b.parquet", rows[100:200])
    assert current()
    put("c.parquet", rows[200:300])  # added: the stream goes on
    assert current()
    put("b.parquet", rows[300:500])  # replaced under its own name
    assert current()
    put("d.parquet", rows[200:500])  # later parts merged into a new file
    os.remove(table / "b.parquet")
    os.remove(table / "c.parquet")
    assert current()


def test_an_added_file_with_an_old_date_is_read(spark, tmp_path):
    from harmpulse import jobs

    table = tmp_path / "incidents.parquet"
    table.mkdir()
    rows = read_incidents(spark, data_dir("sf0.001")).toPandas()
    rows[:700].to_parquet(table / "a.parquet", coerce_timestamps="us")
    jobs.stream_daily_totals(spark, str(tmp_path))
    rows[700:].to_parquet(tmp_path / "restored", coerce_timestamps="us")
    os.utime(tmp_path / "restored", (946684800, 946684800))  # a backup keeps its date, here the year 2000
    os.replace(tmp_path / "restored", table / "b.parquet")
    for job in ("daily_totals", "unit_daily_rpn"):
        assert normalized(getattr(jobs, f"stream_{job}")(spark, str(tmp_path)).collect()) == normalized(getattr(jobs, job)(spark, str(tmp_path)).collect())
