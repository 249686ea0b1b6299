"""The dashboard over a folder of CSV files that the tests write, large files split over several tasks included."""

import pytest

from harmpulse import jobs
from harmpulse.functions.scoring import with_scores
from harmpulse.plans.dashboard import executive_dashboard
from harmpulse.sources.csv_files import read_csv_lines
from harmpulse.sources.tables import current_version

FILES = {
    "a.csv": "\ufeffDate,Unit,Category,Harm_Level\r\n2024-01-01,ICU,Falls,C\r\n2024-01-01,ICU,Falls,C\r\nsoon,ICU,Falls,C\r\n\r\n",
    "more/b.csv": "Harm_Level,Notes,Date,Category,Unit\n" + "".join(f'{"ABCDEFGHI"[i % 9]},"bed {i}, ""bay"" {i}",2024-02-{i % 28 + 1:02d},Burns,ER\n' for i in range(300)) + "I,one field short,2024-02-01,Burns\n",
    "header only.csv": "Date,Unit,Category,Harm_Level\n",
    "no line feed at the end.csv": "Unit,Date,Harm_Level,Category\nICU,2024-03-01,I,Falls",
}


@pytest.fixture()
def folder(tmp_path):
    for name, text in FILES.items():
        file = tmp_path / "exports" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode("utf-8"))
    return str(tmp_path / "exports")


@pytest.mark.parametrize("bytes_per_task", ["512", "134217728"])
def test_lines_keep_their_file_and_number(spark, folder, bytes_per_task):
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", bytes_per_task)
    try:
        found = read_csv_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    for name, text in FILES.items():
        lines = text.removeprefix("\ufeff").removesuffix("\n").split("\n")
        own = sorted((r["line_no"], r["line"].removeprefix("\ufeff")) for r in found if r["file_name"].endswith(name.replace(" ", "%20")))
        assert own == list(enumerate(lines, 1))


def test_dashboard_over_a_folder_of_exports(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    first = jobs.csv_folder_dashboard(spark, folder, out).first()
    assert (first["files"], first["rows_loaded"], first["rows_rejected"]) == (4, 303, 2)
    stored = spark.read.parquet(current_version(spark, f"{out}/incidents"))
    assert stored.where("unit = 'ER' AND category = 'Burns'").count() == 300
    brief = executive_dashboard(with_scores(stored)).first()
    assert first[3:] == brief[:]
    rejects = spark.read.parquet(current_version(spark, f"{out}/rejects")).collect()
    assert sorted((r["file_name"].rsplit("/", 1)[1], r["line_no"], r["reason"]) for r in rejects) == [("a.csv", 4, "bad_date"), ("b.csv", 302, "field_count")]
    assert jobs.csv_folder_dashboard(spark, folder, out).first() == first  # a rerun replaces, it does not add
