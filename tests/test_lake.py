import json
from datetime import date

import pyarrow as pa
import pytest
from pyarrow import parquet

from tests.compare import collect_by_key, collect_rows
from tickloom.errors import NoDataError
from tickloom.plans.lake.inventory import build_inventory
from tickloom.plans.lake.upkeep import check_freshness, compact_month
from tickloom.sources.tables import read_table
from tickloom.sources.tick_lake import write_ticks


@pytest.fixture(scope="module")
def lake(spark, awkward_dir, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    write_ticks(read_table(spark, awkward_dir, "price_ticks"), str(lake_dir))
    # Add a synthetic corrupt file so that a job fails if it reads beyond the requested months.
    (lake_dir / "year=2024" / "month=12" / "day=24" / "corrupt.parquet").write_text(
        "corrupt"
    )
    return str(lake_dir)


def test_freshness_check_reads_only_requested_days(spark, lake):
    assert check_freshness(spark, lake, date(2025, 3, 2)).first().n_symbols == 4
    daily_stats = check_freshness(
        spark, lake, date(2024, 11, 28), date(2024, 11, 30)
    ).collect()
    assert {row.check_date.day: row.n_rows for row in daily_stats} == {
        28: 0,
        29: 1,
        30: 0,
    }


def test_compaction_overwrites_output_with_one_month_sorted_by_time(
    spark, lake, tmp_path
):
    for month in (2, 3):
        compact_month(spark, lake, 2025, month, str(tmp_path))
    tables = [parquet.read_table(path) for path in sorted(tmp_path.glob("*.parquet"))]
    times = pa.concat_tables(tables)["tick_time"].to_pylist()
    assert times == sorted(times)
    assert {time.month for time in times} == {3}
    with pytest.raises(NoDataError, match="2025-07"):
        compact_month(spark, lake, 2025, 7, str(tmp_path))


def test_inventory_reports_skipped_and_unreadable_files_without_failing(
    spark, tmp_path
):
    raw = tmp_path / "my lake" / "raw" / "bars" / "day=2025-04-01"
    processed = tmp_path / "my lake" / "processed" / "facts" / "2025-03-01"
    for folder in (raw, processed):
        folder.mkdir(parents=True)
    (raw / "a.csv").write_text('x,y\n1,"two\nlines"\n' + "2,b\n" * 6)
    (raw / "header only.csv").write_text("x,y\n")
    parquet.write_table(pa.table({"z": [1, 2]}), processed / "b.parquet")
    # The unexpected and corrupt files are synthetic test data.
    for path in (raw / "notes.txt", processed / "c.csv", processed / "corrupt.parquet"):
        path.write_text("stray")
    for path in (
        processed / "empty.parquet",
        raw / ".hidden.csv",
        raw.parents[1] / "top",
    ):
        path.touch()

    summary = collect_by_key(
        build_inventory(spark, f"{tmp_path}/my lake", f"{tmp_path}/out"), "zone"
    )
    assert list(summary["raw"].values()) == [
        "raw",
        "bars",
        date(2025, 4, 1),
        7,
        2,
        2,
        46,
    ]
    assert list(summary["processed"].values())[2:6] == [date(2025, 3, 1), 2, 1, 1]

    files = collect_rows(
        spark.read.parquet(f"{tmp_path}/out/files").where("status <> 'counted'")
    )
    assert {row["path"].rpartition("/")[2]: row["status"] for row in files} == {
        "notes.txt": "skipped",
        "c.csv": "skipped",
        "corrupt.parquet": "unreadable",
        "empty.parquet": "unreadable",
        ".hidden.csv": "skipped",
        "top": "skipped",
    }
    previews = collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/previews"), "dataset", "at"
    )
    assert len(previews) == 5 + 2
    assert json.loads(previews["bars", 0]["row"]) == {"x": "1", "y": "two\nlines"}


@pytest.mark.parametrize("store", ["local", "mounted"])
def test_inventory_counts_columns_per_file_with_mixed_schemas(
    spark, tmp_path, setting, store
):
    lake = tmp_path / "lake"
    raw = lake / "raw/bars/2025-04-01"
    processed = lake / "processed/facts/2025-04-01"
    for folder in (raw, processed):
        folder.mkdir(parents=True)
    (raw / "a.csv").write_text("x,y\n1,2\n")
    (raw / "b.csv").write_text('x,"y,1",z\n1,2,3\n4,5,6\n')
    # Synthetic malformed CSV: the row has fewer fields than the header.
    (raw / "ragged.csv").write_text("x,y,z\n1,2\n")
    parquet.write_table(pa.table({"x": [1]}), processed / "a.parquet")
    nested_table = pa.table({"x": [1, 2], "y": [{"p": 1, "q": 2}] * 2})
    parquet.write_table(nested_table, processed / "b.parquet")
    if store == "mounted":
        setting("fs.viewfs.mounttable.mixed.link./lake", lake.as_uri())
        lake = "viewfs://mixed/lake"

    summary_df = build_inventory(spark, str(lake), f"{tmp_path}/out")
    totals = summary_df.select("zone", "n_rows", "n_columns", "n_files").collect()
    assert sorted(totals) == [("processed", 3, 2, 2), ("raw", 3, 3, 2)]
    files = spark.read.parquet(f"{tmp_path}/out/files").collect()
    assert {
        row.path.rpartition("/")[2]: (row.status, row.n_columns) for row in files
    } == {
        "a.csv": ("counted", 2),
        "b.csv": ("counted", 3),
        "ragged.csv": ("unreadable", None),
        "a.parquet": ("counted", 1),
        "b.parquet": ("counted", 2),
    }
