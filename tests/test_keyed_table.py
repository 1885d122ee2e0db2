import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickloom.errors import InputError
from tickloom.sources import keyed_table
from tickloom.sources.files import FileSystemClient
from tickloom.sources.keyed_table import KeyedTable, TableSpec, read_stored_table
from tickloom.sources.tables import create_literal_df
from tickloom.sources.workspace import tidying_up

LAYOUT = TableSpec("id int, value int", ("id",), lambda: F.floor(F.col("id") / 10))
TOTALS_LAYOUT = TableSpec(
    "id int, value bigint, batch_id bigint", ("id",), LAYOUT.partition
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, LAYOUT.schema)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    table.upsert(rows((1, 1), (2, 2), (11, 11)))
    return table


def content(table):
    return sorted((row.id, row.value) for row in table.read().collect())


def test_empty_upsert_leaves_new_table_empty(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path / "new"), LAYOUT)
    table.upsert(rows())
    assert content(table) == []
    assert not list(tmp_path.rglob("*.parquet"))


def test_upsert_rewrites_only_affected_partitions(spark, table, rows, tmp_path):
    unaffected_files = sorted(tmp_path.rglob("part=1/*"))
    for _ in range(2):
        with tidying_up(spark):
            table.upsert(rows((2, None), (21, 21)))
        assert content(table) == [(1, 1), (2, None), (11, 11), (21, 21)]
    table.upsert(rows())
    assert len(content(table)) == 4
    assert sorted(tmp_path.rglob("part=1/*")) == unaffected_files != []
    assert sorted(path.name for path in tmp_path.rglob("part=*")) == [
        "part=0",
        "part=1",
        "part=2",
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_upsert_returns_replaced_rows(table, rows, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(keyed_table, "BROADCAST_KEY_BYTES", broadcast_bytes)
    assert table.upsert_last(rows((2, 0), (2, 1), (3, 3)), ["value"]).collect() == [
        (2, 2)
    ]
    assert content(table) == [(1, 1), (2, 1), (3, 3), (11, 11)]


def test_upsert_deduplicates_existing_and_new_rows_by_preferred_order(table, rows):
    table.upsert(rows((1, 0), (2, 5), (2, 9)), prefer=[F.desc("value")])
    assert content(table) == [(1, 1), (2, 9), (11, 11)]


def test_upsert_with_duplicate_keys_fails_and_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException, match="repeat a key"):
        table.upsert(rows((11, 0), (2, 5), (2, 9)))
    assert content(table) == [(1, 1), (2, 2), (11, 11)]
    table.upsert(rows((2, 5)))
    assert content(table) == [(1, 1), (2, 5), (11, 11)]


WRITE_METHODS = [
    KeyedTable.upsert,
    KeyedTable.insert_new,
    KeyedTable.append,
    KeyedTable.replace,
]


@pytest.mark.parametrize("write", WRITE_METHODS)
def test_failed_write_leaves_table_unchanged(
    spark, table, rows, tmp_path, monkeypatch, write
):
    def interrupt(*_):
        raise InterruptedError

    new_df = rows((3, 3), (21, 21))
    failing_column = F.when(F.col("id") > 20, F.raise_error("lost")).otherwise(3)
    failing_df = new_df.repartition(2).withColumn("value", failing_column)
    new_table = KeyedTable(spark, str(tmp_path / "first"), LAYOUT)
    for target, original_rows in ((table, content(table)), (new_table, [])):
        with pytest.raises(PySparkException, match="lost"):
            write(target, failing_df)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileSystemClient, "write_line", interrupt)
            write(target, new_df)
        assert content(target) == original_rows
        write(target, new_df)
        retained_rows = [] if write is KeyedTable.replace else original_rows
        assert content(target) == sorted([*retained_rows, (3, 3), (21, 21)])


def test_interrupted_cleanup_of_superseded_files_loses_no_data(
    table, rows, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    table.upsert(rows((2, 4)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "remove_own_folder", interrupt)
        table.upsert(rows((2, 5)))
    table.upsert(rows((11, 0)))
    assert content(table) == [(1, 1), (2, 5), (11, 0)]


def test_appends_are_compacted_without_rewriting_older_files(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "APPENDS_PER_COMPACTION", 2)
    table = KeyedTable(
        spark, str(tmp_path), TableSpec(LAYOUT.schema, ("id",), newest="value")
    )
    for n in range(4):
        table.append(rows((n, 0), (9, n)))
    compacted_files = set(table.read().inputFiles())
    for change in ((0, 7), (9, 1), (0, 7)):
        table.append(rows(change))
    assert compacted_files < set(table.read().inputFiles())
    assert len({file.split("/")[-3] for file in table.read().inputFiles()}) == 3
    stored_rows = read_stored_table(spark, table.path).collect()
    assert sorted(stored_rows) == [(0, 7), (1, 0), (2, 0), (3, 0), (9, 3)]


def test_reading_partitions_without_commits_raises(spark, rows, tmp_path):
    rows((1, 1)).write.parquet(str(tmp_path / "part=0"))
    with pytest.raises(InputError, match="no commits"):
        KeyedTable(spark, str(tmp_path), LAYOUT).read()


def test_insert_new_preserves_existing_rows_and_replace_overwrites_them(table, rows):
    table.insert_new(rows((2, 9), (3, 3)))
    assert content(table) == [(1, 1), (2, 2), (3, 3), (11, 11)]
    table.replace(rows((2, 7), (2, 8)))
    assert content(table) == [(2, 7), (2, 8)]


def test_uncommitted_files_from_killed_append_are_ignored(table, rows, tmp_path):
    task_output_dir = tmp_path / "_temporary" / "0" / "task_202504010000_0001_m_000000"
    rows((3, 3)).write.parquet(str(task_output_dir / "part=0"))
    table.insert_new(rows((3, 3)))
    assert content(table) == [(1, 1), (2, 2), (3, 3), (11, 11)]


def test_replayed_batch_is_not_counted_twice(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), TOTALS_LAYOUT)
    batches = [rows((1, 1), (1, 2), (11, 5)), rows((1, 10), (2, 20))]
    for batch_id in (0, 0, 1, 1):
        table.accumulate(batches[batch_id], {"value": F.sum}, batch_id)
    assert content(table) == [(1, 13), (2, 20), (11, 5)]
    with pytest.raises(PySparkException, match="ahead of its stream"):
        table.accumulate(batches[0], {"value": F.sum}, 0)
