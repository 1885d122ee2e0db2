import os
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tickloom.errors import InputError
from tickloom.sources.bus import FolderBus, KafkaBus, open_bus
from tickloom.sources.csv_files import build_csv_reader, read_folder_header, write_csv
from tickloom.sources.documents import read_documents
from tickloom.sources.external import ExternalTable
from tickloom.sources.files import FileSystemClient
from tickloom.sources.log_files import read_logs
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.tables import create_literal_df
from tickloom.sources.workspace import (
    SHARED_DIR_CONFIG_KEY,
    materialise,
    get_shared_dir,
    tidying_up,
    new_work_dir,
)


def test_work_dirs_are_created_under_session_checkpoint_dir(spark):
    first = new_work_dir(spark, "job")
    second = new_work_dir(spark, "job")
    assert first != second
    assert os.path.dirname(first) == spark.conf.get(SHARED_DIR_CONFIG_KEY)


def test_cleanup_removes_only_data_materialised_in_its_scope(spark):
    retained_df = materialise(spark.range(3), "kept")
    initial_entries = set(os.listdir(get_shared_dir(spark)))
    with tidying_up(spark):
        assert materialise(retained_df, "passing").count() == 3
    assert set(os.listdir(get_shared_dir(spark))) == initial_entries
    assert retained_df.count() == 3


def test_shared_dir_falls_back_to_local_disk_only_in_local_mode(spark):
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        jvm_attrs = {"_jvm": spark._jvm, "_jsparkSession": spark._jsparkSession}
        return SimpleNamespace(conf={}, sparkContext=context, **jvm_attrs)

    assert get_shared_dir(make_fake_session("local[2]")).startswith(
        FileSystemClient(spark).default_scratch()
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(make_fake_session("yarn"))


def test_overwrite_replaces_only_previous_output(spark, tmp_path):
    for n_rows in (3, 2):
        assert (
            overwrite_output(spark.range(n_rows), f"{tmp_path}/result").count()
            == n_rows
        )
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="refusing"):
            overwrite_output(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "back\\",
        "two\r\nlines",
        "#hash",
        "null",
        "é😀",
    ]
    schema = "text string, number double, time timestamp_ntz"
    rows = [(text, 0.1 + 0.2, datetime(2025, 3, 9, 2, 30, 0, 1)) for text in texts]
    df = create_literal_df(spark, [*rows, (None, None, None)], schema)
    folder = str(tmp_path / "csv")
    write_csv(df.select("time", "text", "number").write, folder)
    result_df = build_csv_reader(
        spark, read_folder_header(FileSystemClient(spark), folder), schema
    ).csv(folder)
    assert sorted(collect_rows(result_df.select(df.columns)), key=repr) == sorted(
        collect_rows(df), key=repr
    )


def test_log_lines_are_numbered_across_blocks(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 500)
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 400)]
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "long.log").write_text("\n".join(lines) + "\n")
    (tmp_path / "short.log").write_text("only\r\n")
    results = collect_by_key(read_logs(spark, str(tmp_path)), "log_path", "line_no")
    assert {
        (os.path.basename(path), n): row["line_text"]
        for (path, n), row in results.items()
    } == {
        ("short.log", 1): "only",
        **{("long.log", n): line for n, line in enumerate(lines, 1)},
    }


def test_documents_are_numbered_by_modification_time(spark, tmp_path):
    for name, mtime in [("a.json", 30), ("b c.json", 10), ("notes.txt", 20)]:
        (tmp_path / name).write_text(f"{{\n{name}")
        os.utime(tmp_path / name, (mtime, mtime))
    assert_same_rows(
        collect_rows(read_documents(spark, str(tmp_path))),
        [
            {
                "file_id": 1,
                "landed_at": datetime(1970, 1, 1, 0, 0, 10),
                "body": "{\nb c.json",
            },
            {
                "file_id": 2,
                "landed_at": datetime(1970, 1, 1, 0, 0, 30),
                "body": "{\na.json",
            },
        ],
    )


def test_open_bus_selects_backend_by_uri_scheme():
    assert open_bus("hdfs:///bus") == FolderBus("hdfs:///bus")
    options = open_bus("kafka://broker.example:9092").read_options("prices", "latest")
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("prices", "latest")


def test_messages_round_trip_through_kafka_record_format(spark):
    sent_df = create_literal_df(
        spark, [("é", '{"a": "😀"}')], "msg_key string, payload string"
    )
    (record,) = KafkaBus.as_records(sent_df, "prices").collect()
    assert record.value == '{"a": "😀"}'.encode()

    timestamp = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    received_df = spark.createDataFrame(
        [
            (*record, partition, offset, timestamp)
            for offset, partition in [(0, 3), (1, 0), (1, 3)]
        ],
        "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    first, second, third = collect_rows(KafkaBus.as_messages(received_df))
    assert first["msg_id"] < second["msg_id"] < third["msg_id"]
    assert list(first.values())[1:] == [
        "prices",
        "é",
        timestamp.replace(tzinfo=None),
        '{"a": "😀"}',
    ]


def test_external_table_appends_rows_and_lowercases_column_names_on_read(
    spark, tmp_path
):
    table = ExternalTable("orc", {"path": str(tmp_path)})
    for _ in range(2):
        table.append(create_literal_df(spark, [(1.5,)], "PRICE double"))
    assert collect_rows(table.read(spark)) == [{"price": 1.5}] * 2
    assert ExternalTable("jdbc", {"fetchsize": "7"}).all_options == {
        "batchsize": "50000",
        "fetchsize": "7",
    }
