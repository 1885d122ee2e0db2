"""End-to-end tests from raw provider files to output tables. Malformed inputs are synthetic."""

import json
from datetime import date, datetime

import pytest

from tests.compare import collect_by_key, collect_rows
from tickloom.errors import InputError, MissingColumnsError, NoDataError
from tickloom.plans.news.json_store import write_typed_documents
from tickloom.plans.news.landing import DateRange, NewsZone
from tickloom.plans.news.replies import ingest_responses, read_responses
from tickloom.plans.price_model.monthly_run import PriceOutputPaths, run_price_month
from tickloom.plans.tracking.registry import ModelRegistry
from tickloom.sources.bus import PRICE_TOPIC, FolderBus
from tickloom.sources.files import FileSystemClient
from tickloom.sources.provider_csv import DEFAULT_HEADER_MAPPINGS, ProviderCsv
from tickloom.sources.tables import SCHEMAS, create_literal_df
from tickloom.streaming.logs import read_error_lines, watch_log_files
from tickloom.streaming.messages import encode_ticks
from tickloom.streaming.runner import StreamRunner, await_queries


def test_csv_headers_may_differ_in_case_and_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "date,1. open,2. high,3. low,4. close,5. volume\n"
        "2025-03-09 02:30:00.250001-05:00,0.30000000000000004,2,,n/a,7\n"
    )
    (tmp_path / "b.csv").write_text(
        "5. VOLUME,note,4. Close,3. low,2. high,1. open,DATE\n,x,4,3,2,1,2025-02-30\n"
    )
    source = ProviderCsv(
        str(tmp_path), DEFAULT_HEADER_MAPPINGS["minute_bars"], {"symbol": "ORE"}
    )
    for _ in range(2):
        imported_df = source.import_as(spark, "minute_bars", f"{tmp_path}/tables")
    assert {tuple(row.values()) for row in collect_rows(imported_df)} == {
        ("ORE", datetime(2025, 3, 9, 2, 30, 0, 250_001), 0.1 + 0.2, 2, None, None, 7),
        ("ORE", None, 1, 2, 3, 4, None),
    }
    with pytest.raises(MissingColumnsError, match=r"'Close'.*available.*'4\. close'"):
        ProviderCsv(f"{tmp_path}/a.csv", DEFAULT_HEADER_MAPPINGS["daily_bars"]).read(
            spark, "daily_bars"
        )


def test_ingest_reports_every_response_and_rerun_overwrites_only_its_dates(
    spark, tmp_path
):
    def write_and_ingest(folder, responses):
        for name, text in responses.items():
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_text(text)
        return ingest_responses(spark, f"{tmp_path}/{folder}", zone)

    zone = NewsZone(spark, f"{tmp_path}/zone")
    days = DateRange(date(2025, 4, 1), date(2025, 4, 3))
    article = {"source": {"name": "Wire"}, "title": 'é "x"\n', "publishedAt": "2025"}
    valid = json.dumps(
        {"status": "ok", "totalResults": 9, "articles": [None, article]}, indent=2
    )
    empty = '{"status": "ok"}'
    failed = '{"status": "error", "message": "limit"}'
    responses = {"2025-04-01/page-1.json": valid, "2025-04-02/page-2.json": valid}
    for page_id, text in enumerate([empty, failed, valid[:-1], ""], 3):
        responses[f"2025-04-03/page-{page_id}.json"] = text
    report = collect_by_key(write_and_ingest("first", responses), "page_id")
    outcomes = [report[page_id]["outcome"] for page_id in range(2, 7)]
    assert outcomes == ["article", "empty", "failed", "corrupt", "corrupt"]
    assert [report[page_id]["total_results"] for page_id in range(2, 7)] == [
        9,
        0,
        0,
        None,
        None,
    ]
    text_fields = 'é "x"\n', "", "", "2025", "Wire", None
    assert list(report[1].values()) == [
        1,
        2,
        days.first,
        "article",
        None,
        9,
        *text_fields,
    ]
    quarantined_df = spark.read.parquet(zone.report_path("corrupt_replies", days))
    assert {row.corrupt_text for row in quarantined_df.collect()} == {valid[:-1], ""}

    write_and_ingest(
        "again", {"2025-04-01/page-7.json": empty, "2025-04-03/page-8.json": failed}
    )
    assert [row.page_id for row in zone.read(days).collect()] == [2]
    with pytest.raises(InputError, match="does not name"):
        write_and_ingest("stray", {"reply.json": valid})


def test_response_files_are_listed_once_and_read_in_few_tasks(
    spark, tmp_path, setting, monkeypatch
):
    folder = tmp_path / "é a+b 5%" / "2025-04-01"
    cores = spark.sparkContext.defaultParallelism
    folder.mkdir(parents=True)
    responses = {
        page_id: '{"status": "ok"}' if page_id % 5 else ""
        for page_id in range(10 * cores)
    }
    for page_id, text in responses.items():
        (folder / f"page-{page_id}.json").write_text(text)
    (folder / "_SUCCESS").touch()
    setting("spark.sql.files.maxPartitionBytes", "4m")
    monkeypatch.setattr(
        FileSystemClient, "sizes", lambda *_: pytest.fail("the folder was walked again")
    )

    pages = read_responses(spark, str(tmp_path))
    pages_by_id = collect_by_key(pages, "page_id")
    assert pages.count() == len(responses)
    assert {page_id: page["corrupt_text"] for page_id, page in pages_by_id.items()} == {
        page_id: None if text else "" for page_id, text in responses.items()
    }
    assert pages_by_id[0]["path"] == f"file:{folder}/page-0.json"
    assert len(pages.inputFiles()) <= 2 * cores


def test_json_schema_is_inferred_across_all_documents(spark, tmp_path):
    bodies = [
        '{"n": 1, "N": 1.0, "big": 1, "yes": true, "mixed": 1, "blank": 2, "no": null, "void": {}}',
        '{"n": 3, "big": 99999999999999999999, "mixed": "x", "blank": "", "OBJECT<a `b`": 1e2}',
        '{"items": [{"tags": [[1], null, [2, 6]], "by": {"id": "a"}}, null, {"by": {"ID": true}}]}',
        *(skipped := [None, "", "[{}]", '{"n": "cut', '{"n": "x"} trailing']),
    ]
    documents = create_literal_df(spark, [(body,) for body in bodies], "body string")
    store = write_typed_documents(documents, f"{tmp_path}/store", f"{tmp_path}/skipped")
    assert {row[0]: row[1:] for row in store.fields.collect()} == {
        "n": ("bigint", 2, 2),
        "N": ("double", 1, 1),
        "big": ("double", 2, 5e19),
        "yes": ("boolean", 1, None),
        "mixed": ("string", 2, None),
        "blank": ("string", 2, None),
        "OBJECT<a `b`": ("double", 1, 100),
        "items.tags": ("bigint", 3, 3),
        "items.by.id": ("string", 1, None),
        "items.by.ID": ("boolean", 1, None),
    }
    assert store.rows.count() == 3
    assert dict(store.rows.dtypes)["items"].startswith("array<struct<by:struct<")
    assert {
        row.body for row in spark.read.parquet(f"{tmp_path}/skipped").collect()
    } == set(skipped)


def test_log_tailing_handles_restarts_and_batch_replay(spark, tmp_path):
    (tmp_path / "logs" / "night").mkdir(parents=True)
    log_file = tmp_path / "logs" / "job.log"
    checkpoint = tmp_path / "checkpoint"

    def run_stream():
        folders = f"{tmp_path}/logs", f"{tmp_path}/errors"
        await_queries(
            watch_log_files(
                spark, *folders, StreamRunner(str(checkpoint)), block_bytes=24
            )
        )

    log_file.write_text("an ERROR\n\nfine\nan unfinished exce")
    run_stream()
    log_file.write_text(
        log_file.read_text() + "ption in a line longer than a block\r\nan ERROR\n"
    )
    (tmp_path / "logs" / "night" / "new.log").write_text("é Traceback\n")
    run_stream()
    # Simulate a log that is truncated and grows past its previous size between polls.
    log_file.write_text("fine\n" * 20 + "error\n")
    run_stream()
    for commit in list(checkpoint.glob("*/commits/*2*")):
        commit.unlink()
    run_stream()
    assert sorted(read_error_lines(spark, f"{tmp_path}/errors").collect()) == [
        ("job.log", 1, 1, "an ERROR"),
        ("job.log", 2, 4, "an unfinished exception in a line longer than a block"),
        ("job.log", 2, 5, "an ERROR"),
        ("job.log", 4, 21, "error"),
        ("night/new.log", 2, 1, "é Traceback"),
    ]


def test_price_pipeline_fails_on_empty_month_and_restarts_without_duplicates(
    spark, tmp_path
):
    noisy = [i * i % 17 + i * i * i % 41 for i in range(200)]
    linear = range(200)
    series = {
        "SMOOTH_NOW": (noisy, linear),
        "SMOOTH_THEN": (linear, noisy),
        "NEW": ([], [1]),
    }
    lines = ["symbol,Datetime,Price,Close,High,Low,Open"] + [
        f"{symbol},2025-01-01 10:00:00+00:00,{price},1,1,1,1"
        for symbol, (historical, _) in series.items()
        for price in historical
    ]
    (tmp_path / "history.csv").write_text("\n".join(lines))
    quotes = [
        (symbol, price) for symbol, (_, current) in series.items() for price in current
    ]
    ticks = [
        (i, s, datetime(2025, 4, 2), price, 1, 1, 1, 1)
        for i, (s, price) in enumerate(quotes)
    ]
    bus = FolderBus(f"{tmp_path}/bus")
    paths = PriceOutputPaths.under(str(tmp_path))
    bus.publish(
        encode_ticks(create_literal_df(spark, ticks, SCHEMAS["price_ticks"])),
        PRICE_TOPIC,
    )
    sources = (
        ProviderCsv(f"{tmp_path}/history.csv", DEFAULT_HEADER_MAPPINGS["price_ticks"]),
        bus,
    )

    with pytest.raises(NoDataError, match="2025-03"):
        run_price_month(spark, *sources, paths, datetime(2025, 5, 1), (2025, 3))
    assert not (tmp_path / "deployments").exists()
    report = collect_by_key(
        run_price_month(spark, *sources, paths, datetime(2025, 5, 1)), "symbol"
    )
    assert {
        s: (row["n_ticks"], row["n_rows"], row["promoted"]) for s, row in report.items()
    } == {
        "SMOOTH_NOW": (200, 140, "new"),
        "SMOOTH_THEN": (200, 140, "base"),
        "NEW": (1, 0, "none"),
    }
    assert report["SMOOTH_NOW"]["deployed_rmse"] == pytest.approx(0, abs=1e-6)
    assert (
        report["SMOOTH_THEN"]["deployed_rmse"] > report["SMOOTH_THEN"]["new_rmse"] > 0
    )
    assert ModelRegistry(spark, paths.registry).runs.read().count() == 4
