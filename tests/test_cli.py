"""End-to-end CLI tests that chain jobs through their input and output paths."""

import json
import shlex

import pytest

from tests.compare import assert_matches_sql
from tickloom import cli
from tickloom.commands import COMMANDS
from tickloom.plans.dashboard.sql import IMPACT_LIST
from tickloom.plans.news.sql import ARTICLES
from tickloom.plans.ticks.sql import RANGE_VIOLATIONS
from tickloom.sources.keyed_table import read_stored_table
from tickloom.sources.provider_csv import DEFAULT_HEADER_MAPPINGS


@pytest.fixture
def run(spark, monkeypatch, awkward_dir, tmp_path):
    """Return a CLI runner that expands TABLES and OUT to the input and temp directories."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(command, expected_exit_code=0):
        command = command.replace("TABLES", awkward_dir).replace("OUT", str(tmp_path))
        assert cli.main(shlex.split(command)) == expected_exit_code

    return run_command


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.__name__.replace("_", "-"), "--help"])
        assert command.__doc__[:20] in capsys.readouterr().out


def test_queries_can_be_listed_and_run(spark, run, awkward_dir, tmp_path, capsys):
    run("list-queries")
    assert "tick_range_check" in capsys.readouterr().out
    run("query --name no_such_query --tables TABLES", 1)
    run("query --name tick_range_check --tables OUT/nowhere", 1)
    run("query --name tick_range_check --tables TABLES --output OUT/result")
    assert_matches_sql(
        read_stored_table(spark, f"{tmp_path}/result"), RANGE_VIOLATIONS, awkward_dir
    )


def test_market_pipeline_from_ingestion_to_dashboard(spark, run, tmp_path):
    run(
        "market-day --tables TABLES --lake OUT/lake --warehouse OUT/star --as-of 2025-03-12"
    )
    run(
        "market-day --tables TABLES --lake OUT/lake --warehouse OUT/star --as-of 2030-01-01",
        1,
    )
    run(
        "technical-tables --warehouse OUT/star --output OUT/board --last 2025-03-11 --year 2025"
    )
    run("technical-tables --warehouse OUT/mistyped --output OUT/board", 1)
    assert read_stored_table(spark, f"{tmp_path}/board/headline").count() == 4

    (tmp_path / "target.json").write_text(json.dumps({"path": f"{tmp_path}/exported"}))
    run(
        "export-table --table OUT/star/facts --connector json --options-file OUT/target.json"
    )
    run(
        "import-table --table OUT/imported --connector json --options-file OUT/target.json"
    )
    imported_df = read_stored_table(spark, f"{tmp_path}/imported")
    assert (
        imported_df.count()
        == read_stored_table(spark, f"{tmp_path}/star/facts").count()
    )

    run("market-reload --lake OUT/lake --warehouse OUT/star --day 2025-03-12")
    run("lake-inventory --lake OUT/lake --output OUT/inventory")
    files_df = read_stored_table(spark, f"{tmp_path}/inventory/files")
    assert (
        files_df.where("status = 'counted'").select("dataset").distinct().count() == 6
    )
    for file in files_df.where("status <> 'counted'").collect():
        assert file.status == "skipped"
        assert file.path.endswith((".crc", "_SUCCESS"))


def test_price_pipeline_produces_matching_batch_and_streaming_forecasts(
    spark, run, tmp_path
):
    stream_command = "stream-prices --once --bus OUT/bus --checkpoint OUT/progress"
    run("publish-prices --tables TABLES --bus OUT/bus")
    run(f"{stream_command} --into lake --output OUT/lake", 1)
    run(f"{stream_command} --into lake --output OUT/lake --rejects OUT/rejects")
    run("lake-freshness --lake OUT/lake --first 2025-03-02 --strict")
    run("lake-freshness --lake OUT/lake --first 2024-12-01 --strict", 1)
    run("lake-compact --lake OUT/lake --year 2025 --month 3 --output OUT/march")
    run("price-refit --lake OUT/lake --registry OUT/trial --year 2025 --month 2")
    assert read_stored_table(spark, f"{tmp_path}/trial/runs").count() == 2

    model_args = "--lake OUT/lake --deployments OUT/deployed"
    run(f"price-retrain {model_args} --registry OUT/registry --year 2025 --month 1")
    run(f"price-forecast {model_args} --output OUT/batch")
    run(
        f"{stream_command} --into forecasts --deployments OUT/deployed --output OUT/live"
    )

    batch_rows = (
        read_stored_table(spark, f"{tmp_path}/batch")
        .select("tick_id", "forecast")
        .collect()
    )
    stream_rows = (
        read_stored_table(spark, f"{tmp_path}/live")
        .select("msg_id", "forecast")
        .collect()
    )
    assert len(batch_rows) == 870
    assert dict(batch_rows) == dict(stream_rows)


def test_news_pipeline_from_ingestion_to_dashboard(spark, run, awkward_dir, tmp_path):
    date_args = "--first 2025-03-01 --last 2025-04-30"
    run(f"news-days --tables TABLES --zone OUT/zone --impact OUT/impact {date_args}")
    run("news-tables --impact OUT/impact --output OUT/board")
    news_df = read_stored_table(spark, f"{tmp_path}/board/news")
    assert_matches_sql(news_df.drop("impact"), IMPACT_LIST, awkward_dir)


def test_json_directory_is_converted_and_scored(spark, run, tmp_path):
    (tmp_path / "landed").mkdir()
    article = {"published_at": "2025-04-01", "title": "Prices rally", "mood": "good"}
    (tmp_path / "landed" / "news.json").write_text(json.dumps([article], indent=4))
    run("news-convert --documents OUT/landed --output OUT/store")
    run("news-score --documents OUT/landed --impact OUT/impact --rejects OUT/rejects")
    assert read_stored_table(spark, f"{tmp_path}/store").first().mood == "good"
    assert "haussier" in read_stored_table(spark, f"{tmp_path}/impact").first().impact


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (
            "stream-prices --bus TABLES/bus_messages.parquet --into live-feed",
            "payload_form",
        ),
        (
            "stream-prices --bus TABLES/bus_messages.parquet --into distinct",
            "arrived_at",
        ),
        ("stream-prices --bus TABLES/bus_messages.parquet --into bars", "slot"),
        ("stream-prices --bus TABLES/bus_messages.parquet --into latest", "change_pct"),
        ("stream-prices --bus TABLES/bus_messages.parquet --into averages", "ma30"),
        (
            "stream-news --bus TABLES/bus_messages.parquet --into stories",
            "last_arrived_at",
        ),
        ("stream-news --bus TABLES/bus_messages.parquet --into impact", "confidence"),
        ("stream-logs --lines TABLES/job_logs.parquet", "keyword"),
    ],
)
def test_each_streaming_job_populates_expected_column(
    spark, run, tmp_path, job, column
):
    run(f"{job} --once --output OUT/table --checkpoint OUT/progress")
    assert (
        not read_stored_table(spark, f"{tmp_path}/table")
        .dropna(subset=column)
        .isEmpty()
    )


def test_all_published_articles_are_written_to_raw_news_table(
    spark, run, awkward_dir, tmp_path
):
    run("publish-news --tables TABLES --bus OUT/bus")
    stream_command = "stream-news --once --bus OUT/bus --checkpoint OUT/progress"
    run(f"{stream_command} --into raw --output OUT/raw --rejects OUT/rejects")
    raw_df = read_stored_table(spark, f"{tmp_path}/raw").select("title", "url")
    assert_matches_sql(raw_df, f"SELECT title, url FROM ({ARTICLES})", awkward_dir)


def test_price_train_fits_linear_trend_from_csv_exactly(spark, run, tmp_path):
    header = (
        "symbol,tick_id,tick_time,price,open_price,high_price,low_price,close_price\n"
    )
    ticks = "".join(f"ORE,{n},2025-04-01 10:00:00,{n},1,1,1,1\n" for n in range(70))
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "ticks.csv").write_text(header + ticks)
    run("price-train --csv OUT/csv --registry OUT/registry")
    assert read_stored_table(spark, f"{tmp_path}/registry/runs").first().rmse == 0


def test_jobs_read_provider_csv_with_column_mapping(spark, run, tmp_path):
    exports = {
        "daily_bars": "Date,Open,High,Low,Close,Volume\n2025-04-01 00:00:00-05:00,1,2,3,4,5\n",
        "price_ticks": "Datetime,Price,Close,High,Low,Open\n"
        + "".join(f"2025-04-01 10:00:00+00:00,{n},1,1,1,1\n" for n in range(70)),
    }
    for name, text in exports.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "export.csv").write_text(text)
    column_maps = {
        n: {"columns": DEFAULT_HEADER_MAPPINGS[n], "constants": {"symbol": "ORE"}}
        for n in exports
    }
    (tmp_path / "maps.json").write_text(json.dumps(column_maps))
    run("daily-history --tables OUT --column-maps OUT/maps.json --history OUT/history")
    run(
        "price-train --csv OUT/price_ticks --column-maps OUT/maps.json --registry OUT/registry"
    )
    run("import-csv --files OUT --column-maps OUT/maps.json --tables OUT/typed")
    history_df = read_stored_table(spark, f"{tmp_path}/history")
    assert history_df.select("symbol", "price").collect() == [("ORE", 4)]
    assert read_stored_table(spark, f"{tmp_path}/registry/runs").first().rmse == 0
    assert (
        read_stored_table(spark, f"{tmp_path}/typed/price_ticks.parquet").count() == 70
    )


def test_daily_news_job_reads_api_response_directory(spark, run, tmp_path):
    (tmp_path / "replies").mkdir()
    response = {
        "status": "ok",
        "articles": [{"title": "Prices rally", "publishedAt": "2025-04-01"}],
    }
    (tmp_path / "replies" / "2025-04-01-page-1.json").write_text(json.dumps(response))
    run(
        "news-days --replies OUT/replies --zone OUT/zone --impact OUT/impact --first 2025-04-01"
    )
    assert "haussier" in read_stored_table(spark, f"{tmp_path}/impact").first().impact


def test_minute_history_covers_symbols_with_minute_bars(spark, run, tmp_path):
    run("minute-history --tables TABLES --history OUT/minutes")
    assert (
        read_stored_table(spark, f"{tmp_path}/minutes")
        .select("symbol")
        .distinct()
        .count()
        == 3
    )


def test_trend_pipeline_from_daily_bars_to_predictions(spark, run, tmp_path):
    run("daily-history --tables TABLES --history OUT/history")
    run("trend-train --history OUT/history --registry OUT/registry --learner logistic")
    (model_path,) = tmp_path.glob("registry/models/*/*")
    run(
        f"trend-predict --history OUT/history --model {model_path} --predictions OUT/trends"
    )
    predicted_symbols = {
        row.symbol for row in read_stored_table(spark, f"{tmp_path}/trends").collect()
    }
    assert predicted_symbols == {"BUSY", "", "FROZEN", "NINE", "SEVEN"}


def test_plain_text_logs_trigger_alerts_and_are_not_modified(spark, run, tmp_path):
    log_path = tmp_path / "job.log"
    log_path.write_text("starting\nan Error\n")
    run("log-monitor --logs OUT/job.log --alerts OUT/alerts")
    run("log-alerts --logs OUT/job.log --alerts OUT/alerts")
    assert read_stored_table(spark, f"{tmp_path}/alerts").count() == 2
    assert log_path.read_text() == "starting\nan Error\n"
