"""Test that streaming results match batch results across micro-batches, restarts and replays."""

import json
import os
from datetime import datetime
from uuid import UUID

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
)
from tickloom.operators.pieces import CHUNK_ROWS_SETTING
from tickloom.plans.news.sql import ARTICLES
from tickloom.sources.bus import NEWS_TOPIC, PRICE_TOPIC, FolderBus
from tickloom.sources.keyed_table import KeyedTable, read_stored_table
from tickloom.sources.tables import (
    read_table,
    create_literal_df,
    stream_files,
    get_table_path,
)
from tickloom.streaming import indicators, logs, messages, news, prices, queries, sql
from tickloom.streaming.runner import StreamRunner, await_queries


@pytest.fixture
def run_with_crash(awkward_dir, tmp_path):
    """Run a job on three batches, simulating a crash between the second's write and commit."""

    def run(table_name, start_stream, newest_first=False):
        rows = parquet.read_table(get_table_path(awkward_dir, table_name))
        rows = rows.sort_by(
            [(rows.column_names[0], "descending" if newest_first else "ascending")]
        )
        source = tmp_path / "source"
        checkpoint = tmp_path / "checkpoint"
        source.mkdir()
        for batch_id in range(3):
            batch = rows[batch_id * len(rows) // 3 : (batch_id + 1) * len(rows) // 3]
            parquet.write_table(batch, source / f"{batch_id}.parquet")
            stream_queries = start_stream(
                str(source), str(tmp_path / "output"), StreamRunner(str(checkpoint))
            )
            await_queries(
                *(
                    stream_queries
                    if isinstance(stream_queries, list)
                    else [stream_queries]
                )
            )
            if batch_id == 1:
                for commit_file in list(checkpoint.glob("*/commits/*1*")):
                    commit_file.unlink()
        return str(tmp_path / "output")

    return run


def read_plain(spark, path):
    return read_stored_table(spark, path).drop("batch_id")


def read_window_counts(spark, path):
    return read_stored_table(spark, path).select(
        "window_start", "n_messages", "n_stories"
    )


def with_rejects_path(job):
    return lambda stream, path, runner: job(stream, path, f"{path}-rejects", runner)


ORDER_INDEPENDENT_JOBS = {
    "lake": (
        PRICE_TOPIC,
        with_rejects_path(prices.stream_to_lake),
        read_plain,
        sql.LAKE_ROWS,
    ),
    "dead letters": (
        PRICE_TOPIC,
        prices.stream_dead_letters,
        read_plain,
        sql.DEAD_LETTERS,
    ),
    "distinct ticks": (
        PRICE_TOPIC,
        prices.stream_distinct_ticks,
        read_plain,
        sql.DISTINCT_TICKS,
    ),
    "bars": (PRICE_TOPIC, prices.stream_bars, prices.read_bars, sql.FOUR_HOUR_BARS),
    "latest quotes": (
        PRICE_TOPIC,
        prices.stream_latest_quotes,
        read_plain,
        sql.LATEST_QUOTES,
    ),
    "raw news": (
        NEWS_TOPIC,
        with_rejects_path(news.stream_raw_news),
        read_plain,
        sql.RAW_NEWS,
    ),
    "stories": (NEWS_TOPIC, news.stream_stories, news.read_stories, sql.STORIES),
    "windows": (
        NEWS_TOPIC,
        news.stream_impact_windows,
        read_window_counts,
        sql.WINDOW_COUNTS,
    ),
}


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_output_is_unaffected_by_out_of_order_batches_and_replay(
    spark, awkward_dir, run_with_crash, name
):
    topic, job, read_output, expected_sql = ORDER_INDEPENDENT_JOBS[name]

    def start_stream(source, output, runner):
        return job(FolderBus(source).subscribe(spark, topic), output, runner)

    output = run_with_crash("bus_messages", start_stream, newest_first=True)
    assert_matches_sql(read_output(spark, output), expected_sql, awkward_dir)


def test_in_order_ticks_are_appended_without_upsert(
    spark, awkward_dir, run_with_crash, monkeypatch
):
    def start_stream(source, output, runner):
        stream = FolderBus(source).subscribe(spark, PRICE_TOPIC)
        return prices.stream_distinct_ticks(stream, output, runner)

    monkeypatch.delattr(KeyedTable, "upsert")
    output = run_with_crash("bus_messages", start_stream)
    assert_matches_sql(read_plain(spark, output), sql.DISTINCT_TICKS, awkward_dir)


def test_error_counts_are_idempotent_on_replay(spark, awkward_dir, run_with_crash):
    def start_stream(source, output, runner):
        return logs.stream_error_counts(
            stream_files(spark, source, "job_logs"), output, runner
        )

    output = run_with_crash("job_logs", start_stream)
    assert_matches_sql(read_plain(spark, output), sql.ERROR_COUNTS, awkward_dir)


def test_moving_averages_recover_after_replay(
    spark, setting, awkward_dir, run_with_crash
):
    setting(CHUNK_ROWS_SETTING, 30)

    def start_stream(source, output, runner):
        stream = FolderBus(source).subscribe(spark, PRICE_TOPIC)
        return indicators.stream_moving_averages(stream, output, runner)

    output = run_with_crash("bus_messages", start_stream)
    assert_matches_sql(read_plain(spark, output), sql.MOVING_AVERAGES, awkward_dir)


def test_forecasts_preserve_lag_features_on_replay(spark, awkward_dir, run_with_crash):
    mean_plus_one = [("BUSY", 1.0, [1 / 30] * 30)]
    models_df = create_literal_df(
        spark,
        mean_plus_one,
        "symbol string, intercept double, coefficients array<double>",
    )

    def start_stream(source, output, runner):
        stream = FolderBus(source).subscribe(spark, PRICE_TOPIC)
        return indicators.stream_forecasts(stream, models_df, output, runner)

    expected_sql = f"""
        SELECT msg_id, lag(ma30) OVER (ORDER BY msg_id) + 1 AS forecast
        FROM ({sql.MOVING_AVERAGES}) WHERE symbol = 'BUSY' QUALIFY forecast IS NOT NULL"""
    forecasts_df = read_plain(spark, run_with_crash("bus_messages", start_stream))
    assert_matches_sql(
        forecasts_df.select("msg_id", "forecast"), expected_sql, awkward_dir
    )


def test_moving_averages_handle_unordered_backlog_files(spark, awkward_dir, tmp_path):
    archive = parquet.read_table(get_table_path(awkward_dir, "bus_messages"))
    (tmp_path / "bus_messages.parquet").mkdir()
    for i in range(3):
        parquet.write_table(
            archive[i::3][::-1], tmp_path / "bus_messages.parquet" / f"{i}.parquet"
        )
    averages_df = queries.price_stream_moving_averages(spark, str(tmp_path))
    assert_matches_sql(averages_df, sql.MOVING_AVERAGES, awkward_dir)


def test_out_of_order_tick_fails_stream_without_writing_batch(
    spark, run_with_crash, tmp_path
):
    def start_stream(source, output, runner):
        stream = FolderBus(source).in_order().subscribe(spark, PRICE_TOPIC)
        return indicators.stream_moving_averages(stream, output, runner)

    with pytest.raises(StreamingQueryException, match="out of order"):
        run_with_crash("bus_messages", start_stream, newest_first=True)
    assert [
        partition_dir.name for partition_dir in (tmp_path / "output").iterdir()
    ] == ["batch_id=0"]


@pytest.mark.parametrize(
    "name", ["distinct ticks", "latest quotes", "raw news", "log counts"]
)
def test_new_batch_does_not_rewrite_existing_files(spark, run_with_crash, name):
    existing_files = set()

    def start_stream(source, output, runner):
        if os.path.exists(output):
            existing_files.update(read_stored_table(spark, output).inputFiles())
        if name == "log counts":
            log_stream = stream_files(spark, source, "job_logs")
            return logs.stream_error_counts(log_stream, output, runner)
        topic, job, *_ = ORDER_INDEPENDENT_JOBS[name]
        return job(FolderBus(source).subscribe(spark, topic), output, runner)

    output = run_with_crash(
        "job_logs" if name == "log counts" else "bus_messages", start_stream
    )
    assert existing_files and existing_files <= set(
        read_stored_table(spark, output).inputFiles()
    )


def test_live_feed_from_latest_keeps_starting_offset_on_restart(
    spark, awkward_dir, tmp_path, capsys
):
    ticks_df = read_table(spark, awkward_dir, "price_ticks")
    bus = FolderBus(f"{tmp_path}/bus")
    runner = StreamRunner(f"{tmp_path}/checkpoint")
    for symbol in ("BUSY", "EARLY"):
        bus.publish(
            messages.encode_ticks(ticks_df.where(ticks_df.symbol == symbol)),
            PRICE_TOPIC,
        )
        stream = bus.subscribe(spark, PRICE_TOPIC, "latest", runner.checkpoint)
        await_queries(
            *prices.stream_live_feed(stream, f"{tmp_path}/live", runner, console=True)
        )
    assert [row.symbol for row in spark.read.parquet(f"{tmp_path}/live").collect()] == [
        "EARLY"
    ]
    assert "EARLY" in capsys.readouterr().out


def test_query_failure_stops_other_queries(spark, awkward_dir, tmp_path):
    stream = FolderBus(get_table_path(awkward_dir, "bus_messages")).subscribe(
        spark, PRICE_TOPIC
    )
    runner = StreamRunner(str(tmp_path), continuous=True)
    healthy_query = runner.each_batch("healthy", stream, lambda *_: None)
    with pytest.raises(StreamingQueryException):
        await_queries(
            runner.each_batch("failing", stream, lambda *_: 1 / 0), healthy_query
        )
    assert not healthy_query.isActive


def test_impact_window_deduplicates_stories(spark, tmp_path):
    titles = ["Prices rally"] * 5 + ["Prices slump", "Shares slide", "Nothing new"]
    payloads = [
        (json.dumps({"title": t, "published_at": "2025-04-01T05:00:00Z"}),)
        for t in titles
    ]
    bus = FolderBus(f"{tmp_path}/bus")
    bus.publish(create_literal_df(spark, payloads, "payload string"), NEWS_TOPIC)
    stream = bus.subscribe(spark, NEWS_TOPIC)
    runner = StreamRunner(f"{tmp_path}/checkpoint")
    await_queries(news.stream_impact_windows(stream, f"{tmp_path}/windows", runner))
    assert read_plain(spark, f"{tmp_path}/windows").collect() == [
        (datetime(2025, 4, 1, 4), 8, 4, -1, 0.25, "1 of 4 stories point up, 2 down")
    ]


def test_published_tick_payloads_match_source_ticks(spark, data_dir):
    published_by_id = collect_by_key(
        queries.price_publish_messages(spark, data_dir), "tick_id"
    )
    ticks = run_sql("FROM price_ticks WHERE tick_time IS NOT NULL", data_dir)
    assert len(published_by_id) == len(ticks)
    for tick in ticks:
        row = published_by_id[tick["tick_id"]]
        price_fields = {
            field: row[column] for field, column in messages.PRICE_FIELDS.items()
        }
        assert json.loads(row["payload"]) == {
            "Datetime": row["datetime_text"],
            **price_fields,
        }
        assert row["datetime_text"] == f"{tick['tick_time']:%Y-%m-%d %H:%M:%S}+00:00"
        assert row["msg_key"] == tick["symbol"]
        for column in messages.PRICE_FIELDS.values():
            assert row[column] == pytest.approx(tick[column], abs=0.00005 + 1e-11)
            assert row[column] is None or row[column] == round(row[column], 4)


def test_published_article_payloads_match_source_articles(spark, data_dir):
    published = collect_rows(queries.news_publish_messages(spark, data_dir))
    assert len({UUID(row["id"]) for row in published}) == len(published)
    for row in published:
        assert json.loads(row.pop("payload")) == {
            name: row[name] for name in messages.NEWS_FIELDS
        }
        assert row.pop("id")
        assert datetime.fromisoformat(row.pop("ingestion_time"))
    assert_same_rows(
        published,
        run_sql(f"SELECT {', '.join(published[0])} FROM ({ARTICLES})", data_dir),
    )
