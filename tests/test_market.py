from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tickloom.errors import InputError, MissingColumnsError, NoDataError
from tickloom.plans.market.alignment import align_to_calendar, get_calendar_bars
from tickloom.plans.market.daily_run import MarketOutputPaths, run_market_day
from tickloom.plans.market.processed_zone import ProcessedZone
from tickloom.plans.market.raw_zone import Feeds, RawZone
from tickloom.plans.market.warehouse import Warehouse
from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import SCHEMAS, create_literal_df

MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)


def make_feeds(spark, bars, index=(), rates=()):
    """Build single-symbol feeds from (fetch date, time string, close) bars in ingestion order."""
    raw_bars = [
        (day, raw_date, "feed", "ORE", None, close, None, f"{n:04d}")
        for n, (day, raw_date, close) in enumerate(bars)
    ]
    tables = zip(Feeds._fields, (raw_bars, index, rates), strict=True)
    return Feeds(
        *(create_literal_df(spark, rows, SCHEMAS[name]) for name, rows in tables)
    )


@pytest.fixture
def two_days(spark):
    monday = [
        (MONDAY, "2025-03-31 12:00:00", 10.0),
        (MONDAY, "2025-03-31 20:00:00", 30.0),
    ]
    tuesday = [
        (TUESDAY, "2025-03-31 20:00:00", 40.0),
        (TUESDAY, "2025-03-31 21:00:00", 50.0),
    ]
    return make_feeds(spark, monday + tuesday)


def prices(warehouse):
    return {
        time: row["price"]
        for time, row in collect_by_key(warehouse.facts.read(), "date_id").items()
    }


def test_calendar_alignment_matches_hand_calculated_values(spark):
    bars, index, rates = make_feeds(
        spark,
        bars=[
            (TUESDAY, "2025-03-31 21:15:00-04:00", 100.0),
            (TUESDAY, "2025-04-01", None),
            (TUESDAY, "2025-04-01", None),
            (TUESDAY, "2025-04-01T08:00:00Z", 140.0),
            (TUESDAY, "2025-04-02", 999.0),
        ],
        index=[
            (TUESDAY, "2025-03-31 16:30:00-04:00", 1.0, 5),
            (TUESDAY, "2025-03-31 17:30:00-04:00", 3.0, None),
            (TUESDAY, "2025-04-01 04:30:00-04:00", 10.0, 1),
        ],
        rates=[(TUESDAY, "", date(2025, 3, 1), 4.33)],
    )
    aligned = (
        align_to_calendar(get_calendar_bars(bars), index, rates)
        .orderBy("row_no")
        .toArrow()
        .to_pydict()
    )
    assert aligned["row_no"] == [1, 2, 3, 4, 5, 6, 7, 8]
    assert [time.hour for time in aligned["date_id"]] == [20, 0, 0, 4, 8, 12, 16, 20]
    assert aligned["price"] == [100, 110, 120, 130, 140, 140, 140, 140]
    assert aligned["index_price"] == [4, 6, 8, 10, 10, 10, 10, 10]
    assert aligned["index_volume"] == [4, 3, 2, 1, 1, 1, 1, 1]
    assert aligned["policy_rate"] == [4.33] * 8
    assert aligned["variation_pct"] == pytest.approx([0, 10, 20, 30, 40, 40, 40, 40])


def test_reingesting_a_day_overwrites_only_its_partition(spark, tmp_path, two_days):
    zone = RawZone(spark, str(tmp_path))
    zone.land(two_days)
    zone.land(make_feeds(spark, [(TUESDAY, "again", 1.0)]))
    zone.land(
        make_feeds(spark, [(MONDAY, "ignored", 2.0), (TUESDAY, "once more", 3.0)]),
        TUESDAY,
    )
    assert sorted(row.close_price for row in zone.read().raw_bars.collect()) == [
        3,
        10,
        30,
    ]


def test_rerun_with_empty_feed_or_no_prices_removes_stale_data(spark, tmp_path):
    raw = RawZone(spark, f"{tmp_path}/raw")
    processed = ProcessedZone(spark, f"{tmp_path}/done")
    index = [(day, "2025-03-31", 1.0, 1) for day in (MONDAY, TUESDAY)]
    raw.land(
        make_feeds(
            spark, [(MONDAY, "2025-03-31", 1.0), (TUESDAY, "2025-03-31", 2.0)], index
        )
    )
    processed.transform(raw.read())
    raw.land(make_feeds(spark, [(TUESDAY, "unreadable", 2.0)]))
    assert [row.file_date for row in raw.read().index_bars.collect()] == [MONDAY]
    assert processed.transform(raw.read()).days == [MONDAY]
    assert all(table.isEmpty() for table in processed.read([TUESDAY])[1:])


@pytest.mark.parametrize("write", [Warehouse.load, Warehouse.reload])
def test_warehouse_tables_commit_atomically(
    spark, tmp_path, two_days, monkeypatch, write
):
    def get_row_counts():
        tables = warehouse.facts, warehouse.dates, warehouse.markets
        return [table.read().count() for table in tables]

    def interrupt_commit(fs, path, line, write_line=FileSystemClient.write_line):
        if "_transactions" in path:
            raise InterruptedError
        write_line(fs, path, line)

    star_schema = ProcessedZone(spark, f"{tmp_path}/processed").transform(two_days)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    tuesday = star_schema.of_day(TUESDAY)
    warehouse.load(star_schema.of_day(MONDAY))
    failing_df = tuesday.fact.withColumn("price", F.raise_error("lost").cast("double"))
    with pytest.raises(PySparkException, match="lost"):
        write(warehouse, tuesday._replace(fact=failing_df))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "write_line", interrupt_commit)
        write(warehouse, tuesday)
    assert get_row_counts() == [3, 3, 3]
    write(warehouse, tuesday)
    assert get_row_counts() == ([9, 9, 8] if write is Warehouse.load else [8, 7, 8])


def test_delivery_headers_are_validated_for_required_columns(spark, tmp_path):
    deliveries = {
        "2025-03-30": "when,ticker_symbol,close_price\nx,ORE,1\n",
        "2025-03-31": "volume,note,close_price,ticker_symbol,raw_date\n5,,1,ORE,x\n,,1,ORE,y\n",
        "2025-04-01": "raw_date,ticker_symbol,close_price,volume\n",
    }
    for day, csv_text in deliveries.items():
        (tmp_path / "raw_bars" / f"day={day}").mkdir(parents=True)
        (tmp_path / "raw_bars" / f"day={day}" / "bars.csv").write_text(csv_text)
    zone = RawZone(spark, str(tmp_path))

    assert [row[2:] for row in sorted(zone.check_deliveries().collect())] == [
        ("raw_date,volume", False, None, None),
        ("", True, 2, 5),
        ("", True, 0, 0),
    ]
    with pytest.raises(MissingColumnsError, match=r"'raw_date'.*available.*'when'"):
        zone.read([date(2025, 3, 30)])


def test_incremental_loads_match_full_load_after_restart(
    spark, tmp_path, two_days, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    paths = MarketOutputPaths.under(str(tmp_path))
    run_market_day(two_days, MONDAY, paths)
    warehouse = Warehouse(spark, paths.warehouse)
    monday_prices = {datetime(2025, 3, 31, 12 + 4 * n): 10.0 + 10 * n for n in range(3)}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "merge_markets", interrupt)
        run_market_day(two_days, TUESDAY, paths)
    assert prices(warehouse) == monday_prices

    (report,) = run_market_day(two_days, TUESDAY, paths).collect()
    assert report[2:7] == (2, 8, 1, 6, 9)
    assert prices(warehouse)[datetime(2025, 3, 31, 20)] == 50

    full_load = Warehouse(spark, str(tmp_path / "at-once"))
    full_load.load(ProcessedZone(spark, paths.processed_zone).read([MONDAY, TUESDAY]))
    for table in ("facts", "dates", "markets"):
        assert_same_rows(
            *(
                collect_rows(getattr(target, table).read())
                for target in (warehouse, full_load)
            )
        )


def test_day_without_prices_fails_before_warehouse_load(spark, tmp_path):
    unpriced_feeds = make_feeds(
        spark, [(MONDAY, "2025-03-31", None), (MONDAY, "2020-01-01", 1.0)]
    )
    with pytest.raises(NoDataError, match="no priced bar"):
        run_market_day(unpriced_feeds, MONDAY, MarketOutputPaths.under(str(tmp_path)))
    assert not list(tmp_path.rglob("*.parquet"))


def test_inputs_and_output_paths_are_validated_before_writing(tmp_path, two_days):
    paths = MarketOutputPaths.under(str(tmp_path))
    feeds_missing_date = two_days._replace(
        index_bars=two_days.index_bars.drop("raw_date")
    )
    with pytest.raises(MissingColumnsError):
        run_market_day(feeds_missing_date, MONDAY, paths)
    with pytest.raises(NoDataError):
        run_market_day(two_days, date(2030, 1, 1), paths)
    with pytest.raises(InputError, match="overlap"):
        run_market_day(
            two_days,
            MONDAY,
            MarketOutputPaths(str(tmp_path), f"{tmp_path}/a", f"{tmp_path}/b"),
        )
    assert not list(tmp_path.iterdir())


def test_check_keys_finds_duplicate_keys_and_orphaned_date_keys(
    spark, tmp_path, two_days
):
    zone = ProcessedZone(spark, str(tmp_path / "processed"))
    zone.transform(two_days)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.reload(zone.read([TUESDAY]))
    with pytest.raises(NoDataError):
        warehouse.reload(zone.read([date(2030, 1, 1)]))
    warehouse.dates.replace(zone.read([MONDAY]).dim_date)
    assert sorted(warehouse.check_keys().collect()) == [
        ("dim_date", 3, 0, 0),
        ("dim_market", 8, 0, 6),
        ("facts", 8, 1, 6),
    ]
