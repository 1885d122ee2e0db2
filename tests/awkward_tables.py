"""Small input tables covering edge cases. All rows, including malformed ones, are synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

from pyarrow import parquet
from pyspark.sql import SparkSession

from tickloom.sources.tables import SCHEMAS, create_literal_df

# Falls in the DST gap of America/New_York, the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
SPECIAL_CHARS = 'é, "q"\\'
FETCH_DATES = date(2025, 3, 1), date(2025, 3, 12), date(2025, 4, 2)


def write_edge_case_tables(spark: SparkSession, output_dir: Path) -> None:
    market = (
        raw_bars,
        index_bars,
        policy_rates,
        warehouse_facts,
        daily_bars,
        minute_bars,
    )
    for generate in (
        *market,
        price_ticks,
        bus_messages,
        news_pages,
        news_files,
        model_runs,
        job_logs,
    ):
        name = generate.__name__
        random = Random(name)
        rows = list(generate(random))
        random.shuffle(rows)
        table = create_literal_df(spark, rows, SCHEMAS[name]).toArrow()
        parquet.write_table(table, output_dir / f"{name}.parquet")


def random_walk(random, n, start=100.0):
    for _ in range(n):
        start += random.gauss(0, 1)
        yield round(start, 5)


def maybe_null(random, value, null_rate=0.1):
    return None if random.random() < null_rate else value


def price_ticks(random):
    sparse_prices = [None] * 45 + [5.0] + [None] * 130 + [9.0, 0.0] + [None] * 50
    series = {
        "BUSY": (datetime(2024, 12, 20), 150, list(random_walk(random, 900))),
        "SAME_TIME": (DST_GAP_TIME, 0, list(random_walk(random, 200, 5000))),
        "FROZEN": (datetime(2025, 1, 25), 600, [0.1] * 160),
        "GAPPY": (datetime(2025, 3, 8, 23), 7, sparse_prices),
        "JUST_ENOUGH": (datetime(2025, 3, 2), 1, list(random_walk(random, 61))),
        "ONE_SHORT": (datetime(2025, 3, 2), 1, list(random_walk(random, 60))),
        "": (datetime(2025, 3, 3, 0, 0, 0, 999_999), 1, list(random_walk(random, 75))),
        SPECIAL_CHARS: (datetime(2025, 2, 28, 23, 59), 1, [0.0, 2.0, -1.0]),
        "UNPRICED": (datetime(2025, 1, 1), 60, [None] * 4),
        "EARLY": (datetime(2024, 11, 29), 1, [7.0]),
    }
    ids = count(10, 3)
    for symbol, (start, minutes, prices) in series.items():
        for index, price in enumerate(prices):
            measures = [
                maybe_null(random, (price or 5) + random.gauss(0, 1), 0.01)
                for _ in range(4)
            ]
            yield next(ids), symbol, start + timedelta(
                minutes=minutes * index
            ), price, *measures
    for symbol in ("BUSY", "UNTIMED", "UNTIMED"):
        yield next(ids), symbol, None, 3.0, 3.0, 1.0, 4.0, None


def bus_messages(random):
    def make_quote(time, price, /, **extra):
        return json.dumps(
            {"Datetime": f"{time}+00:00", "Price": price, "High": 2, **extra}
        )

    time = datetime(2025, 4, 4, 22)
    messages = [
        (
            "prices",
            symbol,
            make_quote(time + timedelta(minutes=20 * random.randrange(150)), price),
        )
        for symbol, n in (("BUSY", 220), ("FROZEN", 40), ("NO_MODEL", 35), ("", 8))
        for price in random_walk(random, n)
    ]
    edge_cases = [
        *(
            None,
            "",
            "null",
            "17",
            "ping",
            "{}",
            "[]",
            f"[{make_quote(time, 1)}]",
            make_quote(time, 1)[:-1],
        ),
        *(
            make_quote(time, 1) + " x",
            make_quote(time, 1) * 2,
            make_quote(time, 1).replace('"', "'"),
        ),
        *(
            make_quote(time, "n/a"),
            make_quote(time, "1.5"),
            make_quote(time, None),
            make_quote(time, {"a": [1]}),
        ),
        *(
            make_quote("2025-02-30 10:00:00", 1),
            make_quote("2025-04-05 24:00:00", 1),
            make_quote(time.date(), 1),
        ),
        *(
            make_quote(time.isoformat(), 1),
            make_quote(DST_GAP_TIME, 0),
            f" \n{make_quote(time, 1e-7, Low=[])}\n",
        ),
        *(
            make_quote(time, 1).lower(),
            '{"Datetime": 5, "Price": 1}',
            '{"Datetime": null}',
        ),
        make_quote(time, "n/a", timestamp=1741487400123, price=4),
        *('{"timestamp": -1, "price": 2.5}', '{"timestamp": 1.5, "price": 2}'),
        *(
            '{"timestamp": 9000000000000000000, "price": 2}',
            '{"timestamp": "1", "price": 2}',
        ),
    ]
    messages += [
        ("prices", key, payload)
        for payload in edge_cases
        for key in (SPECIAL_CHARS, None)
    ]
    for _ in range(90):
        article = make_flat_article(random) | {
            "id": random.choice([*"abcdefghA", "", None, 7])
        }
        messages.append(("news", None, json.dumps(article)))
    messages += [
        ("news", None, payload) for payload in (None, "[]", '{"id": "z"}', '{"id": "a"')
    ]
    messages.append(
        ("news", None, '{"id": "n", "title": 5, "published_at": "2025-04-01"}')
    )
    messages.append(("other", "BUSY", make_quote(time, 1)))
    random.shuffle(messages)
    for index, (topic, key, payload) in enumerate(messages):
        yield 5 * index, topic, key, time + timedelta(minutes=7 * index), payload


def raw_bars(random):
    timestamps = (f"2025-01-01T00:00:00.{n:06d}" for n in count())
    unparseable = [
        None,
        "",
        "NaT",
        "2025-02-30",
        "2025-03-01 24:00:00",
        "2025-3-1",
        " 2025-03-01",
    ]
    unparseable += ["2025-03-01\n", "2025-03-01 08:00", "2025-03-01Z", 'a,"b"\r\nc']
    for fetch_date in FETCH_DATES:
        start = datetime.combine(fetch_date, datetime.min.time()) - timedelta(days=31)
        for symbol, n in (
            ("BUSY", 150),
            ("", 5),
            (SPECIAL_CHARS, 12),
            ("UNPRICED", 3),
            ("ZERO", 6),
        ):
            for _ in range(n):
                time = start + timedelta(minutes=random.randrange(33 * 1440))
                text = random.choice(
                    [
                        f"{time}-04:00",
                        f"{time.isoformat()}Z",
                        f"{time}",
                        f"{time.date()}",
                    ]
                )
                price = {"UNPRICED": None, "ZERO": 0.0}.get(
                    symbol, random.uniform(1, 2)
                )
                close, volume = (
                    maybe_null(random, x) for x in (price, random.randrange(99))
                )
                yield fetch_date, text, "feed", symbol, 0.1 + 0.2, close, volume, next(
                    timestamps
                )
        for text in [*unparseable, f"{DST_GAP_TIME}-05:00", *[f"{fetch_date}"] * 90]:
            yield fetch_date, text, "feed", "BUSY", None, random.uniform(
                1, 2
            ), 2**55 + 1, next(timestamps)
    yield FETCH_DATES[
        0
    ], "2025-03-01 23:59:59", "feed", "LAST_SLOT", 1.0, 1e-300, 1, next(timestamps)


def index_bars(random):
    for fetch_date in FETCH_DATES[:2]:
        for days_back in range(3, 34, 4):
            for hour in (9, 10, 10, 13):
                price = maybe_null(random, random.uniform(50, 60), 0.3)
                text = f"{fetch_date - timedelta(days_back)} {hour:02d}:30:00-05:00"
                yield fetch_date, text, price, maybe_null(random, hour, 0.4)
        yield from [
            (fetch_date, None, 1.0, 1),
            (fetch_date, "NaT", 1.0, 1),
            (fetch_date, None, None, None),
        ]


def policy_rates(_):
    rates = {
        FETCH_DATES[0]: {
            date(2024, 12, 1): 9.0,
            date(2025, 1, 1): None,
            date(2025, 2, 1): 4.25,
        },
        FETCH_DATES[1]: {
            date(2025, 2, 1): 4.5,
            date(2025, 2, 15): 8.0,
            date(2025, 4, 1): 1.0,
        },
        FETCH_DATES[2]: {
            date(2025, 1, 1): 4.0,
            date(2025, 2, 1): None,
            date(2025, 3, 1): 0.0,
        },
    }
    for fetch_date, history in rates.items():
        for day, rate in history.items():
            yield fetch_date, str(day), day, rate


def warehouse_facts(random):
    series = {
        "BUSY": (datetime(2024, 12, 20), list(random_walk(random, 330))),
        "FROZEN": (datetime(2024, 5, 1), [0.1] * 50),
        "ZERO": (datetime(2025, 2, 1), [0.0, *random_walk(random, 9)]),
        "NEW_YEAR": (datetime(2024, 12, 31, 8), list(random_walk(random, 6))),
        "NOT_IN_VIEW": (datetime(2025, 1, 7, 4), [1.0, 2.0]),
    }
    for symbol, (start, prices) in series.items():
        for index, price in enumerate(prices):
            index_price = (
                None if symbol == "ZERO" else maybe_null(random, random.random())
            )
            measures = (
                maybe_null(random, 3.0),
                index_price,
                4.33 + index // 200,
                price,
                1.0,
            )
            yield symbol, start + timedelta(hours=4 * index), price, *measures
    yield "BUSY", datetime(2021, 6, 1, 1, 1), 5.0, None, None, None, None, None


def daily_bars(random):
    months = {
        "BUSY": 60,
        "": 30,
        "FROZEN": 20,
        "NO_VOLUME": 15,
        "NINE": 9,
        "SEVEN": 7,
        "ONE": 1,
    }
    for symbol, n_months in months.items():
        prices = random_walk(random, 10 * n_months)
        for month in range(n_months):
            if symbol == "BUSY" and month in (10, 11):
                continue
            for day in random.sample(range(1, 29), random.randint(3, 7)):
                price = 0.1 if symbol == "FROZEN" else next(prices)
                close = None if (symbol, month) == ("BUSY", 20) else price
                volume = None if symbol == "NO_VOLUME" else random.randrange(1000)
                time = datetime(2025 - (month + 9) // 12, (2 - month) % 12 + 1, day)
                bar = (
                    symbol,
                    time,
                    maybe_null(random, price),
                    price + 1,
                    None,
                    close,
                    volume,
                )
                yield from [bar] * random.choice([1, 1, 1, 2])
    boundaries = [
        datetime(2001, 12, 31, 23),
        datetime(2002, 1, 1),
        datetime(2002, 1, 1, 16),
    ]
    boundaries += [datetime(2024, 3, day, 5) for day in (7, 8)] + [
        datetime(2025, 3, 8, 5),
        DST_GAP_TIME,
    ]
    for time in boundaries:
        yield "BUSY", time, 100.0, None, 99.0, None if time.hour else 100.0, 7


def minute_bars(random):
    for symbol in ("BUSY", "NO_DAILY_BARS", "ONE"):
        for minute, price in enumerate(random_walk(random, 40)):
            time = DST_GAP_TIME + timedelta(
                minutes=minute * 3 // 4, microseconds=minute % 2
            )
            bar = symbol, time, price, None, price, maybe_null(random, price), None
            yield from [bar] * random.choice([1, 1, 3])


def make_flat_article(random):
    times = [
        "2025-04-01T03:59:59Z",
        "2025-04-01T04:00:00+02:00",
        f"{DST_GAP_TIME.isoformat()}Z",
    ]
    times += [
        "2025-03-02",
        "2025-02-30T00:00:00Z",
        "1970-01-01T00:00:00Z",
        "soon",
        "",
        None,
    ]
    titles = [
        "Gold Price rally",
        "gold price rally",
        "Tariffs slump 😀",
        "Ａ gold",
        "",
        None,
    ]
    texts = [
        *(
            None,
            "",
            " ",
            "price of DISINFLATION\r\n\t<b>%s</b> ",
            "gold marKet",
            SPECIAL_CHARS,
        ),
        *("x" * 20, "😀" * 21, "long " * 3000 + "US Dollar"),
    ]
    return {
        "title": random.choice(titles),
        "description": random.choice(texts),
        "content": random.choice([None, "", *texts]),
        "published_at": random.choice(times),
        "source": random.choice(["Wire", "wire", "Wire ", "", "Émile", None]),
        "url": random.choice(["https://news.example/?a=%s&b", "", None]),
    }


def news_pages(random):
    def make_article():
        flat = make_flat_article(random)
        nested = flat | {
            "source": maybe_null(random, {"id": None, "name": flat["source"]})
        }
        return maybe_null(random, nested)

    for page_id in range(70):
        articles = maybe_null(
            random, [make_article() for _ in range(random.randrange(9))]
        )
        fetched_at = datetime(2025, 3, 30, 23, 59) + timedelta(days=random.randrange(4))
        status = random.choice(["ok"] * 8 + ["error", "OK"])
        total = random.choice([None, -5, 0, 10, 11, 25, 5000, 5000, 5000])
        page_no = random.choice([1, 1, 2, 3, 12])
        yield page_id, page_id // 2, fetched_at, page_no, status, "busy", total, articles
    yield 70, 99, datetime(2025, 4, 1), 1, "error", "busy", None, None


def news_files(random):
    def make_record():
        fields = make_flat_article(random) | {"language": "fr"}
        return {name: value for name, value in fields.items() if random.random() < 0.8}

    bodies = [
        json.dumps(
            [make_record() for _ in range(n % 9)], indent=n % 3, ensure_ascii=n % 2 == 0
        )
        for n in range(30)
    ]
    valid_json = json.dumps(
        make_flat_article(random) | {"title": "", "content": "", "description": None}
    )
    bodies += [
        f"\n {valid_json}",
        "{}",
        "[{}]",
        "",
        "null",
        "<html>",
        f"[{valid_json}, {valid_json}",
    ]
    bodies += [f"[{valid_json}, null]", f"[{valid_json}, 1]", f"[[{valid_json}]]"]
    bodies += [f"{valid_json},{valid_json}", f"[{valid_json}]]"]
    for file_id, body in enumerate(bodies):
        yield file_id, datetime(2025, 4, 1), body


def model_runs(random):
    for run in range(60):
        symbol = random.choice(["BUSY", "FROZEN", "GAPPY", "RETIRED"])
        rmse = random.choice(
            [None, math.nan, 0.0 if symbol == "FROZEN" else 0.5, 900.0]
        )
        started_at = datetime(2024, 7, random.randint(1, 2))
        month = random.choice([None, "2024-06"])
        losses = random.choice([None, [], [0.7, None, math.nan]])
        run_info = (
            f"{random.choice('aZé')}{run}",
            random.choice("001"),
            symbol,
            started_at,
            "FAILED",
        )
        yield *run_info, "30", None, month, rmse, maybe_null(
            random, 0.5, 0.5
        ), losses, [0.1]
    for symbol, rmse in (("NEVER_SCORED", math.nan), ("SAME_TIME", 900.0)):
        yield symbol, "0", symbol, datetime(2024, 7, 1), "FINISHED", *[
            None
        ] * 3, rmse, *[None] * 3


def job_logs(random):
    normal_lines = [
        "",
        "ok",
        "err or",
        'tab\t "quoted" \\ \x01',
        "é😀" * 9,
        "TRACEBACK",
    ]
    error_lines = ["ERROR: Exception", "errors=0", "Traceback"]
    line_no = 0
    for _ in range(900):
        line_no += random.choice([1] * 30 + [2, 19, 45])
        yield "/logs/long.log", line_no, random.choice(
            error_lines if random.random() < 0.03 else normal_lines
        )
    yield from [("/logs/calm.log", n, "fine") for n in range(1, 5)]
    yield from [
        ("/logs/edge.log", n, "error" if n in (21, 62, 104) else "")
        for n in range(1, 130)
    ]
    for padding in range(1891, 1897):
        yield f"/logs/{padding}.log", 1, "error" + "x" * padding + "😀" * (
            padding < 1895
        )
