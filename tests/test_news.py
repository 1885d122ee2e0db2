import io
import json
import time
from datetime import date, datetime, timedelta
from urllib.error import HTTPError

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
)
from tickloom.errors import NoDataError
from tickloom.plans.news import documents, queries, scoring, services, sql
from tickloom.plans.news.impact import (
    get_or_create_impact_table,
    run_news_days,
    score_documents,
)
from tickloom.plans.news.landing import DateRange, NewsZone
from tickloom.plans.news.scoring import NO_CONTENT, NOT_SCORABLE, PROMPT, Scorer
from tickloom.plans.news.services import HostedModel, WordListScorer
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.tables import SCHEMAS, read_table, create_literal_df


def files(spark, *bodies):
    rows = [(n, datetime(2025, 4, 1), body) for n, body in enumerate(bodies)]
    return create_literal_df(spark, rows, SCHEMAS["news_files"])


def texts(spark, *values):
    return create_literal_df(
        spark, [(value,) for value in values], "scored_text string"
    )


def reply(answer):
    return json.dumps({"candidates": [{"content": {"parts": [{"text": answer}]}}]})


def fake_sentiment_service(text):
    return reply(
        "Impact " + {"rally": "haussier", "slump": "baissier"}.get(text, "neutre")
    )


def test_incremental_runs_with_out_of_order_rerun_match_full_run(
    spark, awkward_dir, tmp_path
):
    pages = read_table(spark, awkward_dir, "news_pages")
    zone = NewsZone(spark, f"{tmp_path}/zone")
    table = get_or_create_impact_table(spark, f"{tmp_path}/impact")
    start, end = DateRange.spanning(pages)
    for date_range in (
        DateRange(start, start),
        DateRange(start + timedelta(1), end),
        DateRange(start, start),
    ):
        run_news_days(pages, date_range, zone, table, WordListScorer())

    score_columns = "impact", "failed", "scored_by"
    assert_matches_sql(
        table.read().drop(*score_columns), sql.STORIES_FROM_PAGES, awkward_dir
    )
    assert_matches_sql(
        zone.read(DateRange(start, end)), sql.LANDED_ARTICLES, awkward_dir
    )
    assert (tmp_path / "zone" / "articles" / "year=2025" / "month=4" / "day=1").is_dir()
    failed_df = spark.read.parquet(f"{tmp_path}/zone/failed_pages").select(
        "page_id", "message"
    )
    assert_same_rows(
        collect_rows(failed_df),
        collect_rows(pages.where("status <> 'ok'").select(failed_df.columns)),
    )
    rejected_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/zone/rejected_articles")
    )
    assert rejected_rows
    assert all(row["title"] is None or not row["published_at"] for row in rejected_rows)


def test_ingesting_a_day_without_articles_raises(spark, awkward_dir, tmp_path):
    pages = read_table(spark, awkward_dir, "news_pages")
    day = date(2030, 1, 1)
    with pytest.raises(NoDataError):
        NewsZone(spark, str(tmp_path)).land(pages, DateRange(day, day))


def test_score_documents_upserts_scores_and_quarantines_invalid_records(
    spark, tmp_path
):
    def service(text):
        if text == "cursed":
            raise TimeoutError("too slow")
        return fake_sentiment_service(text)

    def make_story(title, **fields):
        return {"published_at": "2025", "title": title, **fields}

    table = get_or_create_impact_table(spark, f"{tmp_path}/impact")
    scorer = Scorer(service, 1000)
    initial_df = files(
        spark,
        json.dumps([make_story("kept"), make_story("a", content="rally", url="u")]),
    )
    score_documents(initial_df, f"{tmp_path}/rejects", table, scorer)
    # The truncated JSON body is synthetic test data.
    updates = [
        make_story("a", content="slump"),
        make_story("cursed"),
        make_story(""),
        {"title": "undated"},
    ]
    score_documents(
        files(spark, json.dumps(updates), '[{"ti'), f"{tmp_path}/rejects", table, scorer
    )

    stored = collect_by_key(table.read(), "title")
    assert stored.keys() == {"kept", "a", "cursed", ""}
    assert "baissier" in stored["a"]["impact"]
    assert stored["a"]["url"] is None
    assert (stored["cursed"]["impact"], stored["cursed"]["failed"]) == (
        "Erreur : too slow",
        True,
    )
    assert (stored[""]["impact"], stored[""]["failed"]) == (NOT_SCORABLE, False)
    assert (
        spark.read.parquet(f"{tmp_path}/rejects/corrupt_bodies").first().body == '[{"ti'
    )
    assert (
        spark.read.parquet(f"{tmp_path}/rejects/unkeyed_records").first().title
        == "undated"
    )
    with pytest.raises(NoDataError):
        score_documents(files(spark, "[]", "{}"), f"{tmp_path}/rejects", table, scorer)


def test_rerun_reuses_scores_and_retries_only_failures(spark, tmp_path):
    def partly_failing_service(text):
        return "{}" if text == "cursed" else fake_sentiment_service("rally")

    body = json.dumps(
        [{"published_at": "2025", "title": title} for title in ("fine", "cursed")]
    )
    table = get_or_create_impact_table(spark, f"{tmp_path}/impact")
    for service in (partly_failing_service, lambda _: fake_sentiment_service("slump")):
        score_documents(
            files(spark, body), f"{tmp_path}/rejects", table, Scorer(service, 1000)
        )
    sentiments = {row.title: row.impact.split()[1] for row in table.read().collect()}
    assert sentiments == {"fine": "haussier", "cursed": "baissier"}


def test_conversion_preserves_fields_with_colliding_names(spark, tmp_path):
    bodies = '{"title": "a", "Title": "b", "file_id": 9}', '[{"a.b c": {"n": [1]}}]'
    files(spark, *bodies).write.parquet(f"{tmp_path}/in.parquet")
    converted_df = documents.convert_to_parquet(
        spark, f"{tmp_path}/in.parquet", f"{tmp_path}/out"
    )
    rows = collect_by_key(converted_df, "file_id")
    assert (rows[0]["title"], rows[0]["Title_"], rows[0]["file_id_"]) == ("a", "b", 9)
    assert rows[1]["a.b c"] == {"n": [1]}


def test_conversion_has_no_field_limit_and_stores_conflicting_types_as_strings(
    spark, tmp_path
):
    wide_json = json.dumps(
        {f"f{n}": n for n in range(5001)} | {"title": 7, "source": {"name": "x"}}
    )
    files(spark, wide_json, '{"f0": {"a":1}}').write.parquet(f"{tmp_path}/in.parquet")
    converted_df = documents.convert_to_parquet(
        spark, f"{tmp_path}/in.parquet", f"{tmp_path}/out"
    )
    assert len(converted_df.columns) == 5005
    text_columns = (
        documents.get_field_as_text(converted_df, field)
        for field in ("title", "source", "url")
    )
    assert sorted(
        converted_df.select("file_id", "f0", "f5000", *text_columns).collect()
    ) == [
        (0, "0", 5000, "7", '{"name":"x"}', None),
        (1, '{"a":1}', None, None, None, None),
    ]


def test_restart_skips_completed_batches(spark, tmp_path, monkeypatch):
    def service(text):
        with open(tmp_path / "calls", "a") as call_log:
            print(text, file=call_log)
        return reply("fine")

    def interrupt_after_first_batch(table, df, append=KeyedTable.append):
        append(table, df)
        raise InterruptedError

    monkeypatch.setattr(scoring, "WAVE_SECONDS", 0.01)
    scorer = Scorer(service, 1000, concurrent_calls=2)
    articles = texts(spark, *map(str, range(30)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "append", interrupt_after_first_batch)
        scorer.with_impact(articles, f"{tmp_path}/answers")
    assert 0 < len((tmp_path / "calls").read_text().split()) < 30
    scored_df = scorer.with_impact(articles, f"{tmp_path}/answers")
    assert {row.impact for row in scored_df.collect()} == {"fine"}
    assert sorted(map(int, (tmp_path / "calls").read_text().split())) == list(range(30))


def test_changing_scorer_rescores_and_blank_response_is_a_failure(spark, tmp_path):
    def score_and_read(scorer):
        files_df = files(spark, '{"published_at": "2025", "title": "rally"}')
        score_documents(files_df, f"{tmp_path}/rejects", table, scorer)
        return tuple(table.read().select("impact", "failed", "scored_by").first())

    def make_scorer(answer, name):
        return Scorer(lambda _: reply(answer), 1000, name=name, concurrent_calls=1)

    table = get_or_create_impact_table(spark, f"{tmp_path}/impact")
    assert score_and_read(WordListScorer())[1:] == (False, "word list")
    assert score_and_read(make_scorer(" \n", "first")) == (
        "Erreur : no text",
        True,
        "first",
    )
    assert score_and_read(make_scorer("up", "first")) == ("up", False, "first")
    assert score_and_read(make_scorer("down", "second")) == ("down", False, "second")


def test_only_transient_errors_are_retried_with_backoff(spark, tmp_path):
    def send(request, timeout):
        with open(tmp_path / request.data.decode(), "a") as call_log:
            print(time.time(), file=call_log)
        raise HTTPError(request.full_url, int(request.data), "no", None, None)

    # The URL and API key are dummy values.
    model = HostedModel("https://model.example/ask?key=made-up", send=send)
    scorer = Scorer(model, 1000, attempts=3, concurrent_calls=1, back_off_seconds=0.2)
    assert all(row.failed for row in scorer.score(texts(spark, "400", "503")).collect())
    first, second, third = map(float, (tmp_path / "503").read_text().split())
    assert second - first >= 0.2 and third - second >= 0.4
    assert len((tmp_path / "400").read_text().split()) == 1
    assert services.create_hosted_scorer(model, 5).concurrent_calls == 25
    assert model.name == "model.example/ask"


def test_requests_contain_full_article_text(spark, data_dir):
    requests = collect_by_key(
        queries.news_prompt_requests(spark, data_dir), "page_id", "article_no"
    )
    articles = run_sql(sql.ARTICLES, data_dir)
    assert len(requests) == len(articles)
    for article in articles:
        row = requests[article["page_id"], article["article_no"]]
        text = article["scored_text"] or NO_CONTENT
        assert (row["preview"], row["prompt"]) == (text[:50], PROMPT % text)
        assert json.loads(row["request"]) == {
            "contents": [{"parts": [{"text": row["prompt"]}]}],
            "generationConfig": {"maxOutputTokens": 50, "temperature": 0.7},
        }


def test_requests_are_deduplicated_and_rate_limited_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scoring, "WAVE_SECONDS", 2)

    def service(text):
        with open(tmp_path / text, "a") as call_log:
            print(time.time(), file=call_log)
        return fake_sentiment_service(text)

    articles = texts(spark, *map(str, range(60)), "7")
    scored_df = Scorer(service, calls_per_second=20).with_impact(articles)
    assert scored_df.count() == len(scored_df.collect()) == 61
    call_times = sorted(
        float(line) for path in tmp_path.iterdir() for line in path.read_text().split()
    )
    assert len(call_times) == 60
    assert (
        call_times[-1] - call_times[0] < 3 * 60 / 20
    ), "the allowed rate is left unused"
    concurrency = min(spark.sparkContext.defaultParallelism, 20)
    assert all(
        sum(start <= t < start + 1 for t in call_times) <= 20 + concurrency
        for start in call_times
    )


def test_hosted_scorer_sends_post_requests_and_retries_on_failure(spark):
    seen_payloads = set()

    def send(request, timeout):
        if request.data not in seen_payloads or b"down" in request.data:
            seen_payloads.add(request.data)
            raise ConnectionError
        prompt = json.loads(request.data)["contents"][0]["parts"][0]["text"]
        answer = f" {request.method} {request.get_header('Authorization')} {prompt}\n"
        response = {"candidates": [{"content": {"parts": [{"text": answer}]}}]}
        return io.BytesIO(json.dumps(response).encode())

    # The URL and token are dummy values.
    model = HostedModel(
        "https://model.example/ask", {"Authorization": "made-up"}, send=send
    )
    scored_df = services.create_hosted_scorer(model, 1000).score(
        texts(spark, "é", "down")
    )
    assert {row.scored_text: row.impact for row in scored_df.collect()} == {
        "é": f"POST made-up {PROMPT % 'é'}",
        "down": "Erreur : ConnectionError",
    }
    assert "made-up" not in repr(model)


def test_session_config_selects_scorer(spark, setting, awkward_dir):
    scored_rows = collect_rows(queries.news_hosted_model_scoring(spark, awkward_dir))
    assert len(scored_rows) == len(run_sql(sql.ARTICLES, awkward_dir))
    assert {(row["scored_by"], row["failed"]) for row in scored_rows} == {
        ("word list", False)
    }

    # The URL and token are dummy values.
    setting(services.ENDPOINT_SETTING, "https://model.example/ask")
    setting(services.TOKEN_SETTING, "made-up")
    scorer = services.get_configured_scorer(spark)
    assert scorer.service == HostedModel(
        "https://model.example/ask", {"Authorization": "made-up"}
    )
    assert scorer.calls_per_second == services.HOSTED_CALLS_PER_SECOND
