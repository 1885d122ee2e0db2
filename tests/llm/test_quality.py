"""Tests for quality rules against hand-computed results."""

from tests.compare import collect_by_key
from tests.llm.corpus import documents, generate_text
from tickloom.llm.quality import QualityRules, judge_quality

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_quality_metrics(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é🙂 x <b>": (2, 7, 2, 0, 0),
        "a\n\na\n\na \nA": (4, 4, 0, 1, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c d x a b\nc d y A b c": (13, 13, 0, 0, 8),
        "go " * 50_000: (50_000, 100_000, 0, 0, 50_000),
    }
    actual = collect_by_key(judge_quality(documents(spark, list(cases))), "doc_id")
    assert [
        tuple(actual[n][m] for m in METRIC_COLUMNS) for n in range(len(cases))
    ] == list(cases.values())
    assert all(row["base_failed"] and not row["kept"] for row in actual.values())


def test_thresholds_are_inclusive(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(["r"] * n_repeated + [f"w{n}" for n in range(n_unique)])

    texts = [make_text(0, 49), make_text(0, 50), make_text(30, 30), make_text(31, 30)]
    actual = collect_by_key(judge_quality(documents(spark, texts)), "doc_id")
    assert [actual[n]["kept"] for n in range(4)] == [False, True, True, False]


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, no_broadcasts
):
    boilerplate = generate_text("notice", 60)
    bodies = [generate_text(n, 59 if n == 1 else 80) for n in range(8)]
    texts = [
        f"{boilerplate.upper() if n % 2 else boilerplate}  {n}\n\n{bodies[n]}"
        for n in range(8)
    ]
    texts[7] += f"\n{boilerplate} 7" * 5
    docs = documents(spark, texts, sources=[None] * 5 + ["small"] * 3)
    actual = collect_by_key(
        judge_quality(docs, rules=QualityRules(max_line_documents=3)), "doc_id"
    )
    assert [actual[n]["text"] for n in range(8)] == [
        *(f"\n{b}" for b in bodies[:5]),
        *texts[5:],
    ]
    assert [actual[n]["n_removed_words"] for n in range(8)] == [61] * 5 + [0] * 3
    assert [n for n in range(7) if not actual[n]["kept"]] == [1]


def test_line_is_removed_only_above_per_host_percent_threshold(spark):
    texts = [
        f"{'menu' if n < 11 else 'rare' if n < 21 else ''}\n{generate_text(n, 9)}"
        for n in range(100)
    ]
    docs = documents(spark, texts, langs=["en"])
    quality_df = judge_quality(docs, "lang", QualityRules(max_line_percent=10))
    assert collect_by_key(
        quality_df.where("n_removed_lines > 0"), "doc_id"
    ).keys() == set(range(11))
