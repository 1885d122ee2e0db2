"""Tests for source mixing against hand-computed targets and exact word budgets."""

from collections import Counter

import pytest

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tickloom.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tickloom.sources.tables import create_literal_df


def make_weights_df(spark, *rows):
    return create_literal_df(spark, rows, "source string, weight double")


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "é", "￿", "🙂", None]
    weights = assign_cyclic_weights(
        documents(spark, ["text"] * 30, sources=names[::-1]), (3, 1, 2)
    )
    assert dict(weights.collect()) == dict(zip(names, [3, 1, 2] * 3, strict=True))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, no_broadcasts):
    sources = ["tiny"] * 1 + ["small"] * 19 + [None] * 50 + ["large"] * 130
    docs = documents(spark, [generate_text(n, 10) for n in range(200)], sources)
    weights = make_weights_df(
        spark, ("tiny", 5), ("small", 1), (None, 1), ("large", 3), ("absent", 9)
    )
    plan = collect_by_key(plan_mix(docs, weights), "doc_id")
    # "tiny" is capped at 20 of the 3,000 words. Its excess pushes "small" from 300 past its cap of 380.
    targets = {"tiny": 20, "small": 380, None: 650, "large": 1950}
    for source, target in targets.items():
        source_rows = [plan[n] for n in range(200) if sources[n] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert sum(row["taken"] for row in source_rows) == target
        assert (
            max(row["taken"] for row in source_rows)
            - min(row["taken"] for row in source_rows)
            <= 10
        )


def test_mixed_corpus_word_counts_match_plan(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " + generate_text(n, 20 + n).replace("a ", "a\n\n") for n in range(60)),
    ]
    docs = documents(spark, texts)
    plan_df = plan_mix(
        docs, make_weights_df(spark, ("a", 1), ("b", 2.5), (None, 2)), share=1.1
    )
    mixed_df = apply_mix(docs, plan_df)
    plan = collect_by_key(plan_df, "doc_id")
    assert mixed_df.columns == docs.columns
    word_counts = Counter()
    mixed_rows = collect_rows(mixed_df)
    for row in mixed_rows:
        assert texts[row["doc_id"]].startswith(row["text"])
        word_counts[row["doc_id"]] += len(words(row["text"]))
    assert word_counts == Counter({n: row["taken"] for n, row in plan.items()})
    assert 1 <= sum(row["text"] != texts[row["doc_id"]] for row in mixed_rows) <= 3


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, [generate_text(n, 10) for n in range(90)])
    weights = make_weights_df(
        spark, ("a", 1), ("a", 0.5), ("b", float("nan")), (None, -1)
    )

    def collect_sample(df, seed):
        return collect_by_key(
            plan_mix(df, weights, share=0.2, seed=seed).where("taken > 0"), "doc_id"
        )

    baseline = collect_sample(docs, 0)
    assert len(baseline) == 18 and all(doc_id % 3 == 0 for doc_id in baseline)
    assert collect_sample(docs.repartition(7), 0) == baseline != collect_sample(docs, 1)
