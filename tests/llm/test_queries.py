"""Tests for corpus queries on the sample tables against SQL, brute force and held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyarrow import parquet

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from tests.llm import brute_force
from tests.llm.corpus import words
from tickloom.llm import queries, sql


def column(data_dir, table_name, column_name):
    table = parquet.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


def test_language_model_scores(spark, sample_dir, texts):
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    expected = brute_force.expected_unigram_scores(texts, held_out)
    actual = collect_rows(queries.language_model_scores(spark, sample_dir))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert np.median([row["perplexity"] for row in actual if row["held_out"]]) < 150


def test_bpe_round_trip(spark, sample_dir, texts, library_ids):
    actual = collect_by_key(queries.bpe_round_trip(spark, sample_dir), "doc_id")
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = library_ids(text)
        expected = [doc_id, len(ids), digest(",".join(map(str, ids))), digest(text)]
        assert list(actual[doc_id].values()) == expected


def test_toxicity_scores_on_held_out_labels(spark, sample_dir):
    labels = column(sample_dir, "labels", "toxic")
    actual = collect_by_key(queries.toxicity_scores(spark, sample_dir), "doc_id")
    y_true, y_pred = np.array(
        [
            (toxic, actual[n]["predicted"])
            for n, toxic in labels.items()
            if actual[n]["held_out"]
        ]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.8


def test_jaccard_classes(spark, sample_dir):
    classes = queries.jaccard_classes(spark, sample_dir)
    assert_matches_sql(classes, sql.SIMILARITY_CLASSES, sample_dir)


def test_quality_verdicts(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(quality_df, sql.QUALITY_VERDICTS, sample_dir)


def test_source_mix(spark, sample_dir, texts):
    plan = (
        queries.source_mix(spark, sample_dir).toArrow().to_pandas().set_index("doc_id")
    )
    assert plan["size"].to_dict() == {n: len(words(text)) for n, text in texts.items()}
    assert (plan["taken"] <= 2 * plan["size"]).all()
    by_source = plan.groupby(column(sample_dir, "documents", "source"))
    assert by_source["target"].first().sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (by_source["taken"].sum() - by_source["target"].first()).abs().max() <= 0.5


def test_secret_findings(spark, sample_dir, texts):
    actual = collect_by_key(queries.secret_findings(spark, sample_dir), "doc_id")
    assert sum(row["n_assign"] for row in actual.values())
    for doc_id, text in texts.items():
        spans = [":".join(map(str, span)) for span in brute_force.pattern_spans(text)]
        assert actual[doc_id]["base_sha256"] == digest(",".join(spans))
        assert set(spans) <= set(actual[doc_id]["spans"].split(","))


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force.remove_repeated_spans(texts, 100).items()
    ]
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, sample_dir)), expected
    )


def test_embedding_duplicates(spark, sample_dir):
    vectors = column(sample_dir, "embeddings", "embedding")
    points = np.array(list(vectors.values()))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    actual = collect_by_key(queries.embedding_duplicates(spark, sample_dir), "vec_id")
    expected = (points @ points.T >= 0.9).sum(axis=1) - 1
    assert [actual[vec_id]["n_links"] for vec_id in vectors] == expected.tolist()
