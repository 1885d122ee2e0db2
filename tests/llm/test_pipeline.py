"""End-to-end tests for the corpus pipeline. All toxic words and credentials are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tickloom.sources.tables import create_literal_df


def write_tables(spark, data_dir, docs, labels):
    docs_with_length = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_with_length.write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    texts = [generate_text(n, 120) + " zzyrk blyxx" * (n % 5 == 0) for n in range(200)]
    texts[3] += " password=not-a-real-one"
    texts += [texts[1], apply_random_edits(texts[2], 0, 1), *EDGE_CASE_TEXTS]
    docs = documents(
        spark, [*texts, texts[4], "no id"], ids=[*range(len(texts)), 4, None]
    )
    data_dir = write_tables(
        spark, tmp_path, docs, [(n, int(n % 5 == 0)) for n in range(150)]
    )

    stage_outputs = {}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs[name] = collect_rows(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert id_counts["toxicity"].keys() == set(range(len(texts))) - set(
        range(0, 200, 5)
    )
    # Dropped: the duplicate row, the exact and near copies, and two edge-case texts with the same words as others.
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [4, 200, 201, 208, 210]
    )
    assert id_counts["secrets"] == id_counts["near_duplicates"]
    (redacted_row,) = (
        row for row in stage_outputs["secrets"] if row["text"] != texts[row["doc_id"]]
    )
    assert redacted_row["text"].endswith("password=[REDACTED]")

    n_words = {
        name: sum(len(words(row["text"])) for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert abs(n_words["mixing"] - 1.5 * n_words["secrets"]) <= 1.5
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs["mixing"])
    assert id_counts["bpe"] == id_counts["mixing"]
    assert sorted(row["ids"] for row in stage_outputs["bpe"]) == sorted(
        library_ids(row["text"]) for row in stage_outputs["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []), [])
    )
    assert result.columns == ["doc_id", "ids", "text", "n_tokens"]
    assert result.collect() == []
