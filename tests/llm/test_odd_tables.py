"""Tests for how document transforms handle empty tables, null IDs and duplicate IDs."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_text
from tickloom.llm import bpe
from tickloom.llm.jaccard import similarity_classes
from tickloom.llm.language_model import score_documents
from tickloom.llm.mixing import assign_cyclic_weights, plan_mix
from tickloom.llm.quality import judge_quality
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.secret_scan import find_secrets
from tickloom.llm.toxicity import score_toxicity
from tickloom.llm.vocabulary import Vocabulary

PER_DOCUMENT_TRANSFORMS = {
    "language model": lambda docs: score_documents(docs, Vocabulary(), F.lit(None)),
    "toxicity": lambda docs: score_toxicity(
        docs, docs.selectExpr("doc_id", "0 AS toxic")
    ),
    "similarity": similarity_classes,
    "quality": judge_quality,
    "mixing": lambda docs: plan_mix(docs, assign_cyclic_weights(docs, [1])),
    "repeats": remove_repeats,
}
PER_ROW_TRANSFORMS = {
    "bpe": lambda docs: bpe.decode(bpe.encode(docs, Vocabulary()), Vocabulary()),
    "secrets": find_secrets,
}


@pytest.mark.parametrize("name", PER_DOCUMENT_TRANSFORMS | PER_ROW_TRANSFORMS)
def test_empty_input_returns_empty_result(spark, name):
    result = (PER_DOCUMENT_TRANSFORMS | PER_ROW_TRANSFORMS)[name](documents(spark, []))
    assert result.columns[0] == "doc_id" and len(result.columns) > 1
    assert result.collect() == []


@pytest.mark.parametrize("name", PER_DOCUMENT_TRANSFORMS)
def test_duplicate_ids_keep_max_text_and_null_ids_are_dropped(spark, name):
    text = generate_text("shared", 60)
    clean_df = documents(spark, [text, "z " + text], [None], [None], ids=[1, 2])
    texts = [text, text, "z " + text, "a lesser text", None, text]
    dirty_df = documents(spark, texts, [None], [None], ids=[1, 1, 2, 2, 2, None])
    assert_same_rows(
        collect_rows(PER_DOCUMENT_TRANSFORMS[name](dirty_df)),
        collect_rows(PER_DOCUMENT_TRANSFORMS[name](clean_df)),
    )


@pytest.mark.parametrize("name", ["quality", "mixing"])
def test_native_transforms_do_not_start_python_workers(spark, name, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    assert (
        len(
            PER_DOCUMENT_TRANSFORMS[name](
                documents(spark, ["one text", "another"])
            ).collect()
        )
        == 2
    )
