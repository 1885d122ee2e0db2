"""Tests for the token ledger against an in-memory model of the current document state."""

import random
from collections import Counter

import pytest

from tests.compare import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tickloom.llm.token_counts import (
    CHANGES_SCHEMA,
    GROUP,
    TokenLedger,
    counted,
    build_delete_changes,
)
from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import create_literal_df


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def totals(ledger):
    rows = collect_by_key(ledger.totals(), *GROUP)
    return {group: (row["n_documents"], row["n_tokens"]) for group, row in rows.items()}


def test_totals_reflect_inserts_updates_and_deletes(spark, ledger, no_broadcasts):
    rng, expected_state = random.Random(0), {}
    for batch_id in range(4):
        keys = rng.sample(
            [(n, version) for n in range(20) for version in ("v1", None)], 25
        )
        batch = {
            key: (
                rng.choice("ab"),
                rng.choice(["en", None]),
                rng.choice([None, 0, 5, 11]),
            )
            for key in keys
        }
        rows = [
            (n, *group, version, count)
            for (n, version), (*group, count) in batch.items()
        ]
        assert ledger.commit(
            create_literal_df(spark, rows + rows[:3], CHANGES_SCHEMA), batch_id
        )

        expected_state |= batch
        n_documents, n_tokens = Counter(), Counter()
        for (_, version), (source, lang, count) in expected_state.items():
            if count is not None:
                n_documents[source, lang, version] += 1
                n_tokens[source, lang, version] += count
        assert totals(ledger) == {
            group: (n, n_tokens[group]) for group, n in n_documents.items()
        }


def test_deletes_documents_by_id_and_ignores_replayed_batches(
    spark, ledger, vocabulary, library_ids
):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "no id"],
        ["web"],
        [None],
        [*range(len(EDGE_CASE_TEXTS)), None],
    )
    ledger.commit(counted(docs, vocabulary), "load")
    n_tokens = sum(len(library_ids(text)) for text in EDGE_CASE_TEXTS)
    assert totals(ledger) == {
        ("web", None, "byte_bpe_50k"): (len(EDGE_CASE_TEXTS), n_tokens)
    }
    ledger.commit(build_delete_changes(docs, vocabulary.name), "purge")
    assert not ledger.commit(counted(docs, vocabulary), "load")
    assert totals(ledger) == {}


def test_interrupted_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, ledger, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    ledger.commit(create_literal_df(spark, [], CHANGES_SCHEMA), "empty")
    rows = [(1, "a", "en", "v1", 7), (1, "a", "en", "v1", 3)]
    rows += [(2, "a", "en", "v1", 9), (2, None, None, "v1", None)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "write_line", raise_interrupted)
        ledger.commit(create_literal_df(spark, rows, CHANGES_SCHEMA), 1)
    assert totals(ledger) == {}
    assert ledger.commit(create_literal_df(spark, rows, CHANGES_SCHEMA), 1)
    assert totals(ledger) == {("a", "en", "v1"): (1, 7)}
