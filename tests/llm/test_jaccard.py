"""Test the Jaccard similarity join against brute-force pairwise comparison of Python sets."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from tests.compare import collect_by_key
from tests.llm.brute_force import summarise_links
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower_words,
    generate_text,
)
from tickloom.llm import signature_tree
from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.components import connected_components
from tickloom.llm.jaccard import drop_near_duplicates, similarity_classes
from tickloom.sources.tables import create_literal_df


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def expected_classes(texts, width, threshold):
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(lower_words, texts)
    ]
    pairs = combinations(range(len(sets)), 2)
    links = [(a, b) for a, b in pairs if is_similar(sets[a], sets[b], threshold)]
    summary = summarise_links(len(sets), links)
    return {
        n: {"doc_id": n, "n_shingles": len(shingles), **summary[n]}
        for n, shingles in enumerate(sets)
    }


def make_sample_texts():
    texts = list(EDGE_CASE_TEXTS)
    # Use sizes near where a set's partition count changes, with edits near the similarity threshold.
    for n_words in (6, 12, 30, 165, 240, 490):
        base = generate_text(n_words, n_words)
        texts += [
            apply_random_edits(base, (n_words, n), n * n_words // 400)
            for n in range(12)
        ]
        texts += [
            base + " " + generate_text("tail", n_words * percent // 100)
            for percent in (10, 17, 24)
        ]
    chain = generate_text("chain", 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 240, 6)]
    texts += [
        generate_text("boilerplate", 60) + " " + generate_text(("own", n), 3 + n % 12)
        for n in range(60)
    ]
    texts += [generate_text("copied", 40)] * 25
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize("n_first", [60, 25])
def test_signature_tree_pairs_match_brute_force(n_first):
    rng = random.Random(n_first)
    threshold = Fraction(3, 4)
    bases = [rng.sample(range(300), rng.randint(1, 40)) for _ in range(6)]
    sets = [
        {x for x in rng.choice(bases) if rng.random() < 0.9} | {999} for _ in range(60)
    ]
    items = np.concatenate([sorted(item_set) for item_set in sets])
    actual = signature_tree.find_similar_pairs(
        items, lengths_to_offsets([*map(len, sets)]), n_first, threshold
    )
    pairs = (
        combinations(range(60), 2)
        if n_first == 60
        else product(range(25), range(25, 60))
    )
    expected = [(a, b) for a, b in pairs if is_similar(sets[a], sets[b], threshold)]
    assert (
        expected
        and sorted(tuple(sorted(pair)) for pair in zip(*actual, strict=True))
        == expected
    )


def test_signature_tree_prunes_most_unrelated_pairs(monkeypatch):
    comparison_counts = []
    common_bits = signature_tree.common_bits

    def spy_common_bits(bitmaps, left, right):
        comparison_counts.append(len(left))
        return common_bits(bitmaps, left, right)

    monkeypatch.setattr(signature_tree, "common_bits", spy_common_bits)
    items = np.concatenate([np.arange(20) + 20 * (n % 128) for n in range(512)])
    left, _ = signature_tree.find_similar_pairs(
        items, np.arange(513) * 20, 512, Fraction(4, 5)
    )
    assert len(left) == 128 * 6
    assert sum(comparison_counts) < 512 * 511 / 2 / 20


def test_similarity_classes_match_brute_force(spark):
    texts = make_sample_texts()
    actual = collect_by_key(
        similarity_classes(documents(spark, texts), 4, 0.85), "doc_id"
    )
    assert actual == expected_classes(texts, 4, Fraction(85, 100))


@pytest.mark.parametrize("threshold", ["0.8", "0.4"])
def test_small_tiles_do_not_change_similarity_classes(spark, no_broadcasts, threshold):
    texts = make_sample_texts()
    classes = similarity_classes(
        documents(spark, texts), 5, float(threshold), tile_documents=9
    )
    assert collect_by_key(classes, "doc_id") == expected_classes(
        texts, 5, Fraction(threshold)
    )


def test_drop_near_duplicates_keeps_first_document_per_class(spark):
    texts = make_sample_texts()
    classes = expected_classes(texts, 5, Fraction("0.8"))
    deduped_df = drop_near_duplicates(documents(spark, texts), tile_documents=3)
    assert collect_by_key(deduped_df, "doc_id").keys() == {
        row["component_id"] for row in classes.values()
    }


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    words = [f"w{n}" for n in range(24)]
    other_words = [f"v{n}" for n in range(24)]
    texts = [
        " ".join(tokens)
        for tokens in (words, words[:20], other_words, other_words[:19])
    ]
    docs = documents(spark, texts, ids=[7, -3, 1, 2])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_key(deduped_df, "doc_id").keys() == {-3, 1, 2}


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:], strict=False), *((900, n) for n in range(500, 560))]
    edges_df = create_literal_df(
        spark, [(max(e), min(e)) for e in edges], "id bigint, parent bigint"
    )
    actual = dict(connected_components(edges_df).collect())
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 560), 900], 500
    )
