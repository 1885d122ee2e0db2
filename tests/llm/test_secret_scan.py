"""Tests for the secret scanner. All credentials are synthetic."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_by_key, collect_rows
from tests.llm.brute_force import pattern_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tickloom.llm.arrays import flatten
from tickloom.llm.randomness import (
    ENCODINGS,
    MAX_FIT_STATISTIC,
    compute_fit_statistics,
    compute_z_scores,
)
from tickloom.llm.secret_scan import (
    RANDOM_KIND,
    select_bin_thresholds,
    find_secrets,
    redact_secrets,
)


def make_fake_key(seed, length, alphabet=ENCODINGS["base62"]):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def collect_secret_spans(spark, texts):
    findings = collect_by_key(find_secrets(documents(spark, texts)), "doc_id")
    return [
        [tuple(span.values()) for span in findings[n]["spans"]]
        for n in range(len(texts))
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_nearly_all_random_keys_pass_randomness_checks(encoding):
    keys = [make_fake_key(n, 20 + n % 60, ENCODINGS[encoding]) for n in range(2000)]
    assert (
        compute_fit_statistics(*flatten(pa.array(keys))) < MAX_FIT_STATISTIC
    ).mean() > 0.99


@pytest.mark.parametrize(
    "test, text",
    [
        ("characters", "a1Bq" * 10),
        ("classes", make_fake_key(0, 40, string.ascii_lowercase)),
        ("runs", "730591" + "QZHWMCKRBXEOTJVGA" + "uqzhwmckrbxeotjvg"),
        ("serial", ENCODINGS["base62"]),
    ],
)
def test_each_randomness_check_detects_its_target_pattern(test, text):
    data = np.frombuffer(text.encode(), np.uint8)
    assert (
        abs(compute_z_scores(data, np.array([len(text)]), ENCODINGS["base62"])[test][0])
        > 4
    )


def test_thresholds_tighten_when_decoy_to_candidate_ratio_is_high():
    decoys = np.array([[1, 9, 90, 900]] * 3 + [[0, 0, 0, 0]])
    candidates = np.array(
        [[50, 30, 10, 10], [5, 0, 5, 90], [0, 1, 9, 90], [0, 0, 1, 99]]
    )
    assert select_bin_thresholds(candidates, decoys, 0.05).tolist() == [1, 0, -1, 2]


def test_pattern_spans_match_brute_force(spark):
    digest = make_fake_key(1, 40, ENCODINGS["hex"])
    texts = [
        *EDGE_CASE_TEXTS,
        f"🙂 é Token = \"{digest}\" and API_KEY:'abc.de' passwd=short secret\t= tabbed1",
        f"AKIA{'X' * 16} AKIA{'X' * 15} apikey=AKIA{'7' * 30}",
        f"{digest[:23]} {digest[:24]}G token=token=secret=abcdef toKen=kelvins",
        generate_text("long", 30_000) + " password: at-the-very-end",
    ]
    pattern_matches = [
        [span for span in spans if span[0] != RANDOM_KIND]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert pattern_matches == list(map(pattern_spans, texts))
    assert [kind for kind, *_ in pattern_matches[-4]] == ["assign", "hex", "assign"]


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    texts = [f'🙂 Token = "{"0a" * 12}"', "my_api_key:abcdef", "password = abcde"]
    assert collect_secret_spans(spark, texts) == [
        [("assign", 2, 35), ("hex", 11, 35)],
        [("assign", 3, 17)],
        [],
    ]


def test_detects_bare_keys_and_ignores_long_identifiers(spark):
    keys = [make_fake_key(n, 24 + n % 40, ENCODINGS["base64"]) for n in range(100)]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "org/licenses/by-nc-sa/legalcode",
        "Donaudampfschifffahrtsgesellschaft",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
        "20250407120000000000001",
        "-" * 50,
    ]
    actual = collect_secret_spans(
        spark, [f"{word} {generate_text(word, 200)}" for word in keys + non_secrets]
    )
    assert (
        sum(
            spans == [(RANDOM_KIND, 0, len(key))]
            for spans, key in zip(actual, keys, strict=False)
        )
        >= 95
    )
    assert not any(actual[100:])


def test_redaction_preserves_all_rows_and_columns(spark):
    secret_text = f"é token={make_fake_key(2, 32, ENCODINGS['hex'])}X, then {make_fake_key(3, 44)}=."
    docs = documents(
        spark, [None, "", "clean", secret_text, secret_text], ids=[1, 2, None, 4, 4]
    )
    redacted_text = "é token=[REDACTED], then [REDACTED]."
    expected = [
        row | {"text": redacted_text} if row["text"] == secret_text else row
        for row in collect_rows(docs)
    ]
    assert collect_rows(redact_secrets(docs)) == expected
