"""Pure-Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter

from tests.llm.corpus import lower_words, words


def summarise_links(n_nodes: int, links: list[tuple[int, int]]) -> list[dict]:
    parents = list(range(n_nodes))
    degrees = Counter(node for link in links for node in link)

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for link in links:
        low, high = sorted(map(find_root, link))
        parents[high] = low
    return [
        {"component_id": find_root(node), "n_links": degrees[node]}
        for node in range(n_nodes)
    ]


def remove_repeated_spans(texts: dict[int, str | None], length: int) -> dict[int, dict]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        result[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"\1+", removed)
            ],
            "kept": b"".join(
                data[slice(*m.span())] for m in re.finditer(b"\0+", removed)
            ),
        }
    return result


def expected_unigram_scores(
    texts: dict[int, str | None], held_out: set[int]
) -> list[dict]:
    tokens = {doc_id: [*lower_words(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "held_out": doc_id in held_out,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 0.5) / total) for token in doc_tokens
            ),
        }
        for doc_id, doc_tokens in tokens.items()
    ]


def compute_quality_metrics(text: str | None) -> dict[str, int]:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [
        tuple(doc_words[start : start + 3]) for start in range(len(doc_words) - 2)
    ]
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    name = "(password|passwd|secret|token|api_?key)"
    value = "([A-Za-z0-9+/_.=-]+)"
    rules = [
        ("assign", rf"""(?ai){name}["']?\x20*[:=]\x20*["']?{value}""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
