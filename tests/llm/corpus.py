"""Small test corpora. All texts are synthetic."""

import random
import re

from tickloom.sources.tables import create_literal_df

SYLLABLES = "an be ci do é fu ga he in jo ka lo mü ne or pa qui re so ta".split()

# Null, empty, blank, short, non-ASCII, repetitive and whitespace-free texts, with some duplicates.
EDGE_CASE_TEXTS = [
    None,
    "",
    "",
    " \t\n\x0b\x0c\r",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "one two three",
    "one\ttwo\n\nthree ",
    "É é     İ ß \x00 \x1c 漢字 🙂🙂",
    "again " * 400,
    "x" * 40_000,
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id score key count size taken row ids spans host line words language threshold rejected "
    "remaining slice before held_out n_tokens kept component_id original _rank"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in words(text)]


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    parts = text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(parts))
        parts[pos : pos + rng.randint(0, 1)] = generate_text(
            (seed, edit), rng.randint(0, 2)
        ).split()
    return " ".join(parts)


def documents(spark, texts, sources=("a", "b", None), langs=("en", None), ids=None):
    """Build a multi-partition DataFrame with conflicting extra columns. Default ids start at 0."""
    rows = [
        (
            doc_id,
            text,
            langs[n % len(langs)],
            sources[n % len(sources)],
            *["extra"] * len(CONFLICTING_COLUMNS),
        )
        for n, (doc_id, text) in enumerate(
            zip(ids or range(len(texts)), texts, strict=True)
        )
    ]
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema = f"doc_id bigint, text string, lang string, source string, {extra_fields}"
    return create_literal_df(spark, rows, schema).coalesce(3)
