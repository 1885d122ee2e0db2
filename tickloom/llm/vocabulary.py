"""A byte-level BPE vocabulary that encodes and decodes whole Arrow columns inside a task."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tickloom.errors import InputError
from tickloom.llm.arrays import binary_column, flatten, list_column, lengths_to_offsets
from tickloom.llm.words import WHITE_SPACE

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenizer pattern for byte-level BPE. Long whitespace runs are matched in blocks, because
# matching a million characters one at a time would overflow the regex engine's stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{128}(?=\s\s))*\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Vocabulary:
    """A vocabulary loaded from a ``tokenizers`` JSON file, matching that library's output.

    The file is read on the driver and its tokens are serialised with the tasks. It defaults to
    ``byte_bpe_50k.json`` under ``TOKENIZER_DIR``. Truncation and padding settings are ignored.
    """

    def __init__(self, path: str | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        config = json.loads(file.read_text("utf-8"))
        _validate_byte_level_bpe(config, file)
        self.name = file.stem
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _unicode_to_bytes()
        pieces = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._special
        }
        pieces |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self.pieces = pa.array(
            [pieces[token_id] for token_id in range(len(pieces))], pa.binary()
        )
        data, offsets = flatten(self.pieces)
        self.first_bytes = data[offsets[:-1]]
        self._piece_lengths = np.diff(offsets).astype(np.int16)

    def __len__(self) -> int:
        return len(self.pieces)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_merger"}

    def encode_text(self, text: str) -> np.ndarray:
        """Encode one text as token ids. Special-token strings are encoded as special tokens."""
        return self._merger.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Each distinct word is encoded once."""
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._opens_word(data[:-1], data[1:])
        # Do not split at a text's last byte: the following byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_column(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return encoded.values.to_numpy(), offsets.astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, byte_offsets = flatten(self.pieces.take(ids))
        rows = binary_column(data, byte_offsets[offsets]).to_pylist()
        return [row.decode("utf-8", "replace") for row in rows]

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        ranks = {
            piece: token_id for token_id, piece in enumerate(self.pieces.to_pylist())
        }
        for token in self._special:
            del ranks[token.encode()]
        return tiktoken.Encoding(
            self.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    def _opens_word(
        self, current_bytes: np.ndarray, next_bytes: np.ndarray
    ) -> np.ndarray:
        """Flag whitespace followed by an ordinary character, which always starts a new token."""
        is_space = np.zeros(256, bool)
        is_ordinary = np.ones(256, bool)
        is_space[list(WHITE_SPACE.encode())] = True
        is_ordinary[list(WHITE_SPACE.encode() + _MULTIBYTE_SPACE_LEAD_BYTES)] = False
        is_ordinary[self.first_bytes[list(self._special.values())]] = False
        return is_space[current_bytes] & is_ordinary[next_bytes]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching those that cannot merge with their predecessor into one call."""
        data, offsets = flatten(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_batchable = self._opens_word(data[starts], data[starts + (lengths > 1)])
        batched_ids = self.encode_text(
            flatten(words.filter(is_batchable))[0].tobytes().decode()
        )
        unbatched_ids = [
            self.encode_text(word.decode())
            for word in words.filter(~is_batchable).to_pylist()
        ]
        ids = np.concatenate([batched_ids, *unbatched_ids])
        order = np.argsort(~is_batchable, kind="stable")
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._piece_lengths[ids]),
            lengths_to_offsets(lengths[order]),
        )
        return list_column(ids, token_offsets).take(np.argsort(order, kind="stable"))


def _unicode_to_bytes() -> dict[int, int]:
    """Map code points from U+0100 back to non-printable bytes. Printable bytes need no mapping."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(
        enumerate((byte for byte in range(256) if byte not in printable), 0x100)
    )


def _validate_byte_level_bpe(config: dict, file: Path) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        model.get("type") == "BPE"
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise InputError(f"{file} is not a plain byte-level BPE tokenizer")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise InputError(f"the ids of {file} do not follow the order of its merges")
