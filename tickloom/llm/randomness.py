"""Statistical randomness tests for short strings, based on each string's inferred encoding.

A generated key draws its characters uniformly and independently from its alphabet; names, paths
and counters do not. Each test returns a z-score under that null hypothesis:

- chi-squared uniformity of characters and of character classes (digits, uppercase, lowercase);
- a runs test on character classes;
- the serial correlation of adjacent character values.

A string's fit statistic is the sum of its squared z-scores. For a random string, it approximately
follows a chi-squared distribution with four degrees of freedom.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from tickloom.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    offsets_to_row_indices,
)

# A string's encoding is the first one whose alphabet contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "BASE36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# The 99.9% quantile of chi-squared with four degrees of freedom.
MAX_FIT_STATISTIC = 18.5

_BYTES_PER_CHUNK = 1 << 16


def compute_fit_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fit statistic of each ASCII string (3+ bytes), or inf if no encoding matches."""
    result = np.empty(len(offsets) - 1)
    for rows in slice_by_size(np.diff(offsets), _BYTES_PER_CHUNK):
        bounds = offsets[rows.start : rows.stop + 1]
        result[rows] = _compute_chunk_fit_statistics(
            data[bounds[0] : bounds[-1]], bounds - bounds[0]
        )
    return result


def _compute_chunk_fit_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    encoding_masks = np.zeros(256, np.uint8)
    for bit, alphabet in enumerate(ENCODINGS.values()):
        encoding_masks[list(alphabet.encode())] |= 1 << bit
    match_masks = np.bitwise_and.reduceat(encoding_masks[data], offsets[:-1])
    first_match = match_masks & -match_masks
    lengths = np.diff(offsets)
    result = np.full(len(lengths), np.inf)
    for bit, alphabet in enumerate(ENCODINGS.values()):
        if (is_match := first_match == 1 << bit).any():
            scores = compute_z_scores(
                data[np.repeat(is_match, lengths)], lengths[is_match], alphabet
            )
            result[is_match] = sum(score**2 for score in scores.values())
    return result


def compute_z_scores(
    data: np.ndarray, n: np.ndarray, alphabet: str
) -> dict[str, np.ndarray]:
    """Return each test's z-scores for concatenated strings of lengths ``n`` over one alphabet."""
    size = len(alphabet)
    offsets = lengths_to_offsets(n)
    byte_to_value = np.zeros(256, np.uint8)
    byte_to_value[list(alphabet.encode())] = np.arange(size)
    class_codes = [
        char.isdigit() + 2 * char.isupper() + 3 * char.islower() for char in alphabet
    ]
    _, value_to_class, class_sizes = np.unique(
        class_codes, return_inverse=True, return_counts=True
    )
    class_probs = class_sizes / size
    values = byte_to_value[data]

    def sum_pairs_per_string(pairs: np.ndarray) -> np.ndarray:
        pair_values = np.append(pairs.astype(np.float32), np.float32(0))
        pair_values[offsets[1:] - 1] = 0
        return np.add.reduceat(pair_values, offsets[:-1])

    counts = np.bincount(
        offsets_to_row_indices(offsets) * size + values, minlength=len(n) * size
    )
    counts = counts.reshape(-1, size).astype(np.float64)
    class_counts = counts @ np.eye(len(class_probs))[value_to_class]

    classes = value_to_class.astype(np.uint8)[values]
    p_pair = (class_probs**2).sum()
    p_triple = (class_probs**3).sum()
    run_variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (
        p_triple - p_pair**2
    )
    centred = values.astype(np.float32) - (size - 1) / 2
    products = sum_pairs_per_string(centred[1:] * centred[:-1]) / ((size**2 - 1) / 12)
    return {
        "characters": _wilson_hilferty_score(
            np.einsum("ij,ij->i", counts, counts) * size / n - n, size - 1
        ),
        "classes": _wilson_hilferty_score(
            class_counts**2 @ (1 / class_probs) / n - n, len(class_probs) - 1
        ),
        "runs": ((n - 1) * p_pair - sum_pairs_per_string(classes[1:] == classes[:-1]))
        / run_variance**0.5,
        "serial": products / np.sqrt(n - 1),
    }


def _wilson_hilferty_score(chi_squared: np.ndarray, dof: int) -> np.ndarray:
    """Return the Wilson-Hilferty z-score, clipped at 0 so that high uniformity is not penalised."""
    variance = 2 / (9 * dof)
    return np.maximum((np.cbrt(chi_squared / dof) - 1 + variance) / variance**0.5, 0)
