"""Language-independent features for each line of a text and its adjacent lines."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from retailspark.llm.arrays import (
    LOWERCASE_TABLE,
    WHITESPACE,
    RaggedArray,
    hash_spans,
    run_offsets,
    encode_utf8,
    translate,
    word_spans,
)

FEATURES = (
    "log_length",
    "log_word_length",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "starts_in_lower_case",
    "ends_in_punctuation",
    "words_of_symbols",
    "words_ending_in_a_mark",
    "words_like_the_last",
    "distinct_words",
    "like_the_last_line",
)

_LETTER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = _KINDS = range(6)
# Non-ASCII bytes are classified as lower-case letters; unlisted bytes default to symbols.
_BYTES_BY_CHAR_CLASS = {
    _LETTER: string.ascii_lowercase.encode() + bytes(range(128, 256)),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _PUNCTUATION: b".,;:!?'\"()-",
    _SPACE: WHITESPACE,
}
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            char_class
            for char_class, members in _BYTES_BY_CHAR_CLASS.items()
            if byte in members
        ),
        _SYMBOL,
    )
    for byte in range(256)
)


class LineFeatures(NamedTuple):
    """The ``FEATURES`` of non-blank lines, grouped by text, with each line's byte length and line number."""

    features: RaggedArray
    lengths: np.ndarray
    numbers: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features for every non-blank line. Lines end at a line feed and are numbered from 0."""
    data, text_offsets = encode_utf8(texts, suffix=b"\n")
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    starts, lengths = word_spans(data)
    line_word_offsets = np.searchsorted(starts, line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(line_word_offsets))
    hashes = hash_spans(translate(data, LOWERCASE_TABLE), starts, lengths)
    words = RaggedArray(
        hashes, np.append(line_word_offsets[nonblank_lines], len(starts))
    )
    text_line_offsets = np.searchsorted(line_offsets, text_offsets)
    feature_offsets = np.searchsorted(nonblank_lines, text_line_offsets)

    char_classes = translate(data, _CHAR_CLASS_BY_BYTE)
    start_classes = char_classes[starts]
    end_classes = char_classes[starts + lengths - 1]
    first_words = words.offsets[:-1]
    last_words = words.offsets[1:] - 1
    n_bytes = starts[last_words] + lengths[last_words] - starts[first_words]
    n_nonspace_bytes = RaggedArray(lengths, words.offsets).sums()

    def byte_fraction(char_class: int) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(char_classes == char_class), line_offsets
                )
            )[nonblank_lines]
            / n_nonspace_bytes
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return RaggedArray(mask, words.offsets).sums() / words.lengths

    line_word_keys = np.sort(
        words.owners().astype(np.uint64) << 32 | words.values >> 32
    )
    feature_values = {
        "log_length": np.log(n_bytes) / 8,
        "log_word_length": np.log(n_nonspace_bytes / words.lengths) / 3,
        "upper_case": byte_fraction(_UPPER),
        "digits": byte_fraction(_DIGIT),
        "punctuation": byte_fraction(_PUNCTUATION),
        "symbols": byte_fraction(_SYMBOL),
        "starts_in_lower_case": start_classes[first_words] == _LETTER,
        "ends_in_punctuation": end_classes[last_words] == _PUNCTUATION,
        "words_of_symbols": word_fraction(
            (start_classes == _SYMBOL) & (end_classes == _SYMBOL)
        ),
        "words_ending_in_a_mark": word_fraction(end_classes >= _PUNCTUATION),
        "words_like_the_last": word_fraction(_equals_previous(words)),
        "distinct_words": np.diff(
            np.searchsorted(run_offsets(line_word_keys), words.offsets)
        )
        / words.lengths,
        "like_the_last_line": _equals_previous(
            RaggedArray(np.add.reduceat(words.values, first_words), feature_offsets)
        ),
    }
    features = RaggedArray(
        np.column_stack([feature_values[name] for name in FEATURES]), feature_offsets
    )
    return LineFeatures(
        features, n_bytes, nonblank_lines - text_line_offsets[features.owners()]
    )


def with_neighbours(features: RaggedArray) -> np.ndarray:
    """Return each line's bias term, features, and deltas to the previous and next lines (0 at text boundaries)."""
    current = features.values
    prev_deltas = np.roll(current, 1, axis=0) - current
    prev_deltas[features.offsets[:-1][features.lengths > 0]] = 0
    return np.hstack(
        [
            np.ones((len(current), 1)),
            current,
            prev_deltas,
            -np.roll(prev_deltas, -1, axis=0),
        ]
    )


def _equals_previous(rows: RaggedArray) -> np.ndarray:
    """Return a mask of the values that equal the previous value in the same row."""
    is_repeat = rows.values == np.roll(rows.values, 1)
    is_repeat[rows.offsets[:-1][rows.lengths > 0]] = False
    return is_repeat
