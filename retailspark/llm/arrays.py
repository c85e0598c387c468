"""Array arithmetic for use inside tasks: hashes, ragged arrays, and texts as flat bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

WHITESPACE = b" \t\n\v\f\r"
LOWERCASE_TABLE = bytes(range(256)).lower()
_IS_WORD_BYTE = bytes(byte not in WHITESPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Rows of unequal length; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def sums(self) -> np.ndarray:
        """The sum of every row, in double precision; 0 for an empty row."""
        filled = self.lengths > 0
        totals = np.zeros((self.n_rows, *self.values.shape[1:]))
        totals[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=np.float64
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Rows of bytes as an Arrow array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers)


def encode_utf8(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> RaggedArray:
    """The UTF-8 bytes of every text, between ``prefix`` and ``suffix``. Null counts as empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if prefix or suffix:
        before, after, between = (
            pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
        )
        binary = pc.binary_join_element_wise(before, binary, after, between)
    if not len(binary):
        return RaggedArray(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace every byte by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start and length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, followed by the number of values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one (the SplitMix64 finaliser)."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def byte_windows(data: np.ndarray, back: int = 0) -> np.ndarray:
    """For every position, the eight bytes from ``back`` before it as a little-endian number."""
    padded = np.concatenate([np.zeros(back, np.uint8), data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of bytes other than ASCII white space."""
    edges = np.flatnonzero(
        np.diff(translate(data, _IS_WORD_BYTE).view(bool), prepend=False, append=False)
    )
    return edges[::2], edges[1::2] - edges[::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the whole content of every span. No span may be empty."""
    n_blocks = (lengths + 7) >> 3
    done = concat_ranges(0, n_blocks) << 3
    left = np.repeat(lengths, n_blocks) - done
    blocks = (
        byte_windows(data)[np.repeat(starts, n_blocks) + done]
        & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    )
    running = np.cumsum(
        splitmix64_finalize(
            splitmix64_finalize(blocks) + left.view(np.uint64) * GOLDEN_GAMMA
        )
    )
    return np.diff(running[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))


def span_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers per span that tell one under 16 bytes exactly from every other: they hold its bytes and length."""
    windows = byte_windows(np.pad(data, (0, 8)))
    lengths = np.minimum(lengths, 16)
    tails = windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return (
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        tails | lengths.view(np.uint64) << 56,
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Per text, the 64-bit hashes of its words: runs between ASCII white space, with A to Z lower-cased."""
    data, offsets = encode_utf8(texts, suffix=b" ")
    starts, lengths = word_spans(data)
    return RaggedArray(
        hash_spans(translate(data, LOWERCASE_TABLE), starts, lengths),
        np.searchsorted(starts, offsets),
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Named arrays as one Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
