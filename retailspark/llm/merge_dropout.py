"""SentencePiece BPE encoding and decoding, with seeded BPE-dropout (Provilkov et al., 2020).

Text is split into characters, and every adjacent pair that forms a piece is added to a priority queue.
The best-ranked candidate is popped, leftmost first on ties. A hash of the seed, row key, position and
piece determines whether it is dropped; otherwise the pair is merged and the resulting pairs are enqueued.
"""

from __future__ import annotations

import heapq
import os
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from retailspark.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    splitmix64_finalize,
    lengths_to_offsets,
    concat_ranges,
    encode_utf8,
)
from retailspark.llm.batches import map_texts, row_slices
from retailspark.llm.vocabularies import read_sentencepiece_vocabulary

# Runs are bucketed by these maximum lengths for vectorised merging; longer runs each use a heap.
_WIDTHS = (4, 8, 12, 16, 32, 64)
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 1 << 18
_DECODE_BATCH_SIZE = 256


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback and no normalisation.

    Without dropout the ids match the ``sentencepiece`` library, with one exception that makes
    decoding lossless: a literal U+2581 is encoded as bytes, whereas the library treats it as a space.
    """

    def __init__(self, model_file: str | os.PathLike):
        model = read_sentencepiece_vocabulary(model_file)
        piece_ids = model.text_ids
        self._unknown = len(model.scores)
        self._byte_ids = np.array(model.byte_ids, np.int32)
        bytes_by_id = {piece_id: text.encode() for text, piece_id in piece_ids.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
        }
        self._spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(self._unknown + 1)],
            pa.large_binary(),
        )

        ids_by_codepoint = {
            ord(text): piece_id
            for text, piece_id in piece_ids.items()
            if len(text) == 1
        }
        self._character_ids = np.full(
            max(ids_by_codepoint) + 2, self._unknown, np.int32
        )
        self._character_ids[list(ids_by_codepoint)] = list(ids_by_codepoint.values())
        merges = {
            piece_ids[text[:split]] << 32 | piece_ids[text[split:]]: piece_id
            for text, piece_id in piece_ids.items()
            for split in range(1, len(text))
            if text[:split] in piece_ids and text[split:] in piece_ids
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), self._unknown], np.int32)
        ranks = np.unique(-np.array(model.scores), return_inverse=True)[1]
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._joins_words = any(" " in text.lstrip(" ") for text in piece_ids)

    def encode(
        self, text: Column | str, key: Column | str, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Encode the full text as piece ids, skipping each candidate merge with probability ``dropout``.

        The result is deterministic given the text, ``key`` (which may be null) and ``seed``, so duplicate rows
        and task retries produce the same ids. Change the seed to sample another segmentation. Null text returns
        null, and empty text returns an empty array.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("The dropout must lie between 0 and 1.")
        row_key = xxhash64(lit(seed), key)
        return map_texts(
            partial(self.encode_batch, dropout),
            "array<int>",
            text,
            row_key,
            slice_bytes=_SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text. A null array returns null; control, unknown and null ids are skipped."""
        bytes_by_id = self._spellings
        unknown_id = self._unknown

        def decode_slice(id_lists: pa.Array) -> pa.Array:
            piece_ids = pc.fill_null(id_lists.flatten(), unknown_id).to_numpy()
            data, offsets = encode_utf8(
                bytes_by_id.take(np.minimum(piece_ids.view(np.uint32), unknown_id))
            )
            lengths = pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
            decoded = (
                RaggedArray(data, offsets[lengths_to_offsets(lengths)])
                .to_binary()
                .cast(pa.binary())
            )
            decoded = pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, ""),
                decoded,
            )
            return pc.if_else(id_lists.is_valid(), decoded, None)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    decode_slice(chunk)
                    for chunk in row_slices(id_lists, _DECODE_BATCH_SIZE)
                ]
            )

        ids_col = (col(ids) if isinstance(ids, str) else ids).cast("array<int>")
        return make_valid_utf8(
            arrow_udf(decode_batch, "binary")(ids_col).cast("string")
        )

    def encode_batch(self, dropout: float, texts: pa.Array, keys: pa.Array) -> pa.Array:
        """Encode a batch of texts using their 64-bit row keys. This is the executor-side part of ``encode``."""
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        codepoints = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
        symbols = self._character_ids.take(codepoints, mode="clip")
        symbol_list = _SymbolList(self, symbols, offsets, keys.to_numpy(), dropout)

        # Unless the vocabulary has multi-word pieces, merges never cross words, so each word is an independent run.
        is_space = codepoints == ord(" ")
        is_run_start = np.append(
            is_space & ~np.roll(is_space, 1) & (not self._joins_words), True
        )
        is_run_start[offsets] = True
        symbol_list.work_off(np.flatnonzero(is_run_start))

        piece_starts = np.flatnonzero(symbol_list.symbols[:-1] >= 0)
        piece_ids = symbol_list.symbols[piece_starts]
        is_unknown = piece_ids == self._unknown
        n_ids = np.ones(len(piece_ids), np.int64)
        n_ids[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints[piece_starts[is_unknown]], "right"
        )
        ids = np.repeat(piece_ids, n_ids)
        fallback_bytes = (
            codepoints[piece_starts[is_unknown]].tobytes().decode("utf-32-le").encode()
        )
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_ids)[np.searchsorted(piece_starts, offsets)],
            ids,
            mask=texts.is_null(),
        )

    def merge(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the merged piece id and merge rank for each pair of piece ids."""
        merged_ids = self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]
        return merged_ids, self._ranks[merged_ids]

    def merge_one(self, left: int, right: int) -> tuple[int, int]:
        """Look up the merged piece id and merge rank for a single pair."""
        pair_key = int(left) << 32 | int(right)
        merged_id = self._merged[
            self._pairs.get_loc(pair_key) if pair_key in self._pairs else -1
        ]
        return int(merged_id), int(self._ranks[merged_id])


def merge_dropout_mask(
    position_keys: np.ndarray, piece_ids: np.ndarray, dropout: float
) -> np.ndarray:
    """Return a mask of merges to drop by hashing each piece id and position key (row key plus character position)."""
    return splitmix64_finalize(
        position_keys.view(np.uint64) + piece_ids.astype(np.uint64) * GOLDEN_GAMMA
    ) >> 32 < np.uint64(dropout * 2**32)


class _SymbolList:
    """A doubly linked list of the symbols in a batch of texts. A merged symbol keeps its first character's index."""

    def __init__(
        self,
        codec: PieceCodec,
        symbols: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self._codec, self._dropout = codec, dropout
        self._places = concat_ranges(keys, np.diff(offsets))
        # Index -1 means "no neighbour" and points to a sentinel symbol that never merges.
        self.symbols = np.append(symbols, np.int32(_NO_MERGE))
        self._after = np.arange(1, len(symbols) + 2)
        self._before = self._after - 2

    def work_off(self, run_offsets: np.ndarray) -> None:
        """Process the candidate merges of each run delimited by ``run_offsets`` until none remain."""
        starts = run_offsets[:-1]
        lengths = np.diff(run_offsets)
        self._before[starts] = self._after[run_offsets[1:] - 1] = self._after[-1] = -1
        self._candidates, ranks = self._codec.merge(
            self.symbols, self.symbols[self._after]
        )
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            in_bucket = (prev_width < lengths) & (lengths <= width)
            padded_indices = np.where(
                np.arange(width) < lengths[in_bucket, None],
                starts[in_bucket, None] + np.arange(width),
                -1,
            )
            self._work_side_by_side(starts[in_bucket], ranks[padded_indices])
        for start, length in zip(
            starts[lengths > _WIDTHS[-1]].tolist(),
            lengths[lengths > _WIDTHS[-1]].tolist(),
        ):
            self._work_with_heap(start, ranks[start : start + length].tolist())

    def _work_side_by_side(self, starts: np.ndarray, ranks: np.ndarray) -> None:
        """Vectorise merging across runs. ``ranks`` has one row per run; each step pops every row's best candidate."""
        active_rows = np.arange(len(starts))
        while len(active_rows):
            best_cols = ranks.take(active_rows, axis=0).argmin(axis=1)
            has_candidate = ranks[active_rows, best_cols] != _NO_MERGE
            active_rows = active_rows[has_candidate]
            best_cols = best_cols[has_candidate]
            ranks[active_rows, best_cols] = _NO_MERGE
            left = starts[active_rows] + best_cols
            should_merge = ~merge_dropout_mask(
                self._places[left], self._candidates[left], self._dropout
            )
            left = left[should_merge]
            merge_rows = active_rows[should_merge]
            ranks[merge_rows, self._join(left) - starts[merge_rows]] = _NO_MERGE
            has_prev = self._before[left] >= 0
            changed = np.append(left, self._before[left[has_prev]])
            merge_rows = np.append(merge_rows, merge_rows[has_prev])
            pairs = self.symbols[changed], self.symbols[self._after[changed]]
            (
                self._candidates[changed],
                ranks[merge_rows, changed - starts[merge_rows]],
            ) = self._codec.merge(*pairs)

    def _work_with_heap(self, start: int, ranks: list[int]) -> None:
        heap = [
            (rank, left, self._candidates[left])
            for left, rank in enumerate(ranks, start)
        ]
        heapq.heapify(heap)
        while heap and heap[0][0] != _NO_MERGE:
            _, left, piece_id = heapq.heappop(heap)
            left_slice = slice(left, left + 1)
            is_stale = self.symbols[left] < 0 or self._candidates[left] != piece_id
            if is_stale or merge_dropout_mask(
                self._places[left_slice], self._candidates[left_slice], self._dropout
            ):
                continue
            self._join(left)
            for changed in {left, int(self._before[left])} - {-1}:
                merged_id, rank = self._codec.merge_one(
                    self.symbols[changed], self.symbols[self._after[changed]]
                )
                self._candidates[changed] = merged_id
                heapq.heappush(heap, (rank, changed, merged_id))

    def _join(self, left: np.ndarray | int) -> np.ndarray:
        """Merge symbols with their right neighbours and return the indices of the removed neighbours."""
        right = self._after[left]
        self.symbols[left], self.symbols[right] = self._candidates[left], -1
        self._after[left] = self._after[right]
        self._before[self._after[left]] = left
        return right
