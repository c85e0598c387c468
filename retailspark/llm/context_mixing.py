"""A byte-level language model using online logistic context mixing (Mahoney, 2005).

Each bit of a text has five predictions: four from exact corpus-wide counts for context orders 1 to 4, and
one from a match model, which predicts the byte that last followed the same four bytes in the same text. A
mixer sums their log odds, with weights gated by the bit's position in its byte and by whether the match
model found a match. An adaptive map then corrects the mixed log odds.

The mixer and map are updated online: each block of bytes is predicted before it is used for the update.
Each text starts from the weights and map fitted on the whole training corpus, so a score is a true
code length and does not depend on the other rows being scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from retailspark.llm.arrays import (
    LOWERCASE_TABLE,
    RaggedArray,
    byte_windows,
    struct_array,
    encode_utf8,
    translate,
)
from retailspark.llm.batches import count_keys, map_texts
from retailspark.llm.context_counts import (
    GRAM_BITS,
    MAX_ORDER,
    ContextCounts,
    CountTable,
    lookup_bit_counts,
    context_keys,
    count_contexts,
    get_count_tables,
)
from retailspark.llm.logistic_groups import ExampleGroup, fit_grouped_logistic
from retailspark.session import materialize

BLOCK_BYTES = 256

# UTF-8 never uses this byte, so it can mark the end of a text and pad the context at its start.
_END_OF_TEXT = 0xFF
# For each byte value and bit position: the bit prefix through that position, with a leading sentinel 1.
_BIT_PREFIXES = (np.arange(256, 512)[:, None] >> np.arange(7, -1, -1)).astype(np.int32)
# A context's counts are smoothed with this many pseudo-counts from the next lower order.
_SMOOTHING = 1.5
_MAX_LOG_ODDS = 12
# Untrained weights for context orders 1 to 4, followed by the match model.
_INITIAL_WEIGHTS = np.array([0.0, 0.0, 0.1, 0.9, 0.0], np.float32)
_MIXER_RATE = 0.002
_MAP_RATE = 0.002
_MAX_STEP = 0.25
_MATCH_LOG_ODDS = 2
_NO_MATCH = 256
_TEXT_BATCH_SIZE = 32
_GRAM_BATCH_SIZE = 1 << 17
_SLICE_BYTES = 1 << 21
# The hash table of a slice's n-grams starts small enough to fit in the CPU cache, and grows as needed.
_EXPECTED_GRAMS = 1 << 17
# Views a byte's eight float32 values as one element so that they are copied together.
_EIGHT_BITS = np.dtype("V32")
# Each input feeds only the outputs for its own bit: one of 0-7 with the gate closed, one of 8-15 with it open.
_INPUT_INDICES = np.arange(8 * (MAX_ORDER + 1))
_OUTPUT_INDICES = np.stack([_INPUT_INDICES % 8, _INPUT_INDICES % 8 + 8])


@dataclass(frozen=True)
class MixerParams:
    """Weights indexed by gate, bit and predictor, and the map's additive corrections for mixed log odds 0, 1, 2, etc."""

    weights: np.ndarray
    corrections: np.ndarray


DEFAULT_MIXER_PARAMS = MixerParams(
    np.tile(_INITIAL_WEIGHTS, (2, 8, 1)), np.zeros(_MAX_LOG_ODDS + 1, np.float32)
)


@dataclass(frozen=True)
class ContextMixingModel:
    """Counts for all contexts of 0 to ``MAX_ORDER`` bytes, and the initial mixer and map parameters for every text."""

    counts: ContextCounts
    start: MixerParams

    def with_rare_counts(
        self, documents: DataFrame, text_col: str = "text"
    ) -> DataFrame:
        """Prepare documents for ``score`` by joining the counts they need that exceeded the broadcast limit."""

        def map_ngrams(func: Callable[[RaggedArray], pa.Array], schema: str) -> Column:
            return map_texts(lambda texts: func(byte_ngrams(texts)), schema, text_col)

        return self.counts.attach(documents, map_ngrams)

    def score(self, text_col: Column | str) -> Column:
        """Return a struct of ``log10_probability`` and ``bits_per_byte`` for the whole text, ASCII-lowercased.

        Select it from the output of ``with_rare_counts``; Spark rejects it if required counts are missing. The
        end-of-text marker counts as one byte, so a null or empty text has a finite score. Equal texts get equal results.
        """
        common = self.counts.common
        initial_params = self.start

        def score_texts(texts: pa.Array, *rare_counts: pa.Array) -> pa.Array:
            ngrams = byte_ngrams(texts)
            nats = code_lengths(
                get_count_tables(common, *rare_counts), ngrams, initial_params
            )
            bits = nats / math.log(2)
            return struct_array(
                log10_probability=-nats / math.log(10),
                bits_per_byte=bits / ngrams.lengths,
            )

        schema = "log10_probability double, bits_per_byte double"
        return map_texts(
            score_texts,
            schema,
            text_col,
            *self.counts.columns,
            slice_bytes=_SLICE_BYTES,
        )


def fit_context_mixing(
    documents: DataFrame, text_col: str = "text", max_broadcast_counts: int = 1 << 22
) -> ContextMixingModel:
    """Compute context counts for every bit in the corpus, then train the mixer and adaptive map on all bits.

    The most frequent contexts, up to ``max_broadcast_counts`` (context, next byte) pairs, are broadcast and
    the rest are joined, so the limit does not affect scores. Null texts are treated as empty, and duplicate
    rows are counted each time. With empty input, every bit has an initial probability of 0.5.
    """
    examples = count_keys(documents, text_col, _mixer_input_keys, _SLICE_BYTES)
    # Repartition by n-gram: examples are small but CPU-heavy, and those with the same n-gram share lookups.
    ngram = col("key").bitwiseAND((1 << GRAM_BITS) - 1)
    n_partitions = examples.sparkSession.sparkContext.defaultParallelism
    examples = materialize(
        examples.repartition(n_partitions, ngram).sortWithinPartitions(ngram)
    )
    counts = count_contexts(examples, max_broadcast_counts)
    return ContextMixingModel(counts, _fit_mixer_params(examples, counts))


def byte_ngrams(texts: pa.Array) -> RaggedArray:
    """Pack each byte, including end-of-text, with the ``MAX_ORDER`` preceding bytes, oldest in the lowest bits."""
    data, offsets = encode_utf8(texts, suffix=bytes([_END_OF_TEXT]))
    ngrams = byte_windows(translate(data, LOWERCASE_TABLE), back=7) >> 8 * (
        7 - MAX_ORDER
    )
    for position in range(MAX_ORDER):
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] |= np.uint64(
            (1 << 8 * (MAX_ORDER - position)) - 1
        )
    return RaggedArray(ngrams, offsets)


def code_lengths(
    tables: list[CountTable], ngrams: RaggedArray, initial_params: MixerParams
) -> np.ndarray:
    """Return each text's negative log-likelihood in nats."""
    codes, unique_ngrams = pd.factorize(ngrams.values, size_hint=_EXPECTED_GRAMS)
    # A trailing row of zeros pads the final block of a text: it contributes no evidence and no gradient.
    context_log_odds = np.zeros(
        (len(unique_ngrams) + 1, len(_INPUT_INDICES)), np.float32
    )
    for start in range(0, len(unique_ngrams), _GRAM_BATCH_SIZE):
        chunk = slice(start, start + _GRAM_BATCH_SIZE)
        context_log_odds[:-1, :-8][chunk] = _log_odds_from_counts(
            tables, unique_ngrams[chunk]
        )
    codes = np.append(codes, -1)
    residuals = np.append(_match_residuals(ngrams), np.int16(_NO_MATCH))

    nats = np.zeros(ngrams.n_rows)
    longest_first = np.argsort(-ngrams.lengths)
    for row_ids in np.split(
        longest_first, range(_TEXT_BATCH_SIZE, ngrams.n_rows, _TEXT_BATCH_SIZE)
    ):
        mixers = _MixerBatch(len(row_ids), initial_params)
        starts = ngrams.offsets[row_ids]
        stops = ngrams.offsets[row_ids + 1]
        for block_offset in range(0, stops[0] - starts[0], BLOCK_BYTES):
            n_active = np.count_nonzero(starts + block_offset < stops)
            positions = starts[:n_active, None] + np.arange(
                block_offset, block_offset + BLOCK_BYTES
            )
            is_padding = positions >= stops[:n_active, None]
            positions[is_padding] = -1
            nats[row_ids[:n_active]] += mixers.read(
                context_log_odds.take(codes[positions], axis=0),
                residuals[positions],
                is_padding,
            )
    return nats


class _MixerBatch:
    """Gated mixer weights and adaptive maps for a batch of texts.

    All log odds are in favour of the observed bit. The mixer and the map are odd functions, so this
    only flips signs and does not leak the label into the prediction.
    """

    def __init__(self, n_texts: int, start: MixerParams):
        # Per text: the base weights, then the deltas added when the gate is open.
        self._weights = np.zeros((n_texts, *_OUTPUT_INDICES.shape), np.float32)
        self._weights[:] = (
            np.diff(start.weights, axis=0, prepend=0)
            .transpose(0, 2, 1)
            .reshape(_OUTPUT_INDICES.shape)
        )
        self._wiring = np.zeros((n_texts, len(_INPUT_INDICES), 16), np.float32)
        self._maps = np.tile(
            np.append(-start.corrections[:0:-1], start.corrections), (n_texts, 1)
        )
        self._centres = (
            _MAX_LOG_ODDS + self._maps.shape[1] * np.arange(n_texts, dtype=np.float32)
        )[:, None]

    def read(
        self, inputs: np.ndarray, residuals: np.ndarray, is_padding: np.ndarray
    ) -> np.ndarray:
        """Predict, then train on, one block of each of the first ``len(inputs)`` texts. Return each block's loss in nats.

        ``inputs`` holds log odds of shape (texts, bytes, inputs); the last eight, for the match model, are set in place.
        """
        n_texts = len(inputs)
        weights = self._weights[:n_texts]
        weight_matrix = self._wiring[:n_texts]
        maps = self._maps[:n_texts]
        inputs.view(_EIGHT_BITS)[:, :, -1] = _MATCH_INPUTS.view(_EIGHT_BITS).take(
            residuals
        )
        weight_matrix[:, _INPUT_INDICES, _OUTPUT_INDICES] = weights.cumsum(axis=1)
        outputs = inputs @ weight_matrix
        gate_indices = np.arange(0, 2 * residuals.size, 2).reshape(residuals.shape) + (
            residuals != _NO_MATCH
        )
        mixed = (
            outputs.view(_EIGHT_BITS)
            .take(gate_indices)
            .view(np.float32)
            .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        )
        buckets = (np.rint(mixed) + self._centres[:n_texts]).astype(np.intp)
        inverse_probability = 1 + np.exp((-maps).take(buckets, mode="wrap") - mixed)

        errors = 1 - 1 / inverse_probability
        output_errors = np.zeros_like(outputs)
        output_errors.view(_EIGHT_BITS).put(gate_indices, errors.view(_EIGHT_BITS))
        weight_gradients = (inputs.transpose(0, 2, 1) @ output_errors)[
            :, _INPUT_INDICES, _OUTPUT_INDICES
        ]
        weight_gradients[:, 0] += weight_gradients[:, 1]
        weights += (_MIXER_RATE * weight_gradients).clip(-_MAX_STEP, _MAX_STEP)
        map_gradients = np.bincount(buckets.ravel(), errors.ravel(), maps.size).reshape(
            maps.shape
        )
        maps += (_MAP_RATE * (map_gradients - map_gradients[:, ::-1])).clip(
            -_MAX_STEP, _MAX_STEP
        )

        inverse_probability.reshape(*is_padding.shape, 8)[is_padding] = 1
        # Take one logarithm per eight bits; their product cannot overflow in double precision.
        return np.log(
            inverse_probability.reshape(n_texts, 8, -1).prod(axis=1, dtype=np.float64)
        ).sum(axis=1)


def _build_match_inputs() -> np.ndarray:
    """Build match-model log odds by residual and bit: positive until the first wrong bit, negative at it, then zero."""
    differences = _BIT_PREFIXES - (1 << np.arange(1, 9))
    signs = np.select([differences == 0, differences == 1], [1, -1])
    return np.vstack([_MATCH_LOG_ODDS * signs, np.zeros(8)]).astype(np.float32)


_MATCH_INPUTS = _build_match_inputs()


def _match_residuals(ngrams: RaggedArray) -> np.ndarray:
    """Return each byte's XOR with the byte that last followed its context in the same text, or ``_NO_MATCH``."""
    n_bytes = len(ngrams.values)
    keys = ngrams.values << 32 | np.arange(n_bytes, dtype=np.uint64)
    for row in range(ngrams.n_rows):
        keys[ngrams.offsets[row] : ngrams.offsets[row + 1]].sort()
    positions, contexts = keys.view("<u4").reshape(-1, 2).T
    next_bytes = (ngrams.values >> 8 * MAX_ORDER).astype(np.int16)[positions]
    residuals_by_context = np.where(
        contexts == np.roll(contexts, 1),
        next_bytes ^ np.roll(next_bytes, 1),
        np.int16(_NO_MATCH),
    )
    residuals_by_context[ngrams.offsets[:-1]] = _NO_MATCH
    residuals = np.empty(n_bytes, np.int16)
    residuals[positions] = residuals_by_context
    return residuals


def _mixer_input_keys(texts: pa.Array) -> np.ndarray:
    """Return a key per byte that determines its mixer inputs: the residual's bit length (high bits) and the n-gram."""
    ngrams = byte_ngrams(texts)
    shifted_bit_lengths = np.array(
        [residual.bit_length() << GRAM_BITS for residual in range(_NO_MATCH + 1)],
        np.uint64,
    )
    return ngrams.values | shifted_bit_lengths.take(_match_residuals(ngrams))


def _fit_mixer_params(examples: DataFrame, counts: ContextCounts) -> MixerParams:
    """Fit the weights, then the map, to minimise the code length of training bytes counted by ``_mixer_input_keys``."""

    def map_ngrams(func: Callable[[RaggedArray], pa.Array], schema: str) -> Column:
        def apply(keys: pa.Array) -> pa.Array:
            return func(RaggedArray(keys.to_numpy(), np.arange(len(keys) + 1)))

        return arrow_udf(apply, schema).asNondeterministic()("key")

    training_data = counts.attach(examples, map_ngrams).select(
        "key", "count", *counts.columns
    )
    training_data = materialize(training_data) if counts.columns else training_data
    weights = fit_grouped_logistic(
        training_data,
        partial(_mixer_examples, counts.common),
        DEFAULT_MIXER_PARAMS.weights.reshape(16, -1),
    )
    corrections = fit_grouped_logistic(
        training_data,
        partial(_adaptive_map_examples, counts.common, weights),
        DEFAULT_MIXER_PARAMS.corrections[:, None],
    )
    return MixerParams(
        weights.reshape(DEFAULT_MIXER_PARAMS.weights.shape), corrections.ravel()
    )


def _mixer_examples(common: Broadcast, batch: pa.RecordBatch) -> Iterator[ExampleGroup]:
    """Yield the mixer's training examples, grouped by gate and bit."""
    keys = batch["key"].to_numpy()
    counts = batch["count"].to_numpy().astype(float)
    # Use leave-one-out counts; including a byte's own count would overfit the mixer to the longest context.
    context_log_odds = _log_odds_from_counts(
        get_count_tables(common, *batch.columns[2:]), keys, own_uses=1
    )
    residuals = 1 << (keys >> GRAM_BITS) >> 1
    inputs = np.hstack([context_log_odds, _MATCH_INPUTS[residuals]])
    for gate, mask in enumerate([residuals == _NO_MATCH, residuals != _NO_MATCH]):
        gate_inputs = np.asfortranarray(inputs[mask])
        gate_counts = counts[mask]
        for bit in range(8):
            yield 8 * gate + bit, gate_inputs[:, bit::8], 0.0, gate_counts


def _adaptive_map_examples(
    common: Broadcast, weights: np.ndarray, batch: pa.RecordBatch
) -> Iterator[ExampleGroup]:
    """Yield mixed log odds grouped by rounded magnitude. The sign is the only feature, so the map is an odd function."""
    for group, inputs, _, counts in _mixer_examples(common, batch):
        mixed = (inputs @ weights[group]).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        buckets = np.rint(mixed).astype(np.int8)
        for magnitude in range(_MAX_LOG_ODDS + 1):
            indices = np.flatnonzero(np.abs(buckets) == magnitude)
            yield magnitude, np.sign(buckets[indices, None]), mixed[indices], counts[
                indices
            ]


def _log_odds_from_counts(
    tables: list[CountTable], ngrams: np.ndarray, own_uses: int = 0
) -> np.ndarray:
    """Return the log odds of the observed bit for each n-gram, context order from 1 up, and bit position.

    ``own_uses`` is subtracted from each n-gram's own count before it is predicted.
    """
    log_odds = np.empty((len(ngrams), MAX_ORDER, 8), np.float32)
    probabilities = np.full((2, 1, 8), 0.5, np.float32)
    codes = np.zeros(len(ngrams), np.intp)
    for order in range(MAX_ORDER + 1):
        keys, order_codes = np.unique(context_keys(ngrams, order), return_inverse=True)
        lower_order_codes = np.empty(len(keys), np.intp)
        lower_order_codes[order_codes], codes = codes, order_codes
        probabilities = np.float32(_SMOOTHING) * probabilities.take(
            lower_order_codes, axis=1
        )
        observed, complement = lookup_bit_counts(tables, keys)
        probabilities += np.array([observed - own_uses, complement], np.float32)
        probabilities /= probabilities[0] + probabilities[1]
        if order:
            observed, complement = np.log(np.maximum(probabilities, 1e-30))
            log_odds[:, order - 1] = (
                (observed - complement)
                .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
                .take(codes, axis=0)
            )
    return log_odds.reshape(len(ngrams), -1)
