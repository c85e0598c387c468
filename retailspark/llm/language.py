"""Language identification using unigram models over a fixed vocabulary, marginalised over all segmentations.

Each language assigns a probability to each piece of a shared public vocabulary. The likelihood of a text is
the sum, over all segmentations into those pieces, of the product of their probabilities. No piece
spans two words, so the forward algorithm runs once per distinct word in a batch. The probabilities are
fitted by expectation-maximisation (Kudo, 2018); the vocabulary itself is never changed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from retailspark.llm.arrays import (
    LOWERCASE_TABLE,
    RaggedArray,
    struct_array,
    encode_utf8,
    translate,
    word_spans,
)
from retailspark.llm.batches import map_texts, text_slices, sanitize_utf8
from retailspark.llm.lattice import Lattice, PieceTrie
from retailspark.llm.sampling import sample_per_class
from retailspark.llm.vocabularies import read_sentencepiece_vocabulary
from retailspark.session import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# ASCII digits and punctuation carry little language signal, so they are treated as word separators.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in LOWERCASE_TABLE
)
# Interpolation weights for smoothing each language with the cross-language mean and the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001
_SLICE_BYTES = 1 << 22
_WORDS_PER_LATTICE = 2048


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with log-probabilities of shape (pieces, languages) and a uniform prior over languages."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    def predict(self, text_col: Column | str) -> Column:
        """Return a struct of the most likely ``language`` of the whole text and its posterior probability, ``score``.

        A null text or one without letters gets ``und`` and 0, as does every text if the model has no
        languages. Ties go to the language that sorts first. Equal texts get equal results.
        """
        return map_texts(
            self._predict,
            "language string, score double",
            text_col,
            slice_bytes=_SLICE_BYTES,
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text's words, with shape (texts, languages)."""
        words, word_ids = _dictionary_encode_words(texts)
        chunks = [
            words[start : start + _WORDS_PER_LATTICE]
            for start in range(0, len(words) or 1, _WORDS_PER_LATTICE)
        ]
        lattices = (
            Lattice(self.trie, encode_utf8(chunk, prefix=b" ")) for chunk in chunks
        )
        word_scores = np.vstack(
            [lattice.log_likelihoods(self.log_probabilities) for lattice in lattices]
        )
        return np.column_stack(
            [
                RaggedArray(scores[word_ids.values], word_ids.offsets).sums()
                for scores in word_scores.T
            ]
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return struct_array(
                language=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        scores = self.log_likelihoods(texts)
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, LETTER_PATTERN), False
        )
        return struct_array(
            language=pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def fit_language_identifier(
    documents: DataFrame,
    vocabulary_path: str | os.PathLike,
    max_documents_per_language: int = 5_000,
    n_iterations: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageIdentifier:
    """Fit piece probabilities on the full texts of a bounded sample of each language.

    ``vocabulary_path`` points to a SentencePiece model file. Rows without an id, a language or any words
    are ignored; empty input gives a model with no languages. Duplicate rows are counted each time.
    """
    trie = PieceTrie(
        piece.encode()
        for piece in read_sentencepiece_vocabulary(vocabulary_path).text_ids
        if piece == piece.lower()
    )
    labelled = documents.select(
        col(id_col).alias("id"),
        col(language_col).cast("string").alias("label"),
        col(text_col).alias("text"),
    )
    sample = labelled.join(
        broadcast(sample_per_class(labelled, max_documents_per_language)),
        ["id", "label"],
        "left_semi",
    )
    partial_counts = sample.select(
        "label", sanitize_utf8("text").alias("text")
    ).mapInArrow(_count_words, "label string, word string, count long")
    word_counts = materialize(
        partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.label for row in word_counts.select("label").distinct().collect()
    )

    n_pieces = len(trie.pieces)
    model = LanguageIdentifier(
        trie, languages, np.full((n_pieces, len(languages)), -np.log(n_pieces))
    )
    for _ in range(n_iterations if languages else 0):
        counts = _expected_piece_counts(word_counts, model)
        probabilities = counts / counts.sum(axis=0)
        background = (
            _POOLED_SHARE * probabilities.mean(axis=1, keepdims=True)
            + _UNIFORM_SHARE / n_pieces
        )
        model = LanguageIdentifier(
            trie,
            languages,
            np.log((1 - _POOLED_SHARE - _UNIFORM_SHARE) * probabilities + background),
        )
    return model


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return a dictionary of lowercased words, and each text's words as indices into it."""
    data, offsets = encode_utf8(texts, suffix=b" ")
    data = translate(data, _LETTERS_ONLY_TABLE)
    starts, lengths = word_spans(data)
    word_bytes = RaggedArray(data[data != ord(" ")], np.append(0, np.cumsum(lengths)))
    encoded = word_bytes.to_binary().dictionary_encode()
    word_ids = RaggedArray(encoded.indices.to_numpy(), np.searchsorted(starts, offsets))
    return pc.utf8_lower(encoded.dictionary.cast(pa.string())), word_ids


def _split_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for label in batch["label"].unique():
            yield label.as_py(), batch.filter(pc.equal(batch["label"], label))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for label, batch in _split_by_label(batches):
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            words, word_ids = _dictionary_encode_words(batch["text"][row_slice])
            counts = np.bincount(word_ids.values)
            yield pa.record_batch(
                {"label": pa.repeat(label, len(words)), "word": words, "count": counts}
            )


def _expected_piece_counts(
    word_counts: DataFrame, model: LanguageIdentifier
) -> np.ndarray:
    """Run one E-step over the word counts. The result collected to the driver is no larger than the model."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(model.log_probabilities)
        for label, batch in _split_by_label(batches):
            language_idx = model.languages.index(label)
            lattice = Lattice(model.trie, encode_utf8(batch["word"], prefix=b" "))
            totals[:, language_idx] += lattice.expected_counts(
                model.log_probabilities[:, language_idx], batch["count"].to_numpy()
            )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "count": totals.flat[flat_indices]}
        )

    aggregated = (
        word_counts.mapInArrow(compute_partial_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros_like(model.log_probabilities)
    counts.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return counts
