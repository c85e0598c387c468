"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Labels are provided per document. In training, the longest lines that together make up most of a
document inherit its label. The rest stay unlabelled, since a bad page may still have a good footer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from retailspark.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from retailspark.llm.batches import map_texts
from retailspark.llm.chain_crf import ChainBatch, fit_chain_crf
from retailspark.llm.line_features import (
    FEATURES,
    extract_line_features,
    with_neighbours,
)
from retailspark.llm.sampling import sample_per_class

_LABELLED_FRACTION = 0.7
# The longest chain determines the time per training step, so long documents are split into several chains.
_LINES_PER_TRAINING_CHAIN = 128
# Regularize neighbour and transition weights more strongly, so a line is scored mainly on its own features.
_OWN_PENALTY = 1e-4
_NEIGHBOUR_PENALTY = 1e-2
_TRANSITION_PENALTY = 1e-2


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for line features, neighbouring-line features and the four transitions. State 1 is good."""

    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``score`` and ``lines``, with each line's ``number`` and probability of being ``good``.

        The score is the mean of these probabilities over the whole text, weighted by line length. Blank
        lines are skipped, and a null, empty or blank text scores 0. Identical texts get identical results.
        """
        return map_texts(
            self._predict,
            "score double, lines array<struct<number long, good double>>",
            text,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        offsets = lines.features.offsets
        good_probs = (
            ChainBatch(offsets)
            .posterior(with_neighbours(lines.features) @ self.weights, self.transitions)
            .marginals
        )
        return struct_array(
            score=RaggedArray(good_probs * lines.lengths, offsets).sums()
            / np.maximum(RaggedArray(lines.lengths, offsets).sums(), 1),
            lines=pa.ListArray.from_arrays(
                offsets, struct_array(number=lines.numbers, good=good_probs)
            ),
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int = 3_000,
    max_lines_per_class: int = 50_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the model to a bounded sample of whole documents labelled 0 (bad) or 1 (good).

    Documents in each class are sampled in hash order until either limit is reached. Rows with a null id,
    any other label or no words are ignored, and duplicate rows count once. With no training data, every
    line is good with probability 0.5.
    """
    valid_labels = (
        labels.select(key, col(label).try_cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    rows = documents.select(col(key).alias("id"), col(text).alias("text"))
    sample = rows.join(
        broadcast(sample_per_class(valid_labels, max_documents_per_class)), "id"
    )
    training_lines = map_texts(
        _extract_training_lines,
        "features array<double>, labelled array<boolean>",
        "text",
    )
    cumulative_window = Window.partitionBy("label").orderBy(xxhash64("id"), "id")
    chains = (
        sample.select("id", "label", training_lines.alias("lines"))
        .distinct()
        .select("id", "label", "lines.*", size("lines.labelled").alias("n_lines"))
        .filter(col("n_lines").between(1, max_lines_per_class))
        .withColumn("n_lines_so_far", F.sum("n_lines").over(cumulative_window))
        .filter(col("n_lines_so_far") <= max_lines_per_class)
        .toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending")])
    )
    line_features, is_labelled = (
        chains[name].combine_chunks().flatten().to_numpy(False)
        for name in ("features", "labelled")
    )
    lines = RaggedArray(
        line_features.reshape(-1, len(FEATURES)),
        lengths_to_offsets(chains["n_lines"].to_numpy()),
    )
    line_labels = is_labelled * (2 * chains["label"].to_numpy() - 1)[lines.owners()]
    penalties = np.repeat(
        [_OWN_PENALTY, _NEIGHBOUR_PENALTY], [1 + len(FEATURES), 2 * len(FEATURES)]
    )
    chain_offsets = np.append(
        np.flatnonzero(
            concat_ranges(0, lines.lengths) % _LINES_PER_TRAINING_CHAIN == 0
        ),
        len(line_labels),
    )
    return QualityModel(
        *fit_chain_crf(
            with_neighbours(lines),
            chain_offsets,
            line_labels,
            penalties,
            _TRANSITION_PENALTY,
        )
    )


def _extract_training_lines(texts: pa.Array) -> pa.Array:
    """Return each text's line features and a mask of the lines that inherit the document label."""
    features, lengths, _ = extract_line_features(texts)
    doc_indices = features.owners()
    doc_byte_offsets = lengths_to_offsets(lengths)[features.offsets]
    longest_first = np.lexsort([-lengths, doc_indices])
    preceding_bytes = (
        lengths_to_offsets(lengths[longest_first])[:-1] - doc_byte_offsets[doc_indices]
    )
    is_labelled = np.empty(len(lengths), bool)
    is_labelled[longest_first] = (
        preceding_bytes < _LABELLED_FRACTION * np.diff(doc_byte_offsets)[doc_indices]
    )
    return struct_array(
        features=pa.ListArray.from_arrays(
            features.offsets * len(FEATURES), features.values.ravel()
        ),
        labelled=pa.ListArray.from_arrays(features.offsets, is_labelled),
    )
