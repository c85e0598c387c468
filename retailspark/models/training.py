"""Common interfaces for all learners: the input training set and the fitted models they return."""

from __future__ import annotations

import itertools
import math
import random
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode, xxhash64

from retailspark.functions.numeric import as_double
from retailspark.models.encoding import FeatureEncoder, balanced_class_weight
from retailspark.operators.frames import create_metadata_table
from retailspark.session import materialize, trigger_shuffle_cleanup

SEED = 42
# Training rows are partitioned across all cores, subject to these bounds on partition size.
MIN_ROWS_PER_TASK = 8_192
MAX_ROWS_PER_TASK = 131_072
# Above this many training rows, it is worth cleaning up the shuffle files of completed stages.
LARGE_TABLE_ROWS = 1 << 19

Hyperparameters = Mapping[str, Any]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows materialized in shared storage: ``row_id`` (a hash of the key), ``label`` and ``features``."""

    rows: DataFrame
    encoder: FeatureEncoder
    n_rows: int
    n_positive: int
    _forms: dict[Callable, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def encode(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        label_col: str,
        encoder: FeatureEncoder,
    ) -> TrainingSet:
        """Encode and materialize ``df`` for reuse across fits, in a row order that depends only on the keys."""
        n_rows, n_positive = df.agg(count("*"), count_if(col(label_col) == 1)).first()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            1,
            math.ceil(n_rows / MAX_ROWS_PER_TASK),
            min(n_cores, n_rows // MIN_ROWS_PER_TASK),
        )
        encoded_df = encoder.encode(
            df, xxhash64(*key_cols).alias("row_id"), as_double(label_col).alias("label")
        )
        train_df = _materialize_training_rows(
            encoded_df.repartition(n_partitions, "row_id").sortWithinPartitions(
                "row_id"
            ),
            n_rows,
        )
        return cls(train_df, encoder, n_rows, n_positive)

    @property
    def n_features(self) -> int:
        """The length of the feature vector."""
        return self.encoder.n_numbers + self.encoder.n_indicators

    @property
    def n_cores(self) -> int:
        """The cluster's default parallelism."""
        return self.rows.sparkSession.sparkContext.defaultParallelism

    @property
    def has_both_classes(self) -> bool:
        """Whether the training set contains both positive and negative labels."""
        return 0 < self.n_positive < self.n_rows

    def require_both_classes(self) -> None:
        """Raise ``ValueError`` unless both classes are present; some models have no optimum otherwise."""
        if not self.has_both_classes:
            raise ValueError("The training rows do not hold both classes.")

    def stored_as(self, transform: Callable[[TrainingSet], DataFrame]) -> DataFrame:
        """Return the result of ``transform``, materialized once and reused across learners."""
        with self._lock:
            if transform not in self._forms:
                self._forms[transform] = _materialize_training_rows(
                    transform(self), self.n_rows
                )
            return self._forms[transform]

    def weighted(self, balanced: bool) -> DataFrame:
        """Return the rows with a ``weight`` column: the balanced class weight if ``balanced``, otherwise 1."""
        weight = (
            balanced_class_weight("label", self.n_rows, self.n_positive)
            if balanced
            else lit(1.0)
        )
        return self.rows.withColumn("weight", weight)


class FittedModels(ABC):
    """One fitted model per trial, where a trial is one of the hyperparameter sets passed to a learner."""

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``trial`` and its ``score``: a probability or a predicted value.

        Returns one row per input row and trial. The remaining columns must uniquely identify an input row.
        """

    def importances(self) -> np.ndarray | None:
        """Return the feature importances of the first trial's model, or ``None`` if unsupported."""
        return None

    def training_facts(self, trial: int = 0) -> Mapping[str, int]:
        """Return training statistics for a trial, such as its number of passes."""
        return {}


Learner = Callable[[TrainingSet, Sequence[Hyperparameters]], FittedModels]


def explode_trial_scores(df: DataFrame, scores: Sequence[Column]) -> DataFrame:
    """Explode one score expression per trial into the output format of :meth:`FittedModels.score`."""
    return df.select("*", posexplode(array(*scores)).alias("trial", "score")).drop(
        "features"
    )


def sample_param_grid(
    grid: Mapping[str, Sequence], n_trials: int, seed: int = SEED
) -> list[dict[str, Any]]:
    """Sample up to ``n_trials`` parameter combinations without replacement and return them in grid order."""
    combinations = [
        dict(zip(grid, values)) for values in itertools.product(*grid.values())
    ]
    sampled_indices = random.Random(seed).sample(
        range(len(combinations)), min(n_trials, len(combinations))
    )
    return [combinations[index] for index in sorted(sampled_indices)]


def sample_param_grid_balanced(
    grid: Mapping[str, Sequence], n_trials: int, seed: int = SEED
) -> list[dict[str, Any]]:
    """Sample ``n_trials`` combinations, using every value of a parameter before repeating any."""
    rng = random.Random(seed)
    columns = [
        [value for _ in range(n_trials) for value in rng.sample(values, len(values))]
        for values in grid.values()
    ]
    return [
        dict(zip(grid, values)) for values in itertools.islice(zip(*columns), n_trials)
    ]


def build_importance_table(
    train: TrainingSet, models: FittedModels | None
) -> DataFrame:
    """Rank features by descending importance. The result is empty if importances are unavailable."""
    values = models.importances() if models else None
    pairs = (
        []
        if values is None
        else sorted(
            zip(train.encoder.names, values.tolist()), key=lambda pair: -pair[1]
        )
    )
    ranked = [(rank, name, value) for rank, (name, value) in enumerate(pairs, start=1)]
    return create_metadata_table(
        train.rows.sparkSession,
        ranked,
        "importance_rank int, feature string, importance double",
    )


def _materialize_training_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Materialize ``df`` in shared storage. For large tables, first clean up old shuffle files to free disk space."""
    if n_rows > LARGE_TABLE_ROWS:
        trigger_shuffle_cleanup(df.sparkSession)
    return materialize(df)
