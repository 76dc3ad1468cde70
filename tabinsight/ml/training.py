"""Training data partitioned for iterative fitting, and the base class for binary classifiers."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import partial
from typing import Any, ClassVar, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.draws import SEED, random_uniform
from tabinsight.ml.stages import ConstantScorer, with_model_scores
from tabinsight.operators.lookup import collect_bounded
from tabinsight.operators.sampling import apportion, exact_sample_condition
from tabinsight.runtime import checkpoint, run_concurrently

T = TypeVar("T")

# A fit runs hundreds of jobs, so each partition needs enough rows to justify the task overhead.
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 1_000_000
# A deep tree's node count is proportional to the row count, and MLlib builds the tree on one machine.
MAX_TREE_ROWS = 250_000

_FEW_PARTITIONS = 64
_MAX_FOLD_CLASSES = 1_000
_TASKS_PER_CORE = 4
_PARTITION_REDUCTION_FACTOR = 8
_MAX_CONCURRENT_FITS = 13
# Each task in a Newton iteration returns a features x features matrix, so these limits bound the collected size.
_MOST_TASKS, _MOST_NEWTON_FEATURES = 256, 256


def choose_num_partitions(num_rows: int) -> int:
    """Return the number of partitions to use for an iterative solver's input.

    MLlib seeds its sampling per partition, so the result depends only on the row count, never on the cluster.
    """
    return max(
        min(math.ceil(num_rows / MIN_PARTITION_ROWS), _FEW_PARTITIONS),
        math.ceil(num_rows / MAX_PARTITION_ROWS),
        1,
    )


def _get_fit_parallelism(df: DataFrame, num_partitions: int) -> int:
    """Return how many concurrent fits of ``num_partitions`` partitions each would saturate the cluster."""
    return (
        _TASKS_PER_CORE
        * df.sparkSession.sparkContext.defaultParallelism
        // num_partitions
    )


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows with key columns, ``label``, ``features`` and ``fold``, plus counts per fold and label.

    Decision trees and random forests are trained on a seeded, stratified sample of at most ``tree_rows`` rows.
    """

    rows: DataFrame
    key: Sequence[str]
    counts: Mapping[tuple[int, int], int]
    tree_rows: int
    _turns: threading.Semaphore
    _derived: dict = field(default_factory=dict, init=False)

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], tree_rows: int = MAX_TREE_ROWS
    ) -> TrainingSet:
        """Build a checkpointed training set, partitioned and sorted by key so that seeded fits are reproducible."""
        fold = F.col("fold") if "fold" in df.columns else F.lit(0)
        training_df = df.select(*key, "label", "features", fold.alias("fold"))
        count_rows = collect_bounded(
            training_df.groupBy("fold", "label").count(),
            _MAX_FOLD_CLASSES,
            "folds and labels",
        )
        counts = {(fold, label): count for fold, label, count in count_rows}
        num_partitions = choose_num_partitions(sum(counts.values()))
        partitioned_df = checkpoint(
            training_df.repartition(num_partitions, *key).sortWithinPartitions(*key)
        )
        semaphore = threading.Semaphore(
            max(min(_get_fit_parallelism(df, num_partitions), _MAX_CONCURRENT_FITS), 1)
        )
        return cls(partitioned_df, key, counts, tree_rows, semaphore)

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    @property
    def labels(self) -> set[int]:
        return {label for _, label in self.counts}

    @property
    def width(self) -> int:
        """The number of features."""
        return self.derived("width", lambda: len(self.rows.first().features))

    @property
    def is_tall(self) -> bool:
        """Whether there are many rows and few features, so a few Newton iterations outperform an MLlib solver.

        MLlib solvers make hundreds of passes over an uncompressed copy of the data, which can spill to disk.
        """
        return self.size > MIN_PARTITION_ROWS and self.width <= _MOST_NEWTON_FEATURES

    @property
    def leaves_room(self) -> bool:
        """Whether a single fit would leave nearly all of the cluster idle."""
        return (
            _get_fit_parallelism(self.rows, choose_num_partitions(self.size))
            >= _MAX_CONCURRENT_FITS
        )

    def fold(self, fold: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.rows.filter(F.col("fold") == fold)

    def without_fold(self, fold: int) -> TrainingSet:
        """Return the training set with the given fold held out."""
        counts = {
            fold_label: count
            for fold_label, count in self.counts.items()
            if fold_label[0] != fold
        }
        return self.derived(
            fold,
            lambda: replace(
                self, rows=self.rows.filter(F.col("fold") != fold), counts=counts
            ),
        )

    def with_rows(self, df: DataFrame, key: Sequence[str]) -> TrainingSet:
        """Build a training set from ``df`` that shares this set's limit on concurrent fits."""
        return replace(TrainingSet.of(df, key, self.tree_rows), _turns=self._turns)

    def for_trees(self) -> TrainingSet:
        """Return a sample of at most ``tree_rows`` rows, stratified by label."""

        def build_sample() -> TrainingSet:
            in_sample = exact_sample_condition(
                self.rows,
                self.key,
                partial(apportion, self.tree_rows),
                "label",
                "tree rows",
            )
            return self.with_rows(self.rows.filter(in_sample), self.key)

        return (
            self
            if self.size <= self.tree_rows
            else self.derived("tree rows", build_sample)
        )

    def thinned(self) -> TrainingSet:
        """Return a seeded subsample. Warm-starting a full fit from its solution saves most of the iterations."""
        in_sample = (
            random_uniform(f"start of {self.size}", SEED, *self.key)
            < 1 / _PARTITION_REDUCTION_FACTOR
        )
        return self.derived(
            "thinned", lambda: self.with_rows(self.rows.filter(in_sample), self.key)
        )

    def summed(
        self, aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
    ) -> np.ndarray:
        """Apply ``aggregate_fn`` to each partition's ``label`` and ``features`` and sum the resulting arrays."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"sums": [aggregate_fn(batches).tobytes()]})

        num_tasks = min(
            self.rows.sparkSession.sparkContext.defaultParallelism, _MOST_TASKS
        )
        partial_sums = (
            self.rows.select("label", "features")
            .coalesce(num_tasks)
            .mapInArrow(aggregate_partition, "sums binary")
            .collect()
        )
        return sum(np.frombuffer(row.sums) for row in partial_sums)

    def derived(self, cache_key: Hashable, build: Callable[[], T]) -> T:
        """Return the cached value for ``cache_key``, building it only once even under concurrent access."""
        entry = self._derived.setdefault(cache_key, {"lock": threading.Lock()})
        with entry["lock"]:
            if "value" not in entry:
                entry["value"] = build()
        return entry["value"]

    def fit(self, estimator: Estimator, df: DataFrame) -> Model:
        """Fit an MLlib estimator. Each fit caches its own copy of the data, so concurrency is capped at cluster capacity."""
        with self._turns:
            return estimator.fit(df)

    def run_fits(self, fits: Sequence[Callable[[], T]]) -> list[T]:
        """Run fits concurrently. All learners on this set and its folds share the semaphore used by ``fit``."""
        return run_concurrently(self.rows.sparkSession, fits, len(fits))


class Learner(ABC):
    """A binary classifier's hyperparameters. Subclasses are frozen dataclasses, so a grid is a list of instances."""

    # The constant scores to use when the training data contains only class 0, or only class 1.
    certain_scores: ClassVar[tuple[float, float]] = (0.0, 1.0)

    @property
    def settings(self) -> dict[str, Any]:
        """The hyperparameters tuned by grid search: all fields that are not keyword-only."""
        return {
            param.name: getattr(self, param.name)
            for param in fields(self)
            if not param.kw_only
        }

    def fit(self, training: TrainingSet) -> PipelineModel:
        """Fit a model that adds ``score`` and ``prediction`` to rows with ``features``."""
        if len(training.labels) < 2:
            label = max(training.labels, default=0)
            return PipelineModel(
                [ConstantScorer(score=self.certain_scores[label], prediction=label)]
            )
        return self._fit(training)

    def fit_without(
        self,
        fold: int,
        training: TrainingSet,
        num_folds: int,
        candidates: Sequence[Learner],
    ) -> PipelineModel:
        """Fit with ``fold`` held out, in a search over ``num_folds`` folds and all ``candidates``, including this one."""
        return self.fit(training.without_fold(fold))

    def largest_sibling(self, grid: Sequence[Learner]) -> Learner:
        """Return the learner whose model contains this one's as a submodel, so that both can share one fit."""
        return self

    def part_of(self, model: PipelineModel) -> PipelineModel:
        """Extract this learner's submodel from the model of its ``largest_sibling``."""
        return model

    def score_parts(
        self, model: PipelineModel, learners: Mapping[str, Learner], df: DataFrame
    ) -> DataFrame:
        """Score each row with each learner's submodel, returning ``label``, ``model``, ``score`` and ``prediction``."""
        submodels = {name: learner.part_of(model) for name, learner in learners.items()}
        return with_model_scores(df, submodels, "scores").select(
            "label", F.inline_outer("scores")
        )

    @abstractmethod
    def _fit(self, training: TrainingSet) -> PipelineModel:
        """Fit on a training set that contains both classes."""
