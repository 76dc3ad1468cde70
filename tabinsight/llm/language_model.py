"""Score documents with a self-attention language model trained on the corpus itself.

A softmax over all subwords would cost a thousand times more than the attention, so the model uses a class-based
softmax (Goodman 2001). A token's probability is its class probability, predicted by the network, times its in-class
probability given the previous token, estimated from bigram counts. Tokens are clustered by the tokens they follow.

Training runs for one epoch using local gradient descent with model averaging. In each round, all shards start from
the same weights and Spark averages their updates. Each round uses four times as many documents as the previous one.
Rounds and shards depend only on hashes and token counts, so results are independent of cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabinsight.functions.draws import SEED, random_bits, random_uniform
from tabinsight.llm.attention import (
    Architecture,
    Network,
    Trainer,
    Windows,
    overlapping_windows,
)
from tabinsight.llm.batches import (
    MEGABYTE,
    to_binary_array,
    iter_text_chunks,
    to_utf8_buffers,
    with_columns,
)
from tabinsight.llm.corpus import column_ddl, document_key
from tabinsight.llm.subwords import CHUNK_BYTES, SubwordEncoder, read_tokenizer
from tabinsight.runtime import repartition_small_input, stored

SHARD_TOKENS = 4_000_000
BATCH_WINDOWS = 128
LEARNING_RATE = 0.02
# Number of frequent tokens with their own bigram counts. The rest are counted by class to bound the table size.
PAIR_TOKENS = 2_048

_LEVEL_GROWTH_FACTOR = 4
_CONTEXTS = 64
_SMOOTHING = 0.1
_PRIOR_PAIRS = 10
_CLUSTER_ITERATIONS = 15


@dataclass(frozen=True)
class TokenisedCorpus:
    """Materialised ``(key, is_training, ids, level)`` rows. Each level has a quarter as many rows as the one below."""

    rows: DataFrame
    end_id: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        is_training: Column,
        tokenizer_path: str | None = None,
    ) -> TokenisedCorpus:
        """Lowercase ASCII letters and tokenise each text once. The end-of-text id is the first after the vocabulary."""
        tokenizer_json = read_tokenizer(tokenizer_path)
        end_id = Tokenizer.from_str(tokenizer_json).get_vocab_size()
        encoder = SubwordEncoder.per_worker(documents.sparkSession, tokenizer_json)

        def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, texts in iter_text_chunks(batches, CHUNK_BYTES):
                ids, offsets = encoder.get().encode(pc.ascii_lower(texts))
                yield with_columns(
                    rows,
                    ids=to_binary_array(
                        ids.astype(np.min_scalar_type(end_id)), offsets
                    ),
                )

        training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
        texts_df = repartition_small_input(
            documents.select(document_key().alias("key"), training_flag, "text")
        )
        tokens_df = texts_df.mapInArrow(
            tokenise, f"{column_ddl(texts_df, 'key')}, is_training boolean, ids binary"
        )
        level = F.floor(
            -F.log(
                float(_LEVEL_GROWTH_FACTOR), 1 - random_uniform("round", SEED, "key")
            )
        )
        return cls(
            stored(tokens_df.withColumn("level", level), "token-ids", ["level"]), end_id
        )


@dataclass(frozen=True)
class LanguageModel:
    """A network with lookup arrays that map each token id to its embedding row, class and in-class log probability.

    ``log_lifts`` adjusts that probability for the previous token. Both of its axes are indexed by ``pair_slots``.
    """

    network: Network
    embedding_rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    pair_slots: np.ndarray
    log_lifts: np.ndarray

    @classmethod
    def train(
        cls,
        corpus: TokenisedCorpus,
        architecture: Architecture = Architecture(),
        shard_tokens: int = SHARD_TOKENS,
    ) -> LanguageModel:
        """Fit the model on all training documents. If there are none, all tokens are equally likely."""
        training_df = corpus.rows.filter("is_training")
        token_ids = np.arange(corpus.end_id + 1)
        counts = _count_bigrams(training_df, token_ids % _CONTEXTS, token_ids).T
        model = cls._untrained(counts, architecture)
        n_tokens = int(counts.sum())
        max_level = math.ceil(
            math.log(max(n_tokens / shard_tokens, 1), _LEVEL_GROWTH_FACTOR)
        )
        key_hash = random_bits("shard", SEED, "key")
        for round_index, level in enumerate(range(max_level, -1, -1)):
            fraction = _LEVEL_GROWTH_FACTOR**-level * (
                1 if level == max_level else 1 - 1 / _LEVEL_GROWTH_FACTOR
            )
            n_shards = max(math.ceil(n_tokens * fraction / shard_tokens), 1)
            round_df = training_df.filter(F.least("level", F.lit(max_level)) == level)
            sharded_df = round_df.repartitionById(
                n_shards, F.pmod(key_hash, F.lit(n_shards)).cast("int")
            ).sortWithinPartitions(key_hash)
            model = model._after_round(
                sharded_df.select("ids"), LEARNING_RATE / (1 + round_index)
            )
        return model._with_pairs(training_df, counts.sum(axis=1))

    def score(self, corpus: TokenisedCorpus) -> DataFrame:
        """Return each row's ``key``, ``is_training``, ``n_subwords`` and ``score``.

        ``n_subwords`` includes the end-of-text token, and ``score`` is the text's log10 probability.
        """
        schema = f"{column_ddl(corpus.rows, 'key')}, is_training boolean, n_subwords bigint, score double"
        return corpus.rows.drop("level").mapInArrow(self._score_texts, schema)

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each target, or 0 for unscored positions."""
        log_probs = np.empty(windows.targets.shape)
        for start in range(0, len(log_probs), BATCH_WINDOWS):
            inputs, targets, mask, _ = (
                array[start : start + BATCH_WINDOWS] for array in windows
            )
            class_log_probs = self.network.log_probabilities(
                self.embedding_rows.take(inputs), self.classes.take(targets)
            )
            prev_slots = self.pair_slots.take(inputs[:, self.network.shape.overlap :])
            lifts = self.log_lifts.take(
                prev_slots * len(self.log_lifts) + self.pair_slots.take(targets)
            )
            log_probs[start : start + BATCH_WINDOWS] = (
                class_log_probs + self.log_shares.take(targets) + lifts
            ) * mask
        return log_probs

    @classmethod
    def _untrained(
        cls, context_counts: np.ndarray, architecture: Architecture
    ) -> LanguageModel:
        """Initialise a model from context counts. Tokens unseen in training share the first embedding and class."""
        counts = context_counts.sum(axis=1)
        seen = counts > 0
        classes = np.zeros(len(counts), np.int16)
        classes[seen] = _cluster_tokens(context_counts[seen], architecture.classes)
        totals = np.bincount(classes, counts + _SMOOTHING)
        network = Network.untrained(
            replace(architecture, classes=len(totals)),
            int(seen.sum()) + 1,
            totals / totals.sum(),
        )
        log_shares = np.log((counts + _SMOOTHING) / totals[classes])
        empty_bigram_tables = np.zeros(len(counts), np.int32), np.zeros(
            (1, 1), np.float32
        )
        return cls(
            network,
            np.cumsum(seen, dtype=np.int32) * seen,
            classes,
            log_shares,
            *empty_bigram_tables,
        )

    def _with_pairs(
        self, training_df: DataFrame, token_counts: np.ndarray
    ) -> LanguageModel:
        """Return the model with bigram lifts, smoothed by pseudocounts towards the unigram in-class probabilities."""
        top_ids = np.argsort(-token_counts, kind="stable")[:PAIR_TOKENS]
        n_classes = self.network.shape.classes
        slots = self.classes.astype(np.int32)
        slots[top_ids] = n_classes + np.arange(len(top_ids))
        slot_classes = np.append(np.arange(n_classes), self.classes[top_ids])
        bigram_counts = _count_bigrams(training_df, slots, slots)
        priors = np.bincount(slots, np.exp(self.log_shares))
        class_counts = (bigram_counts @ np.eye(n_classes)[slot_classes])[
            :, slot_classes
        ]
        lifts = (bigram_counts / np.where(priors > 0, priors, 1) + _PRIOR_PAIRS) / (
            class_counts + _PRIOR_PAIRS
        )
        return replace(
            self, pair_slots=slots, log_lifts=np.log(lifts, dtype=np.float32)
        )

    def _windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Windows]]:
        end_id = len(self.classes) - 1
        for rows, ids, offsets in _iter_id_chunks(batches, end_id):
            yield rows, overlapping_windows(ids, offsets, end_id, self.network.shape)

    def _score_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, windows in self._windows(batches):
            totals = np.bincount(
                windows.owners, self.log_probabilities(windows).sum(axis=1)
            )
            counts = np.bincount(windows.owners, windows.scored.sum(axis=1)).astype(
                np.int64
            )
            yield with_columns(rows, n_subwords=counts, score=totals / math.log(10))

    def _after_round(
        self, sharded_df: DataFrame, learning_rate: float
    ) -> LanguageModel:
        """Run one training round and apply the mean of the shard updates, weighted by window count."""
        updates_df = sharded_df.mapInArrow(
            partial(self._descend, learning_rate),
            "place int, change float, windows bigint",
        )
        mean_update = (
            updates_df.groupBy("place")
            .agg(F.expr("sum(change * windows) / sum(windows) AS change"))
            .toArrow()
        )
        weights = self.network.weights.copy()
        weights[mean_update["place"].to_numpy()] += mean_update["change"].to_numpy()
        return replace(self, network=self.network.with_weights(weights))

    def _descend(
        self, learning_rate: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(self.network, learning_rate)
        rng = np.random.default_rng(SEED)
        n_windows = 0
        for _, windows in self._windows(batches):
            inputs, classes = self.embedding_rows.take(
                windows.inputs
            ), self.classes.take(windows.targets)
            for batch in np.array_split(
                rng.permutation(len(inputs)), math.ceil(len(inputs) / BATCH_WINDOWS)
            ):
                trainer.step(
                    *(
                        array.take(batch, axis=0)
                        for array in (inputs, classes, windows.scored)
                    )
                )
            n_windows += len(inputs)
        if n_windows:
            update = trainer.network.weights - self.network.weights
            indices = np.arange(len(update), dtype=np.int32)
            yield pa.record_batch(
                {
                    "place": indices,
                    "change": update,
                    "windows": np.full(len(update), n_windows),
                }
            )


def score_documents(
    documents: DataFrame,
    is_training: Column,
    architecture: Architecture = Architecture(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score all of them. See ``LanguageModel.score``.

    Texts are never truncated. Null and empty texts are scored on the end-of-text token alone. Identical texts get
    the same score to single precision. Duplicate rows and null ids are preserved, and a null ``is_training`` is
    treated as false. Other columns are ignored, and empty input returns no rows.
    """
    corpus = TokenisedCorpus.of(documents, is_training, tokenizer_path)
    return LanguageModel.train(corpus, architecture).score(corpus)


def _iter_id_chunks(
    batches: Iterator[pa.RecordBatch], end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    dtype = np.min_scalar_type(end_id)
    for rows, packed_ids in iter_text_chunks(batches, 2 * MEGABYTE, "ids", pa.binary()):
        data, offsets = to_utf8_buffers(packed_ids)
        yield rows, data.view(dtype), offsets // dtype.itemsize


def _count_bigrams(
    training_df: DataFrame, row_by_id: np.ndarray, column_by_id: np.ndarray
) -> np.ndarray:
    """Build a bigram count matrix, mapping each bigram's first token id to a row and its second to a column."""
    end_id = len(row_by_id) - 1
    n_columns = column_by_id.max() + 1
    n_cells = (row_by_id.max() + 1) * n_columns
    row_starts = row_by_id.astype(np.intp) * n_columns

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for _, ids, offsets in _iter_id_chunks(batches, end_id):
            delimited_ids = np.insert(ids, offsets, end_id).astype(np.intp)
            np.add.at(
                totals,
                row_starts.take(delimited_ids[:-1])
                + column_by_id.take(delimited_ids[1:]),
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    sparse_counts = (
        training_df.select("ids")
        .mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_cells)
    counts[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    return counts.reshape(-1, n_columns)


def _cluster_tokens(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster tokens to maximise the likelihood of their contexts, pinning one top-frequency token to each class."""
    seeds = np.argsort(-counts.sum(axis=1), kind="stable")[:n_classes]
    class_counts = counts[seeds]
    assignments = np.zeros(len(counts), np.intp)
    for _ in range(_CLUSTER_ITERATIONS if len(counts) else 0):
        context_probs = (class_counts + _SMOOTHING) / (class_counts + _SMOOTHING).sum(
            axis=1, keepdims=True
        )
        assignments = (counts @ np.log(context_probs).T).argmax(axis=1)
        assignments[seeds] = np.arange(len(seeds))
        class_counts = np.eye(len(class_counts))[assignments].T @ counts
    return assignments
