"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on sentences.

The kernel between two sentences is the sum of the subsequence kernel over their distinct words, with single words as
Nystroem landmarks. A sentence's margin is therefore a sum of word weights, so scoring evaluates the kernel once per
distinct word in the corpus. Subsequences also span spaces: each run of adjacent words that spells a cue (a word that
indicates toxicity) counts as an extra word, with its spaces treated as gaps. A document gets the score of its most
toxic sentence.

Labels can apply to single sentences or whole documents. Every sentence in a clean text is clean, and a toxic text
contains at least one toxic sentence. Training finds these by alternating optimization, as in multiple-instance learning
(Andrews et al. 2002): executors select each labelled text's most toxic sentence under the current SVM, which is then
refitted on all sentences selected so far. The training data is also augmented with an obfuscated version of each toxic
sentence's cue, so the SVM learns how much distortion each cue tolerates before clean words become false positives.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tabinsight.functions.draws import SEED, random_bits
from tabinsight.llm.batches import (
    MEGABYTE,
    MemoizedFunction,
    WorkerSingleton,
    lengths_to_offsets,
    split_lowercase_words,
    segment_positions,
    from_utf8_buffers,
    iter_text_chunks,
    to_utf8_buffers,
    with_columns,
)
from tabinsight.llm.corpus import column_ddl
from tabinsight.llm.string_kernel import MAX_GAP, LandmarkKernel, fit_svm
from tabinsight.runtime import get_shuffle_partitions, repartition_small_input, stored

TEXTS_PER_CLASS = 3_000
LANDMARKS = 384
COST = 1.0
ROUNDS = 2
THRESHOLD = 0.7

# Longer words and sentences are split into chunks of these sizes, and every chunk is scored.
WORD_CHARACTERS = 48
SENTENCE_WORDS = 12

_STEM_LENGTHS = (4, 6, WORD_CHARACTERS)
_PRIOR_TEXTS = 4
_CUES_PER_TEXT = 3
_EVEN_ODDS = 1.0
_CALIBRATION_FOLDS = 4
_SIGMOID_ITERATIONS = 50
_MIN_SLOPE = 0.1
_SELECTED_SENTENCES_SCHEMA = "rank bigint, weight double, words array<string>"

WordWeights = Callable[[pa.StringArray], pa.Array]


class Sentences(NamedTuple):
    """Texts split into sentences, each stored as a set of words.

    ``members`` holds indices into ``vocabulary``. ``text_bounds`` holds each text's sentence offsets, and
    ``member_bounds`` holds each sentence's offsets into ``members``.
    """

    vocabulary: pa.StringArray
    members: np.ndarray
    member_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, cues: Sequence[str] = ()) -> Sentences:
        """Split texts into sentences ending in ``.``, ``?`` or ``!``, merging spaced-out letters into one word."""
        words = split_lowercase_words(texts)
        if (pc.max(pc.binary_length(words.values)).as_py() or 0) > WORD_CHARACTERS:
            words = split_lowercase_words(
                pc.replace_substring_regex(
                    texts, rf"[^ \t-\r]{{{WORD_CHARACTERS}}}", r"\0 "
                )
            )
        raw_data, raw_offsets = to_utf8_buffers(words.values)
        is_sentence_start = np.concatenate(
            [[True], np.isin(raw_data[raw_offsets[1:] - 1], list(b".!?"))]
        )
        is_sentence_start[words.bounds] = True
        data, offsets = to_utf8_buffers(pc.ascii_trim(words.values, string.punctuation))
        is_single_byte = np.concatenate([[False], np.diff(offsets) == 1, [False]])
        is_word_start = _split_long_runs(
            is_sentence_start | ~(is_single_byte[:-1] & is_single_byte[1:]),
            WORD_CHARACTERS,
        )
        run_starts, runs = _find_obfuscated_cues(
            data, offsets[is_word_start], is_sentence_start[is_word_start], cues
        )
        encoded = pa.concat_arrays(
            [from_utf8_buffers(data, offsets[is_word_start]), runs]
        ).dictionary_encode()
        sentence_ids = (
            np.cumsum(
                _split_long_runs(is_sentence_start[is_word_start], SENTENCE_WORDS)
            )
            - 1
        )
        pairs = np.sort(
            np.append(sentence_ids[:-1], sentence_ids[run_starts]) << 32
            | encoded.indices.to_numpy()
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        text_bounds = sentence_ids[(np.cumsum(is_word_start) - 1)[words.bounds]]
        return cls(
            encoded.dictionary,
            pairs & 2**32 - 1,
            lengths_to_offsets(np.bincount(pairs >> 32)),
            text_bounds,
        )

    def worst(
        self, weigh: WordWeights, count: int
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield each text's top ``count`` sentences by weight.

        Each tuple holds the text index, zero-based rank, sentence weight, and word ids sorted by descending weight.
        """
        weights = weigh(self.vocabulary).to_numpy()
        sentence_weights = np.add.reduceat(
            weights[self.members], self.member_bounds[:-1]
        )
        for text_idx, (start, stop) in enumerate(pairwise(self.text_bounds)):
            if start == stop:
                yield text_idx, 0, 0.0, self.members[:0]
            for rank, idx in enumerate(
                start + np.argsort(-sentence_weights[start:stop], kind="stable")[:count]
            ):
                word_ids = self.members[
                    self.member_bounds[idx] : self.member_bounds[idx + 1]
                ]
                yield text_idx, rank, sentence_weights[idx], word_ids[
                    np.argsort(-weights[word_ids])
                ]


@dataclass(frozen=True)
class SentenceSVM:
    """A sentence-level SVM with one weight per landmark word and an intercept."""

    kernel: LandmarkKernel
    weights: np.ndarray
    intercept: float
    cues: Sequence[str] = ()

    def word_weights(self, words: pa.StringArray) -> pa.Array:
        """Return each word's contribution to a sentence's margin, rounded so sums do not depend on word order."""
        return pa.array(
            np.round(self.kernel.similarities(words) @ self.weights * 2**20) / 2**20
        )

    @classmethod
    def fit(
        cls, cues: Sequence[str], train_rows: Sequence[Row], landmarks: int
    ) -> SentenceSVM:
        """Fit an SVM on the given sentences, with the cues and the most common false-positive words as landmarks."""
        false_positives = Counter(
            sorted(
                row.words[0] for row in train_rows if not row.toxic and row.weight > 0
            )
        )
        candidates = dict.fromkeys(
            chain(cues, (word for word, _ in false_positives.most_common()))
        )
        kernel = LandmarkKernel(_to_string_array(list(candidates)[:landmarks]))
        whitening = kernel.whitening().astype(np.float32)
        sentences = sorted(
            {(row.toxic, tuple(sorted(row.words)) or ("",)) for row in train_rows}
        )
        sentences += [
            (True, words)
            for words in _obfuscate_sentences(
                [row.words for row in train_rows if row.toxic], set(cues)
            )
        ]
        batches = [
            [words for _, words in sentences[start : start + 512]]
            for start in range(0, len(sentences), 512)
        ]
        features = (
            np.concatenate([_sentence_similarities(kernel, batch) for batch in batches])
            @ whitening
        )
        weights, intercept = fit_svm(
            features, np.array([1 if toxic else -1 for toxic, _ in sentences]), COST
        )
        return cls(kernel, whitening @ weights, intercept, cues)


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM and the calibration sigmoid that maps a text's maximum sentence margin to its score."""

    machine: SentenceSVM
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        texts_per_class: int = TEXTS_PER_CLASS,
        landmarks: int = LANDMARKS,
    ) -> ToxicityModel:
        """Train on a seeded sample of at most ``texts_per_class`` texts from each class (toxic and clean).

        ``labels`` has ``doc_id`` and ``toxic`` columns. Null labels are ignored, and a document is toxic if any of
        its labels is. Texts are deduplicated. If either class is missing, the model scores every text as the fraction
        of toxic labels, with add-one smoothing. Only words and a few short sentences per text are collected to the
        driver.
        """
        sample = _sample_labelled_texts(documents, labels, texts_per_class)
        n_texts, n_toxic = sample.agg(F.count("*"), F.count_if("toxic")).first()
        if n_toxic in (0, n_texts):
            log_odds = math.log((n_toxic + 1) / (n_texts - n_toxic + 1))
            return cls(
                SentenceSVM(LandmarkKernel(_to_string_array([])), np.zeros(0), log_odds)
            )
        cues = _select_cue_words(sample, n_toxic / n_texts, landmarks // 2)
        latest_rows, train_rows = (
            _collect_most_toxic_sentences(
                sample, list(cues), partial(_initial_cue_weights, cues), _EVEN_ODDS
            ),
            [],
        )
        for _ in range(ROUNDS):
            train_rows += [row for row in latest_rows if not row.calibrates]
            svm = SentenceSVM.fit(list(cues), train_rows, landmarks)
            latest_rows = _collect_most_toxic_sentences(
                sample, svm.cues, svm.word_weights, -svm.intercept
            )
        # The SVM is overconfident on its training data, so fit the sigmoid on the texts held out so far.
        top_rows = [row for row in latest_rows if row.rank == 0]
        holdout_rows = [row for row in top_rows if row.calibrates]
        slope, shift = _calibrate(
            svm,
            holdout_rows if len({row.toxic for row in holdout_rows}) == 2 else top_rows,
        )
        return cls(
            SentenceSVM.fit(list(cues), train_rows + latest_rows, landmarks),
            slope,
            shift,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, ``predicted`` label and highest-weighted ``cue`` word.

        Scores of 0.7 or more are predicted toxic. Texts are never truncated, and scores do not depend on other rows.
        A text that is null or has no words gets the score of an empty sentence and a null cue. Duplicate rows and
        null ids are preserved, other columns are ignored, and empty input returns no rows.
        """
        weight_cache = WorkerSingleton(
            documents.sparkSession,
            partial(MemoizedFunction, self.machine.word_weights, pa.float64()),
        )
        texts = repartition_small_input(documents.select("doc_id", "text"))
        schema = f"{column_ddl(texts, 'doc_id')}, {_SELECTED_SENTENCES_SCHEMA}"
        cues = self.machine.cues
        top_sentences = texts.mapInArrow(
            lambda batches: _select_most_toxic_sentences(
                cues, weight_cache.get(), 1, batches
            ),
            schema,
        )
        score = 1 / (
            1
            + F.exp(
                -self.slope * (F.col("weight") + self.machine.intercept) - self.shift
            )
        )
        prediction_cols = [
            score.alias("score"),
            (score >= THRESHOLD).cast("int").alias("predicted"),
        ]
        return top_sentences.select(
            "doc_id", *prediction_cols, F.get("words", 0).alias("cue")
        )


def _to_string_array(words: Sequence[str]) -> pa.StringArray:
    return pa.array(words, pa.string())


def _split_long_runs(is_run_start: np.ndarray, max_length: int) -> np.ndarray:
    """Return the run-start mask with extra starts added so that no run exceeds ``max_length``."""
    return (
        segment_positions(
            np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        )
        % max_length
        == 0
    )


def _find_obfuscated_cues(
    data: np.ndarray,
    offsets: np.ndarray,
    is_sentence_start: np.ndarray,
    cues: Sequence[str],
) -> tuple[np.ndarray, pa.StringArray]:
    """Find runs of words within a sentence that spell a cue with inserted spaces and letters.

    Returns the first word index and the text of each run. A match must share a cue's first two and last two bytes and
    be 0 to ``MAX_GAP`` bytes longer, which filters out most candidates early.
    """
    cue_data, cue_offsets = to_utf8_buffers(
        _to_string_array([cue for cue in cues if len(cue) > 1])
    )
    signatures = _span_signatures(cue_data, cue_offsets[:-1], cue_offsets[1:])[
        :, None
    ] + np.arange(MAX_GAP + 1)
    max_length = np.diff(cue_offsets).max(initial=0) + MAX_GAP
    starts = np.flatnonzero(offsets[:-1] < len(data) - 1)
    starts = starts[
        _is_in(
            _span_signatures(data, offsets[starts], offsets[starts] + 2) >> 40,
            signatures >> 40,
        )
    ]
    candidates = []
    for n_words in range(2, max_length + 1):
        starts = starts[
            ~is_sentence_start[starts + n_words - 1]
            & (offsets[starts + n_words - 1] - offsets[starts] < max_length)
        ]
        matches = starts[
            _is_in(
                _span_signatures(data, offsets[starts], offsets[starts + n_words]),
                signatures,
            )
        ]
        candidates.append(np.stack([matches, np.full(len(matches), n_words)]))
    run_starts, run_lengths = np.hstack(candidates)
    words = from_utf8_buffers(data, offsets).take(
        np.repeat(run_starts, run_lengths) + segment_positions(run_lengths)
    )
    runs = pa.ListArray.from_arrays(lengths_to_offsets(run_lengths), words)
    patterns = (".?".join(map(re.escape, cue)) for cue in cues)
    is_cue = pc.match_substring_regex(
        pc.binary_join(runs, ""), f"^(?:{'|'.join(patterns)})$"
    )
    return run_starts[is_cue.to_numpy(zero_copy_only=False)], pc.binary_join(
        runs.filter(is_cue), " "
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set.ravel())).to_numpy(zero_copy_only=False)


def _span_signatures(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack each span's first two bytes, last two bytes and length into one integer."""
    edges = [
        data.take(idx, mode="clip").astype(np.int64)
        for idx in (starts, starts + 1, ends - 2, ends - 1)
    ]
    return (
        edges[0] << 48
        | edges[1] << 40
        | edges[2] << 32
        | edges[3] << 24
        | ends - starts
    )


def _obfuscate_sentences(
    sentences: Sequence[Sequence[str]], cues: set[str]
) -> Iterator[tuple[str, ...]]:
    """Yield an obfuscated copy of each distinct sentence whose highest-weighted word is a cue.

    A space or random letters are inserted into that cue, and all other cues are removed.
    """
    rng = random.Random(SEED)
    for cue, *other_words in sorted(
        {tuple(words) for words in sentences if words and words[0] in cues}
    ):
        for char in rng.choices(string.ascii_lowercase, k=rng.randrange(3)) or " ":
            idx = rng.randint(1, max(len(cue) - 1, 1))
            cue = cue[:idx] + char + cue[idx:]
        yield cue, *(word for word in other_words if word not in cues)


def _sentence_similarities(
    kernel: LandmarkKernel, sentences: Sequence[Sequence[str]]
) -> np.ndarray:
    starts = lengths_to_offsets([len(words) for words in sentences])[:-1]
    return np.add.reduceat(
        kernel.similarities(_to_string_array(list(chain.from_iterable(sentences)))),
        starts,
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, texts_per_class: int
) -> DataFrame:
    """Return a materialized, stratified sample with columns ``(digest, toxic, calibrates, text)``.

    Ids are sampled first, so texts outside the sample are never shuffled.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("any(boolean(toxic)) AS toxic"))
    )
    matched_labels = stored(
        doc_labels.join(documents.select("doc_id"), "doc_id", "semi"), "labels"
    )
    sort_key = random_bits("toxicity sample", SEED, "doc_id")
    toxic, clean = (
        matched_labels.filter(condition).orderBy(sort_key).limit(texts_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    distinct_texts = (
        texts.repartition(get_shuffle_partitions(documents.sparkSession), "text")
        .select("toxic", "text")
        .distinct()
    )
    digest = F.xxhash64("toxic", "text")
    sample = stored(distinct_texts.withColumn("digest", digest), "labelled-texts")
    # The first texts of each class always go to the training split, so even a tiny sample trains on both classes.
    row_number = F.row_number().over(Window.partitionBy("toxic").orderBy("digest"))
    splits = sample.select(
        "digest", (row_number % _CALIBRATION_FOLDS == 0).alias("calibrates")
    )
    return sample.join(F.broadcast(stored(splits, "text-roles")), "digest").select(
        "digest", "toxic", "calibrates", "text"
    )


def _select_cue_words(
    sample: DataFrame, toxic_rate: float, limit: int
) -> dict[str, float]:
    """Return the words most predictive of toxicity, mapped to the smoothed toxic rate of texts containing their stem.

    Each text votes for only a few words. Otherwise one text with many near-duplicates could fill the entire list.
    """

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches, MEGABYTE):
            sentences = Sentences.of(texts)
            offsets = pa.array(
                sentences.member_bounds[sentences.text_bounds], pa.int32()
            )
            yield with_columns(
                rows,
                words=pa.ListArray.from_arrays(
                    offsets, sentences.vocabulary.take(sentences.members)
                ),
            )

    def get_stems(word):
        return F.array(
            *[
                F.substring(F.concat(word, F.lit(" ")), 1, length)
                for length in _STEM_LENGTHS
            ]
        )

    tokenized = sample.drop("calibrates").mapInArrow(
        extract_words, "digest bigint, toxic boolean, words array<string>"
    )
    stems = tokenized.select(
        "toxic",
        F.explode(F.array_distinct(F.flatten(F.transform("words", get_stems)))).alias(
            "stem"
        ),
    )
    smoothed_rate = (F.count_if("toxic") + _PRIOR_TEXTS * toxic_rate) / (
        F.count("*") + _PRIOR_TEXTS
    )
    toxic_stems = (
        stems.groupBy("stem")
        .agg(smoothed_rate.alias("evidence"))
        .filter(F.col("evidence") > toxic_rate)
    )
    words = tokenized.filter("toxic").select(
        "digest", F.explode(F.array_distinct("words")).alias("word")
    )
    stem_scores = words.withColumn("stem", F.explode(get_stems(F.col("word")))).join(
        stored(toxic_stems, "stems"), "stem"
    )
    word_scores = stem_scores.groupBy("digest", "word").agg(
        F.max("evidence").alias("evidence")
    )
    rank = F.row_number().over(
        Window.partitionBy("digest").orderBy(
            F.desc("evidence"), F.xxhash64("digest", "word")
        )
    )
    votes = (
        word_scores.withColumn("place", rank)
        .filter(F.col("place") <= _CUES_PER_TEXT)
        .groupBy("word", "evidence")
    )
    totals = votes.agg(F.sum(_CUES_PER_TEXT + 1 - F.col("place")).alias("votes"))
    return {
        row.word: row.evidence
        for row in totals.orderBy(F.desc("votes"), F.desc("evidence"), "word").take(
            limit
        )
    }


def _initial_cue_weights(cues: dict[str, float], words: pa.StringArray) -> pa.Array:
    """Return word weights for use before the first fit, as odds so that a strong cue outweighs several weak ones."""
    odds = pa.array([rate / (1 - rate) for rate in cues.values()], pa.float64())
    return odds.take(pc.index_in(words, _to_string_array(list(cues)))).fill_null(0.0)


def _collect_most_toxic_sentences(
    sample: DataFrame, cues: Sequence[str], weigh: WordWeights, threshold: float
) -> list[Row]:
    """Collect each text's most toxic sentence and, for toxic texts, the next few whose weight exceeds ``threshold``."""
    select_fn = partial(
        _select_most_toxic_sentences,
        cues,
        MemoizedFunction(weigh, pa.float64()),
        _CUES_PER_TEXT,
    )
    top_sentences = sample.drop("digest").mapInArrow(
        select_fn, f"toxic boolean, calibrates boolean, {_SELECTED_SENTENCES_SCHEMA}"
    )
    return top_sentences.filter(
        (F.col("rank") == 0) | F.col("toxic") & (F.col("weight") > threshold)
    ).collect()


def _select_most_toxic_sentences(
    cues: Sequence[str],
    weigh: WordWeights,
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches, 6 * MEGABYTE):
        sentences = Sentences.of(texts, cues)
        row_indices, ranks, weights, word_ids = zip(*sentences.worst(weigh, count))
        offsets = pa.array(
            lengths_to_offsets([len(ids) for ids in word_ids]), pa.int32()
        )
        words = pa.ListArray.from_arrays(
            offsets, sentences.vocabulary.take(np.concatenate(word_ids))
        )
        yield with_columns(
            rows.take(list(row_indices)),
            rank=np.array(ranks),
            weight=np.array(weights),
            words=words,
        )


def _calibrate(svm: SentenceSVM, top_rows: Sequence[Row]) -> tuple[float, float]:
    """Fit the calibration sigmoid on the given sentences and obfuscated copies of the toxic ones.

    This makes obfuscated insults score as toxic, to the extent that clean texts with similar words allow.
    """
    obfuscated = _obfuscate_sentences(
        [row.words for row in top_rows if row.toxic], set(svm.cues)
    )
    obfuscated_weights = [
        svm.word_weights(_to_string_array(words)).to_numpy().sum()
        for words in obfuscated
    ]
    margins = (
        np.array([row.weight for row in top_rows] + obfuscated_weights) + svm.intercept
    )
    return _fit_sigmoid(
        margins,
        np.array([row.toxic for row in top_rows] + [True] * len(obfuscated_weights)),
    )


def _fit_sigmoid(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and shift, weighting classes equally as sampling does not preserve class ratios."""
    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    targets = np.where(is_toxic, class_sizes + 1, 1) / (class_sizes + 2)
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    weighted_inputs = inputs.T / class_sizes
    for _ in range(_SIGMOID_ITERATIONS):
        scores = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = (weighted_inputs * scores * (1 - scores)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, weighted_inputs @ (targets - scores))
    return max(float(coefficients[0]), _MIN_SLOPE), float(coefficients[1])
