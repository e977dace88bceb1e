"""Toxicity detection with multiple-instance learning: train on document labels, score sentences.

Each sentence's probability is a logistic function of its features, and a document is toxic if any
of its sentences is (noisy-OR). Features (cues) are words and word stems, selected in Spark for
being much more frequent in toxic documents. There is no built-in word list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, greatest, lit, log, xxhash64

from tierlake.llm.tables import doc_id, text_or_empty, workspace
from tierlake.llm.tasks import (
    Columns,
    select_batch_columns,
    build_list_array,
    map_texts,
)
from tierlake.llm.words import TokenizedTexts

_STEM_BYTES = (4, 5, 6, 7)
_IS_SENTENCE_END = bytes(byte in b".!?\n" for byte in range(256))
_FILTER_BITS = 18

# Minimum G-test statistic for selecting a feature, corresponding to a p-value of about 0.001.
_MIN_SIGNIFICANCE = 10.8

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
_WEIGHT_PENALTY = 0.2
_BIAS_RANGE = (-20.0, -3.0)


class _Sentences:
    """Sentence segmentation for a batch of texts.

    A sentence ends at `.`, `!`, `?` or a line break and contains at least one word.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts)
        terminator_offsets = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_IS_SENTENCE_END), bool)
        )
        bounds = np.append(0, np.searchsorted(words.starts, terminator_offsets))
        self.bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        self.texts = np.searchsorted(words.firsts, self.bounds[:-1], "right") - 1
        self.counts = np.bincount(self.texts, minlength=len(texts))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and feature hash of every word and stem."""
        word_features = np.arange(len(self.words.starts)), self.words.hashes
        word_indices, hashes = zip(word_features, *map(self.words.stems, _STEM_BYTES))
        return np.concatenate(word_indices), np.concatenate(hashes)

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's span, first word to last, as code point offsets into its text."""
        words = self.words
        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                words.text_starts[self.texts[sentence_indices]],
                words.starts[self.bounds[sentence_indices]],
                words.ends[self.bounds[sentence_indices + 1] - 1],
            )
        )
        return start - text_start, end - text_start


class _FeatureSet:
    """A sorted set of feature hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self.hashes >> 64 - _FILTER_BITS] = True
        return prefilter

    def found_in(self, sentences: _Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) matches as two parallel arrays."""
        word_indices, hashes = sentences.features()
        candidates = np.flatnonzero(
            self._sieve[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        feature_indices = np.searchsorted(self.hashes, hashes[candidates], "right") - 1
        is_match = self.hashes[feature_indices] == hashes[candidates]
        sentence_indices = (
            np.searchsorted(
                sentences.bounds, word_indices[candidates[is_match]], "right"
            )
            - 1
        )
        num_features = max(len(self.hashes), 1)
        return np.divmod(
            np.unique(sentence_indices * num_features + feature_indices[is_match]),
            num_features,
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A noisy-OR classifier with one weight for each feature in `cues`.

    `bias` is the log-odds of a sentence that contains none of the features.
    """

    cues: _FeatureSet
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_class: int = 10_000,
        max_features: int = 2000,
    ) -> ToxicityModel:
        """Train on `labels`, which maps each `doc_id` to a `toxic` value of 0 or 1.

        Up to `docs_per_class` labels per class are sampled and reweighted to the original class
        proportions. Spark selects the top `max_features` features from the full sampled texts and
        reduces each document to its per-sentence features. Only those are collected for fitting.

        Null and invalid labels are skipped, and duplicate labels count once. A document with both
        labels counts towards both classes. If rows share an id, the text that sorts last is used.
        Unless both classes are present, no features are selected and no sentence is flagged.
        """
        with workspace(docs.sparkSession, "toxicity") as scratch:
            sample_df = scratch.store(
                build_training_sample(docs, labels, docs_per_class), "sample"
            )
            features = _select_features(sample_df, max_features)
            bags = _build_feature_bags(sample_df, features).toArrow()
        bags = bags.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        return cls(features, *_fit_noisy_or(bags, len(features.hashes)))

    def score(self, docs: DataFrame, min_sentence_score: float = 0.5) -> DataFrame:
        """Return `doc_id`, `score` and the `offending` sentences for each input row.

        Offending sentences are those scoring at least `min_sentence_score`. Each has a `start` and
        an exclusive `end` in code points, plus its own `score`. If a document meets the threshold
        but no single sentence does, its top-scoring sentence is returned, including any ties.

        Texts are never truncated. A text that is null, empty or has no words scores 0. Rows are
        scored independently, so null and duplicate ids pass through. Other columns are ignored,
        and empty input produces no rows.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            sentences = _Sentences(batch["text"])
            doc_indices = sentences.texts
            num_docs = batch.num_rows
            sentence_indices, feature_indices = self.cues.found_in(sentences)
            weight_sums = np.bincount(
                sentence_indices, self.weights[feature_indices], len(doc_indices)
            )
            hazards = np.logaddexp(0, self.bias + weight_sums)
            sentence_scores = -np.expm1(-hazards)
            doc_scores = -np.expm1(-np.bincount(doc_indices, hazards, num_docs))
            max_scores = np.zeros(num_docs)
            np.maximum.at(max_scores, doc_indices, sentence_scores)
            thresholds = np.where(
                doc_scores >= min_sentence_score,
                np.minimum(max_scores, min_sentence_score),
                2,
            )
            offending = np.flatnonzero(
                (sentence_scores >= thresholds[doc_indices]) & (weight_sums > 0)
            )
            start, end = sentences.spans(offending)
            counts = np.bincount(doc_indices[offending], minlength=num_docs)
            return {
                "doc_id": batch["doc_id"],
                "score": doc_scores + 0.0,
                "offending": build_list_array(
                    counts, start=start, end=end, score=sentence_scores[offending]
                ),
            }

        spans_type = "array<struct<start: long, end: long, score: double>>"
        texts_df = docs.select(doc_id(), text_or_empty())
        return map_texts(
            texts_df, score_batch, f"doc_id long, score double, offending {spans_type}"
        )


def build_training_sample(
    docs: DataFrame, labels: DataFrame, docs_per_class: int
) -> DataFrame:
    """Sample at most `docs_per_class` weighted texts per class, even if ids are duplicated."""
    sampled_labels_df = _sample_labels(labels, docs_per_class)
    texts_df = docs.select(doc_id(), text_or_empty()).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return texts_df.groupBy(sampled_labels_df.columns).agg(F.max("text").alias("text"))


def _sample_labels(labels: DataFrame, docs_per_class: int) -> DataFrame:
    labels_df = labels.select(doc_id(), col("toxic").cast("int")).dropna().distinct()
    class_counts = dict(
        labels_df.filter(col("toxic").isin(0, 1)).groupBy("toxic").count().collect()
    )
    clean_df, toxic_df = (
        labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(docs_per_class)
        .withColumn(
            "weight", lit(max(class_counts.get(label, 0) / docs_per_class, 1.0))
        )
        for label in (0, 1)
    )
    return clean_df.unionByName(toxic_df)


def _count_document_frequencies(batch: pa.RecordBatch) -> Columns:
    sentences = _Sentences(batch["text"])
    word_indices, hashes = sentences.features()
    features, feature_indices = np.unique(hashes, return_inverse=True)
    pair_keys = np.sort(
        feature_indices * batch.num_rows + sentences.words.texts[word_indices]
    )
    feature_indices, doc_indices = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], batch.num_rows
    )
    is_toxic = batch["toxic"].to_numpy()[doc_indices] == 1
    return {
        "feature": features.view(np.int64),
        "toxic": np.bincount(feature_indices[is_toxic], minlength=len(features)),
        "clean": np.bincount(feature_indices[~is_toxic], minlength=len(features)),
    }


def _select_features(sample_df: DataFrame, max_features: int) -> _FeatureSet:
    """Select the features most significantly associated with toxic documents, using a G-test."""
    toxic_rate = sample_df.agg(avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return _FeatureSet(np.empty(0, np.uint64))
    counts_df = map_texts(
        sample_df, _count_document_frequencies, "feature long, toxic long, clean long"
    )
    counts_df = counts_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    toxic, clean = col("toxic"), col("clean")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return (
            2
            * observed
            * log(greatest(observed, lit(1)) / ((toxic + clean) * expected_rate))
        )

    g_statistic = g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
    # Require twice the sample odds to exclude common words, where even small effects are significant.
    has_high_odds = toxic * (1 - toxic_rate) >= 2 * clean * toxic_rate
    selected_df = counts_df.filter(has_high_odds & (g_statistic >= _MIN_SIGNIFICANCE))
    selected_df = selected_df.orderBy(g_statistic.desc(), "feature").limit(max_features)
    return _FeatureSet(selected_df.toArrow()["feature"].to_numpy().view(np.uint64))


def _build_feature_bags(sample_df: DataFrame, features: _FeatureSet) -> DataFrame:
    """Return each document's label, weight, sentence count and per-sentence feature matches."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        sentences = _Sentences(batch["text"])
        sentence_indices, feature_indices = features.found_in(sentences)
        counts = np.bincount(
            sentences.texts[sentence_indices], minlength=batch.num_rows
        )
        is_first_hit = np.diff(sentence_indices, prepend=-1) > 0
        return select_batch_columns(batch, ["doc_id", "toxic", "weight"]) | {
            "sentences": sentences.counts,
            "hits": build_list_array(
                counts,
                opens_sentence=is_first_hit,
                cue=feature_indices.astype(np.int32),
            ),
        }

    hits_type = "array<struct<opens_sentence: boolean, cue: int>>"
    schema = f"doc_id long, toxic int, weight double, sentences long, hits {hits_type}"
    return map_texts(sample_df, featurize_batch, schema).filter(col("sentences") > 0)


def _fit_noisy_or(bags: pa.Table, num_features: int) -> tuple[np.ndarray, float]:
    """Fit sparse, non-negative weights and a bias by maximising the label likelihood with Adam.

    Given sentence hazards h = -log(1 - p), a document is clean with probability exp(-sum h).
    """
    if not num_features:
        return np.empty(0), _BIAS_RANGE[0]
    labels, sample_weights, bag_sizes = (
        bags[name].to_numpy() for name in ("toxic", "weight", "sentences")
    )
    hits = bags["hits"].combine_chunks()
    is_first_hit, feature_indices = (
        field.to_numpy(zero_copy_only=False) for field in hits.flatten().flatten()
    )
    sentence_indices = np.cumsum(is_first_hit) - 1
    doc_indices = hits.value_parent_indices().to_numpy()[is_first_hit]
    featureless_counts = bag_sizes - np.bincount(doc_indices, minlength=len(bag_sizes))

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_indices, weights[feature_indices])
        )
        base_hazard = np.logaddexp(0, bias)
        doc_hazards = (
            np.bincount(doc_indices, hazards, len(bag_sizes))
            + featureless_counts * base_hazard
        )
        grad_hazards = sample_weights * (1 + labels / np.expm1(-doc_hazards))
        grad_logits = grad_hazards[doc_indices] * -np.expm1(-hazards)
        grad_bias = grad_logits.sum() + grad_hazards @ featureless_counts * -np.expm1(
            -base_hazard
        )
        grad_weights = (
            np.bincount(feature_indices, grad_logits[sentence_indices], num_features)
            + _WEIGHT_PENALTY
        )
        return np.append(grad_weights, grad_bias)

    params = np.append(
        np.zeros(num_features),
        np.log(sample_weights @ labels / (sample_weights @ bag_sizes)),
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        step_size = (
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS) / np.sqrt(1 - 0.9**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
        params = np.append(
            np.maximum(params[:-1], 0), np.clip(params[-1], *_BIAS_RANGE)
        )
    return params[:-1], float(params[-1])
