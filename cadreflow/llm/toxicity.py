"""Toxicity scoring with a linear model over character n-grams scaled by naive Bayes ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012): each feature is an n-gram's
presence indicator times its log-count ratio between toxic and non-toxic texts, and weights are fit
by logistic regression. N-grams do not cross word boundaries, so spelling variants share most of
their n-grams. Only n-grams positively associated with toxicity are used, so surrounding an insult
with benign text cannot mask it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadreflow.llm.arrays import (
    distinct,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from cadreflow.llm.ngrams import (
    NgramIndex,
    Ngrams,
    Words,
    iter_character_ngrams,
    split_words,
)
from cadreflow.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_texts,
    iter_text_slices,
)
from cadreflow.llm.training import (
    SparseMatrix,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)

_WORD_CHARACTERS = r"\pL\pM\pN"

# A feature must be at least e times as frequent in toxic texts as in non-toxic texts.
_MIN_LOG_COUNT_RATIO = 1.0

# Limits on the candidate n-grams and feature matrix entries collected to the driver in training.
_MAX_CANDIDATES = 500_000
_MAX_MATRIX_ENTRIES = 5_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model holding the selected n-gram hashes with their log-count ratios and weights."""

    orders: tuple[int, ...]
    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic, without truncating long texts.

        Null and empty texts score the same as any text with no matching n-grams. The score depends
        only on the text, so duplicate rows get equal scores and no other column is read or changed.
        """
        return map_texts(text, self._scores, "double", 4 * SLICE_BYTES)

    def _scores(self, texts: pa.Array) -> pa.Array:
        feature_indices = _extract_feature_indices(
            texts, self.orders, NgramIndex(self.ngrams)
        )
        return pa.array(
            sigmoid(
                _build_scaled_matrix(feature_indices, self.ratios) @ self.weights
                + self.intercept
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    id_column: str = "doc_id",
    text: str = "text",
    orders: tuple[int, ...] = (4, 5, 6, 7, 8, 9, 10, 11, 12),
    max_examples: int = 20_000,
    max_features: int = 10_000,
    lasso: float = 1.0,
    ridge: float = 10.0,
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_examples` of the `docs` labelled 0 or 1 in `labels`.

    N-grams are counted in Spark, and the `max_features` most discriminative are selected. Null IDs
    and labels are ignored, texts are deduplicated, and conflicting labels resolve to 1. If there
    are no toxic examples, the model scores every text as 0.
    """
    examples = sample_labelled_texts(docs, labels, label, max_examples, id_column, text)
    ngrams, ratios = _select_discriminative_ngrams(examples, orders, max_features)
    extract_features = partial(
        _extract_feature_indices, orders=orders, known=NgramIndex(ngrams)
    )
    training_data = examples.select(
        "label", map_texts("text", extract_features, "array<int>").alias("present")
    )
    training_data = training_data.toArrow()
    is_toxic = training_data["label"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel(orders, ngrams, ratios, np.zeros(len(ngrams)), -np.inf)
    features = _build_scaled_matrix(training_data["present"].combine_chunks(), ratios)
    weights, intercept = fit_logistic(
        features, is_toxic, lasso=lasso, ridge=ridge, steps=300
    )
    nonzero = weights != 0
    return ToxicityModel(
        orders, ngrams[nonzero], ratios[nonzero], weights[nonzero], intercept
    )


def _select_discriminative_ngrams(
    examples: DataFrame, orders: tuple[int, ...], max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and log-count ratios of the n-grams most significantly associated with toxicity."""
    # An n-gram that occurs in only one text does not generalize.
    frequent_ngrams = _compute_document_frequencies(
        examples.filter("label = 1"), orders
    ).filter("texts > 1")
    candidates = (
        frequent_ngrams.orderBy(F.desc("texts"), "ngram")
        .limit(_MAX_CANDIDATES)
        .toArrow()
    )
    ngrams = candidates["ngram"].to_numpy().view(np.uint64)
    toxic_counts = candidates["texts"].to_numpy() + 1.0
    benign_counts = (
        _count_known_ngrams(examples.filter("label = 0"), orders, ngrams) + 1.0
    )

    pooled_rate = (toxic_counts + benign_counts) / (
        toxic_counts.sum() + benign_counts.sum()
    )
    toxic_lift = np.log(toxic_counts / toxic_counts.sum() / pooled_rate)
    benign_lift = np.log(benign_counts / benign_counts.sum() / pooled_rate)
    ratios = toxic_lift - benign_lift
    # Rank by the G-test statistic of each n-gram's per-class counts against its pooled rate.
    selected = np.argsort(
        -toxic_counts * toxic_lift - benign_counts * benign_lift, kind="stable"
    )
    selected = selected[ratios[selected] >= _MIN_LOG_COUNT_RATIO][:max_features]
    selected = selected[
        np.cumsum((toxic_counts + benign_counts)[selected]) <= _MAX_MATRIX_ENTRIES
    ]
    return ngrams[selected], ratios[selected]


def _iter_text_chunks(batches: Batches) -> Iterator[pa.Array]:
    """Yield small chunks of texts to bound memory, since counting holds many n-grams per character."""
    return (
        b["text"][chunk]
        for b in batches
        for chunk in iter_text_slices(b["text"], SLICE_BYTES // 4)
    )


def _compute_document_frequencies(
    examples: DataFrame, orders: tuple[int, ...]
) -> DataFrame:
    """Compute the document frequency (``texts``) of each ``ngram``."""

    def count_ngrams(batches: Batches) -> Batches:
        for texts in _iter_text_chunks(batches):
            words = split_words(texts, _WORD_CHARACTERS)
            ngrams = Ngrams.joined(iter_character_ngrams(words.vocabulary, orders))
            encoded = pa.array(ngrams.hashes.view(np.int64)).dictionary_encode()
            _, ngram_indices = _get_distinct_text_features(
                words, ngrams.string, encoded.indices.to_numpy()
            )
            yield pa.record_batch(
                {"ngram": encoded.dictionary, "texts": np.bincount(ngram_indices)}
            )

    partial_counts = map_batches(examples, count_ngrams, "ngram long, texts long")
    return partial_counts.groupBy("ngram").agg(F.sum("texts").alias("texts"))


def _count_known_ngrams(
    examples: DataFrame, orders: tuple[int, ...], ngrams: np.ndarray
) -> np.ndarray:
    """Compute document frequencies for `ngrams`, pre-aggregating in each task before the shuffle."""

    def count_ngrams(batches: Batches) -> Batches:
        ngram_index = NgramIndex(ngrams)
        counts = np.zeros(len(ngrams), np.int64)
        for texts in _iter_text_chunks(batches):
            np.add.at(
                counts,
                _extract_feature_indices(texts, orders, ngram_index)
                .flatten()
                .to_numpy(),
                1,
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = map_batches(examples, count_ngrams, "place long, texts long")
    total_counts = (
        partial_counts.groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(
        total_counts["place"].to_numpy(), total_counts["texts"].to_numpy(), len(ngrams)
    )


def _extract_feature_indices(
    texts: pa.Array, orders: tuple[int, ...], known: NgramIndex
) -> pa.Array:
    """Return the indices of the `known` n-grams present in each text."""
    words = split_words(texts, _WORD_CHARACTERS)
    matches = map(known.find, iter_character_ngrams(words.vocabulary, orders))
    pairs = [
        distinct(vocab_indices << 32 | ngram_indices)
        for vocab_indices, ngram_indices in matches
    ]
    text_indices, feature_indices = _get_distinct_text_features(
        words, *np.divmod(np.concatenate(pairs), 1 << 32)
    )
    return to_list_array(
        feature_indices.astype(np.int32),
        np.bincount(text_indices, minlength=len(texts)),
    )


def _get_distinct_text_features(
    words: Words, vocab_indices: np.ndarray, feature_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (vocabulary entry, feature) index pairs into distinct (text, feature) index pairs."""
    features_per_entry = np.bincount(vocab_indices, minlength=len(words.vocabulary))
    features_per_word = features_per_entry[words.entry]
    features = feature_indices[
        concat_ranges(
            lengths_to_offsets(features_per_entry)[words.entry], features_per_word
        )
    ]
    pairs = distinct(np.repeat(words.text << 32, features_per_word) | features)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_scaled_matrix(
    feature_indices: pa.ListArray, ratios: np.ndarray
) -> SparseMatrix:
    rows = pc.list_parent_indices(feature_indices).to_numpy()
    columns = feature_indices.flatten().to_numpy().astype(np.int64)
    return SparseMatrix(
        rows, columns, ratios[columns], (len(feature_indices), len(ratios))
    )
