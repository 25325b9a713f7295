"""Language identification for texts that may mix several languages.

Each language is a distribution over hashed character n-grams, which gives every word a likelihood
in every language. A text is modelled as words drawn from a mixture of languages, with proportions
estimated by expectation-maximisation. Languages are added greedily as long as each improves the
log-likelihood by more than a penalty, similar to Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cadreflow.llm.arrays import iter_run_slices
from cadreflow.llm.ngrams import iter_character_ngrams, split_words
from cadreflow.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_texts,
    sanitize_text,
    iter_text_slices,
)

UNDETERMINED = "und"

_WORD_CHARACTERS = r"\pL\pM"

# Limit on model size (languages times buckets), since every task gets a copy.
_MAX_MODEL_CELLS = 1 << 24

# Probability mass reserved for unseen n-grams in each language.
_SMOOTHING_MASS = 0.01

# Cap a word's likelihood ratio between languages at e ** 10, since it may be a proper name.
_MAX_LOG_LIKELIHOOD_RATIO = 10.0

_EM_STEPS, _EM_TOLERANCE = 100, 1e-3

_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_RESULT_TYPE = pa.struct(
    [*_LANGUAGE_SHARE_TYPE, ("mixture", pa.list_(_LANGUAGE_SHARE_TYPE))]
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of 2 ** `bits` n-gram buckets for each of the `languages`."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    bits: int
    log_probabilities: np.ndarray

    def identify(self, text: Column | str = "text", penalty: float = 2.0) -> Column:
        """Return a struct of the primary ``lang``, its ``share`` of words and the full ``mixture``.

        The mixture lists languages by descending share, with ties broken by name. Each additional
        language must improve the log-likelihood by `penalty` times the log of the word count. Texts
        are never truncated. The result is ``und`` with share 0 if the text is null or has no
        letters, or if the model has no languages. No other column is read or changed.
        """
        # Each slice needs a likelihood per word and language, so more languages mean smaller slices.
        slice_bytes = 64 * SLICE_BYTES // max(16, len(self.languages))
        identify = partial(self._identify, penalty=penalty)
        return map_texts(text, identify, from_arrow_type(_RESULT_TYPE), slice_bytes)

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        if self.languages:
            words = split_words(texts, _WORD_CHARACTERS)
            log_likelihoods = self._log_likelihoods(words.vocabulary)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_pylist()
            for run in iter_run_slices(words.text):
                if has_letter[text_idx := words.text[run.start]]:
                    shares = infer_mixture(
                        log_likelihoods.take(words.entry[run], axis=1), penalty
                    )
                    ranked = sorted(
                        shares, key=lambda language: (-shares[language], language)
                    )
                    mixture = [
                        (self.languages[language], shares[language])
                        for language in ranked
                    ]
                    results[text_idx] = (*mixture[0], mixture)
        return pa.array(results, _RESULT_TYPE)

    def _log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return language-by-word log-likelihoods, relative to each word's most likely language."""
        sums = np.zeros((len(self.languages), len(words)))
        for ngrams in iter_character_ngrams(words, self.orders):
            word_starts = np.flatnonzero(np.diff(ngrams.string, prepend=-1))
            log_probs = self.log_probabilities.take(ngrams.buckets(self.bits), axis=1)
            sums[:, ngrams.string[word_starts]] += np.add.reduceat(
                log_probs, word_starts, axis=1
            )
        # Average over n-gram orders, since each order covers the same characters.
        averaged = sums / len(self.orders)
        return np.maximum(averaged - averaged.max(axis=0), -_MAX_LOG_LIKELIHOOD_RATIO)


def infer_mixture(log_likelihoods: np.ndarray, penalty: float) -> dict[int, float]:
    """Select languages from a language-by-word log-likelihood matrix and return their shares."""
    min_gain = penalty * np.log1p(log_likelihoods.shape[1])
    selected = [int(log_likelihoods.sum(axis=1).argmax())]
    shares = np.ones(1)
    word_scores = log_likelihoods[selected[0]]
    while True:
        # Try the language with the largest potential gain, summed over the words it fits better.
        gains = np.maximum(log_likelihoods - word_scores, 0).sum(axis=1)
        gains[selected] = -np.inf
        if gains.max() <= min_gain:
            break
        candidates = [*selected, int(gains.argmax())]
        new_shares, new_word_scores = _estimate_shares(
            np.exp(log_likelihoods[candidates])
        )
        if new_word_scores.sum() - word_scores.sum() <= min_gain:
            break
        selected = candidates
        shares = new_shares
        word_scores = new_word_scores
    return dict(zip(selected, shares.tolist()))


def _estimate_shares(likelihoods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the EM estimate of the mixture proportions and each word's log-likelihood."""
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_EM_STEPS):
        expected_counts = shares * (likelihoods @ (1 / (shares @ likelihoods)))
        previous_shares = shares
        shares = expected_counts / expected_counts.sum()
        if np.abs(shares - previous_shares).max() < _EM_TOLERANCE:
            break
    return shares, np.log(shares @ likelihoods)


def fit_languages(
    docs: DataFrame,
    *,
    lang: str = "lang",
    text: str = "text",
    orders: tuple[int, ...] = (1, 2, 3, 4),
    bits: int = 16,
) -> LanguageModel:
    """Fit a model on the n-gram counts of all `docs` with a non-null `lang`, including duplicates.

    Counts are pre-aggregated in each task, so a dominant language does not skew the shuffle.
    Languages with no words are omitted; empty input gives a model with no languages.
    """
    labelled_df = docs.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled_df = labelled_df.where("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() << bits > _MAX_MODEL_CELLS:
        raise ValueError(f"{bits} bits allow only {_MAX_MODEL_CELLS >> bits} languages")
    count_ngrams = partial(_count_ngrams, orders=orders, bits=bits)
    table = (
        map_batches(labelled_df, count_ngrams, "lang string, bucket long, count double")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = table["lang"].unique().sort()
    counts = np.zeros((len(languages), 1 << bits))
    indices = (
        pc.index_in(table["lang"], languages).to_numpy(),
        table["bucket"].to_numpy(),
    )
    counts[indices] = table["count"].to_numpy()
    discounted_probs = (
        (1 - _SMOOTHING_MASS) * counts / counts.sum(axis=1, keepdims=True)
    )
    log_probabilities = np.log(discounted_probs + _SMOOTHING_MASS / (1 << bits)).astype(
        np.float32
    )
    return LanguageModel(tuple(languages.to_pylist()), orders, bits, log_probabilities)


def _count_ngrams(batches: Batches, orders: tuple[int, ...], bits: int) -> Batches:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << bits))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts, 4 * SLICE_BYTES):
                words = split_words(texts[text_slice], _WORD_CHARACTERS)
                word_counts = np.bincount(words.entry)
                counts = totals[language.as_py()]
                for ngrams in iter_character_ngrams(words.vocabulary, orders):
                    counts += np.bincount(
                        ngrams.buckets(bits), word_counts[ngrams.string], len(counts)
                    )
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": buckets, "count": counts[buckets]}
        )
