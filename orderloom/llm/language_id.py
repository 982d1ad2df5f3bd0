"""Language identification for multilingual documents.

A document is modelled as a sequence of short monolingual segments. Byte n-grams give each segment
a likelihood per language, expectation-maximisation (EM) estimates the mixture weights, and the set
of languages with the highest penalised likelihood is selected. See Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from orderloom.llm import arrays
from orderloom.llm.batches import (
    SLICE_BYTES,
    TokenizedWords,
    flatten_bytes,
    to_list_array,
    make_sliced_udf,
    slices,
    to_struct_array,
)
from orderloom.llm.frames import text_or_empty, expand_struct

RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
# Each language takes 1 MB, so this caps the size of the model that Spark ships to every task.
MAX_LANGUAGES = 256
SMOOTHING_WEIGHT = 0.01
SEGMENT_WORDS = 4
# Floor the likelihood so no segment rules out a language: names and loanwords occur in all of them.
MIN_LIKELIHOOD = 1e-4
EM_ITERATIONS = 10


class LanguageModel(NamedTuple):
    """Log probabilities by n-gram hash bucket (rows) and language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray


class _NormalizedWords(NamedTuple):
    """Lowercased, space-padded words with non-letters removed. Letterless words are not indexed."""

    distinct: pa.StringArray
    index: np.ndarray
    per_text: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from n-gram counts per `lang`, ignoring rows with no text or no `lang`."""
    labelled = docs.filter("lang IS NOT NULL").select(
        _valid_utf8_text(), col("lang").cast("string")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, grams double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )

    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32)
    indices = (
        totals["bucket"].to_numpy(),
        pc.index_in(totals["lang"], languages).to_numpy(),
    )
    counts[indices] = totals["grams"].to_numpy()
    counts *= (1 - SMOOTHING_WEIGHT) / counts.sum(axis=0, dtype=np.float64)
    return LanguageModel(
        languages.to_pylist(), np.log(counts + SMOOTHING_WEIGHT / len(counts))
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_per_document: int = 4,
    penalty: float = 1.0,
) -> DataFrame:
    """Add the `languages` detected in each full text, sorted by descending share.

    `lang_pred` is the top language, with ties broken by name, and `score` is its share. Each
    language must improve the log likelihood of n segments by `penalty` * (1 + ln n). Texts that are
    null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    """

    def identify_batch(texts: pa.Array) -> pa.Array:
        labels = pa.array([*model.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        words = _normalize_words(texts)
        if len(words.index) and model.languages:
            likelihoods, segment_counts = _compute_segment_likelihoods(
                words, model.log_probabilities
            )
            best_shares = select_mixtures(
                likelihoods, segment_counts, max_per_document, penalty
            )
            shares[words.per_text > 0, :-1] = best_shares.T
        order = (-shares).argsort(axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        is_present = shares > 0
        mixture = to_struct_array(
            lang=labels.take(order[is_present]), share=shares[is_present]
        )
        return to_struct_array(
            lang_pred=labels.take(
                np.where(is_present[:, 0], order[:, 0], len(labels) - 1)
            ),
            score=shares[:, 0],
            languages=to_list_array(mixture, is_present.sum(axis=1)),
        )

    max_slice_bytes = SLICE_BYTES // (1 + len(model.languages) // 8)
    return expand_struct(
        docs,
        make_sliced_udf(identify_batch, RESULT_SCHEMA, max_slice_bytes)(
            _valid_utf8_text()
        ),
    )


def select_mixtures(
    likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    max_languages: int,
    penalty: float,
) -> np.ndarray:
    """Return shares (language x document) given likelihoods (language x segment).

    Uses backward elimination: drop the language with the smallest share and refit until one
    remains, then select the fit with the highest penalised log likelihood.
    """
    num_languages = len(likelihoods)
    shares, _ = _fit_mixture_weights(
        likelihoods,
        segment_counts,
        np.ones((num_languages, len(segment_counts)), np.float32),
    )
    best_shares = shares.copy()
    best_score = np.full(len(segment_counts), -np.inf)
    for mixture_size in range(min(num_languages, max_languages), 0, -1):
        ranks = (-shares).argsort(axis=0, kind="stable").argsort(axis=0)
        shares, log_likelihood = _fit_mixture_weights(
            likelihoods, segment_counts, shares * (ranks < mixture_size)
        )
        score = log_likelihood - mixture_size * penalty * (1 + np.log(segment_counts))
        is_better = score >= best_score
        best_shares[:, is_better], best_score[is_better] = (
            shares[:, is_better],
            score[is_better],
        )
    return best_shares / best_shares.sum(axis=0, dtype=np.float64)


def _fit_mixture_weights(
    likelihoods: np.ndarray, segment_counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM, vectorised over all documents. Shares initialised to 0 stay 0."""
    doc_offsets = arrays.sizes_to_offsets(segment_counts)[:-1]
    for _ in range(EM_ITERATIONS):
        responsibility = shares.repeat(segment_counts, axis=1)
        responsibility *= likelihoods
        marginal = responsibility.sum(axis=0)
        responsibility /= marginal
        shares = np.add.reduceat(
            responsibility, doc_offsets, axis=1
        ) / segment_counts.astype(np.float32)
    return shares, np.add.reduceat(np.log(marginal), doc_offsets, dtype=np.float64)


def _compute_segment_likelihoods(
    words: _NormalizedWords, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return likelihoods relative to each segment's max, and segment counts for non-empty texts."""
    data, sizes = flatten_bytes(words.distinct)
    byte_scores = sum(
        log_probabilities.take(buckets, axis=0) for buckets in _hash_ngrams(data, sizes)
    )
    word_scores = np.add.reduceat(byte_scores, arrays.sizes_to_offsets(sizes)[:-1]) / (
        MAX_NGRAM_LENGTH - 1
    )

    word_counts = words.per_text[words.per_text > 0]
    segment_counts = -(-word_counts // SEGMENT_WORDS)
    segment_offsets = arrays.sizes_to_offsets(word_counts)[:-1].repeat(segment_counts)
    segment_offsets += SEGMENT_WORDS * arrays.concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    log_likelihoods = np.add.reduceat(
        word_scores.take(words.index, axis=0), segment_offsets
    ).T.copy()
    return (
        np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0)).clip(
                float(np.log(MIN_LIKELIHOOD))
            )
        ),
        segment_counts,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS))
    for batch in batches:
        for offset, length in slices(batch["text"], SLICE_BYTES):
            texts, langs = batch.slice(offset, length).columns
            for lang in langs.unique():
                words = _normalize_words(texts.filter(pc.equal(langs, lang)))
                data, sizes = flatten_bytes(words.distinct)
                frequencies = (
                    np.bincount(words.index, minlength=len(sizes))
                    .astype(float)
                    .repeat(sizes)
                )
                for buckets in _hash_ngrams(data, sizes):
                    counts[lang.as_py()] += np.bincount(
                        buckets, frequencies, 1 << BUCKET_BITS
                    )
    for lang, ngram_counts in counts.items():
        nonzero_buckets = ngram_counts[1:].nonzero()[0] + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "grams": ngram_counts[nonzero_buckets],
            }
        )


def _hash_ngrams(data: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For each n >= 2, yield the n-gram's bucket at every byte; 0 if it crosses a word boundary."""
    bytes_remaining = sizes.cumsum().repeat(sizes) - np.arange(len(data))
    ngrams = data.astype(np.uint32)
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        ngrams = (ngrams << 8) | np.roll(data, 1 - length)
        yield ((ngrams * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)) * (
            bytes_remaining >= length
        )


def _normalize_words(texts: pa.Array) -> _NormalizedWords:
    words = TokenizedWords.of(texts)
    unique_hashes, index = arrays.factorize(words.hashes())
    distinct = words.take(
        arrays.min_by_group(index, np.arange(len(index)), len(unique_hashes))
    )
    letters = pc.replace_substring_regex(distinct.view(pa.string()), r"\PL+", "")
    has_letters = (pc.binary_length(letters).to_numpy() > 0)[index]
    words_per_text = np.diff(
        arrays.sizes_to_offsets(has_letters)[arrays.sizes_to_offsets(words.per_text)]
    )
    padded = pc.binary_join_element_wise("", pc.utf8_lower(letters), "", " ")
    return _NormalizedWords(padded, index[has_letters], words_per_text)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")
