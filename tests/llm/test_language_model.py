"""Test the Gibbs sampler against exact enumeration, and check that model probabilities sum to one."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.llm import queries, seating
from orderloom.llm.bigram_counts import BIGRAM_SOURCES, BIGRAM_COUNTS, WORD_IDS
from orderloom.llm.blocks import Records
from orderloom.llm.language_model import (
    SCORES,
    TOTALS,
    PitmanYorPrior,
    _GibbsSampler,
    score_documents,
)
from tests.llm.brute_force import split_words
from tests.llm.corpora import documents, make_edge_case_rows


def enumerate_seatings(n_customers):
    """Yield the table sizes of every Chinese restaurant process seating of `n_customers` distinct customers."""
    if not n_customers:
        yield ()
        return
    for sizes in enumerate_seatings(n_customers - 1):
        yield (*sizes, 1)
        yield from (
            (*sizes[:n], size + 1, *sizes[n + 1 :]) for n, size in enumerate(sizes)
        )


def compute_table_count_weights(n_customers, discount):
    weights = Counter()
    for sizes in enumerate_seatings(n_customers):
        weights[len(sizes)] += math.prod(
            n - discount for size in sizes for n in range(1, size)
        )
    return weights


def drawn(n_customers, weight, discount, n_samples=20_000):
    counts_and_weights = np.full(n_samples, n_customers), np.full(n_samples, weight)
    return seating.sample_table_counts(
        *counts_and_weights, discount, np.random.default_rng(1)
    )


def test_sampled_table_counts_match_enumerated_distribution():
    weights = np.array(
        [
            compute_table_count_weights(6, 0.7)[n_tables] * 0.9**n_tables
            for n_tables in range(7)
        ]
    )
    frequencies = np.bincount(drawn(6, 0.9, 0.7)) / 20_000
    assert frequencies == pytest.approx(weights / weights.sum(), abs=0.01)


@pytest.mark.parametrize("weight", [0.001, 1.0, 10.0, 300.0, 1e5])
def test_approximate_sampling_for_large_counts_matches_exact_moments(
    monkeypatch, weight
):
    approximate = drawn(400, weight, 0.6)
    monkeypatch.setattr(seating, "MAX_TABULATED_CUSTOMERS", 400)
    exact = drawn(400, weight, 0.6)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.05)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.15, abs=0.02)


@pytest.mark.parametrize("shape", [0.0, 0.3, 50.0])
def test_keyed_gamma_has_expected_moments_and_is_deterministic_per_key(shape):
    keys = np.arange(100_000)
    samples = seating.sample_keyed_gamma(np.full(len(keys), shape), keys, seed=1)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.04)
    assert (
        seating.sample_keyed_gamma(np.array([shape]), keys[77:78], seed=1)
        == samples[77]
    )


def test_gibbs_sampler_converges_to_exact_posterior_predictive():
    """Use bigram counts for a two-word vocabulary. The base distribution also includes the unknown word."""
    context_prior = PitmanYorPrior(0.5, 1.0)
    parent_prior = PitmanYorPrior(0.5, 8.0)
    counts = np.array([[5, 1], [3, 0]])

    def compute_likelihood(prior, customers, tables):
        discount, strength = prior
        new_table_weight = math.prod(
            strength + discount * n for n in range(tables.sum())
        )
        seating_weight = math.prod(
            compute_table_count_weights(c, discount)[t]
            for c, t in zip(customers, tables)
        )
        return (
            new_table_weight
            * seating_weight
            / math.prod(strength + n for n in range(customers.sum()))
        )

    def enumerate_table_counts(customers):
        return map(np.array, product(*(range(min(c, 1), c + 1) for c in customers)))

    expected = np.zeros((2, 2))
    total_weight = 0.0
    for tables in (
        flat.reshape(2, 2) for flat in enumerate_table_counts(counts.ravel())
    ):
        parent_counts = tables.sum(axis=0)
        for parent_tables in enumerate_table_counts(parent_counts):
            weight = (
                compute_likelihood(parent_prior, parent_counts, parent_tables)
                / 3.0 ** parent_tables.sum()
            )
            weight *= math.prod(
                compute_likelihood(context_prior, *stats)
                for stats in zip(counts, tables)
            )
            parent_probs = parent_prior.predict(
                parent_counts,
                parent_tables,
                parent_counts.sum(),
                parent_tables.sum(),
                1 / 3,
            )
            context_totals = counts.sum(axis=1, keepdims=True), tables.sum(
                axis=1, keepdims=True
            )
            expected += weight * context_prior.predict(
                counts, tables, *context_totals, parent_probs
            )
            total_weight += weight

    bigram_counts = BIGRAM_COUNTS.pack(
        0, 0, context=[0, 0, 1, 1], word=[0, 1, 0, 1], count=counts.ravel()
    )
    bigram_sources = BIGRAM_SOURCES.pack(0, 0, block=[0] * 4, pair_step=[0, 1, 1, 1])
    shard = [WORD_IDS.pack(0, 0, id=[0, 1]), bigram_counts, bigram_sources]
    states = []
    sampler = _GibbsSampler(context_prior, parent_prior, seed=1, totals=())
    for _ in range(400):
        table_counts = sampler.reseat_contexts(0, pa.concat_tables(shard + states[-1:]))
        states.append(sampler.reseat_parent(0, table_counts))
        totals = {
            name: values[0] for name, values in vars(TOTALS.unpack(states[-1])).items()
        }
        sampler = sampler._replace(totals=(*sampler.totals, Records(**totals)))
    actual = (
        10
        ** SCORES.unpack(
            sampler.predict(390, 0, pa.concat_tables(shard + states))
        ).log10
    )
    assert actual == pytest.approx((expected / total_weight).ravel(), abs=0.01)


def test_base_scores_match_brute_force(spark, many_blocks):
    def tokenize(text):
        return [*split_words(text, lower=True), None]

    counts = Counter(
        token
        for i, text in make_edge_case_rows()
        if i not in (7, 8)
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    docs = documents(spark, make_edge_case_rows())
    for row in score_documents(
        docs, docs.doc_id.isin(7, 8), burn_in=0, samples=1
    ).collect():
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert row.held_out == (row.doc_id in (7, 8))
        assert row[3:6] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_probabilities_of_all_texts_sum_to_one(spark, many_blocks):
    rng = random.Random(1)
    train_rows = [
        (0, " ".join(rng.choices("aab", k=rng.randrange(3)))) for _ in range(2_000)
    ]
    enumerated_rows = [
        (1, " ".join(words)) for n in range(8) for words in product("ab?", repeat=n)
    ]
    scored_df = score_documents(
        documents(spark, train_rows + enumerated_rows), col("doc_id") == 1
    )
    [(total,)] = scored_df.filter("held_out").agg(F.sum(F.pow(10, "score"))).collect()
    assert total == pytest.approx(1, abs=0.001)


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b")]), lit(True), burn_in=0, samples=1
    )
    assert scored_df.select(
        "n_known", "train_tokens", "base_score", "score"
    ).first() == (0, 0, 0, 0)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, corpus_dir):
    held_out_df = queries.lm_scoring(spark, corpus_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0.97 * base_score < score < 0
