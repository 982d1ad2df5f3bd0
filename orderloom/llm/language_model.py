"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, ACL 2006).

Uses the Chinese restaurant process representation: each context word has a restaurant whose dishes
are the words that follow it. Each table is a customer of a shared parent restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep resamples the
context restaurants, sharded by bigram, then the parent, sharded by word. Only the parent's totals
are collected to the driver. Predictions are averaged over the samples from the final sweeps.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom.llm.arrays import factorize, sum_by_group
from orderloom.llm.bigram_counts import (
    BIGRAM_SOURCES,
    BIGRAM_COUNTS,
    VOCABULARY,
    WORD_IDS,
    ShardRouting,
    BlockTokens,
    count_bigrams,
    count_words,
    reply_to_source_blocks,
    get_word_shard,
)
from orderloom.llm.blocks import (
    Block,
    Corpus,
    RecordLayout,
    Records,
    map_shards,
    save_messages,
)
from orderloom.llm.frames import passthrough_struct
from orderloom.llm.seating import sample_table_counts, sample_keyed_gamma
from orderloom.sources.folders import create_scratch_folder, short_lived_folder

RESULT_SCHEMA = (
    "text string, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double"
)

# Per-word counts: customers and tables in its context restaurant, and its customers in the parent
# (one for each context table that serves the word).
WORD_COUNT_FIELDS = {
    "customers": np.int64,
    "tables": np.int64,
    "parent_customers": np.int64,
}
SEATING_COUNTS = RecordLayout("tallies", id=np.int64, **WORD_COUNT_FIELDS)
TOTALS = RecordLayout(
    "totals",
    tokens=np.int64,
    words=np.int64,
    customers=np.int64,
    tables=np.int64,
    mass=np.float64,
)
SCORES = RecordLayout("scores", log10=np.float32)


class PitmanYorPrior(NamedTuple):
    """Pitman-Yor hyperparameters: a discount in (0, 1) and a positive strength (concentration)."""

    discount: float
    strength: float

    def opening_weight(self, num_tables: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised probability of a new table, given the current table count."""
        return self.strength + self.discount * num_tables

    def predict(
        self, word_customers, word_tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return a word's predictive probability, given its probability under the parent."""
        new_table_weight = self.opening_weight(total_tables) * parent_prob
        existing_table_weight = word_customers - self.discount * word_tables
        return (existing_table_weight + new_table_weight) / (
            self.strength + total_customers
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    context_prior: PitmanYorPrior = PitmanYorPrior(0.8, 100.0),
    parent_prior: PitmanYorPrior = PitmanYorPrior(0.7, 10.0),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Train on the full text of rows where `held_out` is false or null, then score every row.

    Adds `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (training set
    size), `base_score` (log10 probability under an add-one unigram baseline), `score` (log10
    probability under the model) and `perplexity`.

    Null text is treated as empty and consists of only the end token. Duplicate rows each count in
    training, and identical texts get identical scores. With no training data, every token maps to
    the unknown word and both scores are 0. Sampling depends on `seed` and the number of shards.
    """
    if samples < 1 or not all(
        0 < d < 1 and s > 0 for d, s in (context_prior, parent_prior)
    ):
        raise ValueError(
            "a sample, discounts between 0 and 1 and positive strengths are needed"
        )
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    is_training = (~held_out.eqNullSafe(True)).alias("trains")
    corpus = Corpus.of(
        docs, passthrough_struct(docs.columns, result_schema.names), is_training
    )
    routing = ShardRouting.of(corpus)
    vocabulary = count_words(corpus, routing)
    scores_folder = create_scratch_folder(docs.sparkSession, "pair-scores")
    with short_lived_folder(docs.sparkSession, "sampler"):
        counts = count_bigrams(corpus, routing, vocabulary)
        sampler, states = _run_gibbs_sweeps(
            _GibbsSampler(context_prior, parent_prior, seed), counts, burn_in + samples
        )
        scores = map_shards(
            partial(sampler.predict, samples), counts, *states[-samples - 1 :]
        )
        scores = save_messages(scores, scores_folder)
    score_block = partial(_compute_document_scores, routing, sampler.totals[0])
    return corpus.per_document(score_block, result_schema, vocabulary, scores)


def _run_gibbs_sweeps(
    sampler: _GibbsSampler, counts: DataFrame, num_sweeps: int
) -> tuple[_GibbsSampler, list[DataFrame]]:
    """Initialise, then run `num_sweeps` sweeps. Return the sampler and each step's saved state."""
    bigram_counts = counts.filter(col("kind") != BIGRAM_SOURCES.kind)
    states = []
    for sweep in range(1 + num_sweeps):
        seating_counts = map_shards(
            sampler.reseat_contexts, bigram_counts, *states[-1:]
        )
        sweep_output = save_messages(
            map_shards(sampler.reseat_parent, seating_counts), "seating"
        )
        states.append(_state_layout(sweep).among(sweep_output))
        sampler = sampler._replace(
            totals=(*sampler.totals, TOTALS.add_up(sweep_output))
        )
    return sampler, states


def _state_layout(sweep: int) -> RecordLayout:
    """Return the layout of the global per-word counts that a sweep sends to each bigram shard."""
    return RecordLayout(f"state {sweep}", **WORD_COUNT_FIELDS, parent_tables=np.int64)


class _GibbsSampler(NamedTuple):
    """Gibbs sampler that tracks the parent's totals after each completed sweep.

    Sweep 0 initialises one table per dish. Sampling is deterministic given the seed, so task
    retries and the final prediction pass, which recomputes the seatings, get the same draws.
    """

    context: PitmanYorPrior
    parent: PitmanYorPrior
    seed: int
    totals: tuple[Records, ...] = ()

    def reseat_contexts(self, shard: int, inbox: pa.Table) -> pa.Table:
        word_ids = WORD_IDS.unpack(inbox).id
        bigrams = BIGRAM_COUNTS.unpack(inbox)
        tables = self._context_tables(len(self.totals), shard, inbox, word_ids, bigrams)
        return SEATING_COUNTS.pack(
            shard,
            get_word_shard(word_ids),
            id=word_ids,
            customers=sum_by_group(bigrams.context, bigrams.count, len(word_ids)),
            tables=sum_by_group(bigrams.context, tables, len(word_ids)),
            parent_customers=sum_by_group(bigrams.word, tables, len(word_ids)),
        )

    def reseat_parent(self, shard: int, inbox: pa.Table) -> pa.Table:
        sweep = len(self.totals)
        seating_counts = SEATING_COUNTS.unpack(inbox)
        word_ids, word_index = factorize(seating_counts.id)
        state = Records(
            **{
                name: sum_by_group(
                    word_index, getattr(seating_counts, name), len(word_ids)
                )
                for name in WORD_COUNT_FIELDS
            }
        )
        state.parent_tables = self._parent_tables(sweep, shard, state.parent_customers)
        masses = self._parent_masses(
            sweep, word_ids, state.parent_customers, state.parent_tables
        )
        totals = TOTALS.pack(
            shard,
            shard,
            tokens=[state.customers.sum()],
            words=[np.count_nonzero(state.parent_customers)],
            customers=[state.parent_customers.sum()],
            tables=[state.parent_tables.sum()],
            mass=[masses.sum()],
        )
        replies = {name: values[word_index] for name, values in vars(state).items()}
        return pa.concat_tables(
            [totals, _state_layout(sweep).pack(shard, seating_counts.sender, **replies)]
        )

    def predict(self, samples: int, shard: int, inbox: pa.Table) -> pa.Table:
        """Average bigram probabilities over the last `samples` sweeps and send to source blocks."""
        word_ids = WORD_IDS.unpack(inbox).id
        bigrams = BIGRAM_COUNTS.unpack(inbox)
        probability_sum = np.zeros(len(bigrams.count))
        for sweep in range(len(self.totals) - samples, len(self.totals)):
            state = _state_layout(sweep).unpack(inbox)
            totals = self.totals[sweep]
            parent_counts = (
                state.parent_customers,
                state.parent_tables,
                totals.customers,
                totals.tables,
            )
            probability_sum += self.context.predict(
                bigrams.count,
                self._context_tables(sweep, shard, inbox, word_ids, bigrams),
                state.customers[bigrams.context],
                state.tables[bigrams.context],
                self.parent.predict(*parent_counts, 1 / (totals.words + 1))[
                    bigrams.word
                ],
            )
        log10_prob = np.log10(probability_sum / samples)
        return reply_to_source_blocks(SCORES, shard, inbox, log10=log10_prob)

    def _context_tables(
        self,
        sweep: int,
        shard: int,
        inbox: pa.Table,
        word_ids: np.ndarray,
        bigrams: Records,
    ) -> np.ndarray:
        """Sample the parent distribution and per-context auxiliary variables, then table counts.

        A bigram seen once always has one table, so only repeated bigrams need sampling.
        """
        tables = np.minimum(bigrams.count, 1)
        repeated = (bigrams.count > 1).nonzero()[0]
        if not sweep:
            return tables
        state = _state_layout(sweep - 1).unpack(inbox)
        totals = self.totals[sweep - 1]
        words, word_index = factorize(bigrams.word[repeated])
        parent_counts = state.parent_customers[words], state.parent_tables[words]
        masses = self._parent_masses(sweep - 1, word_ids[words], *parent_counts)
        base_mass = self._random(sweep, 0).gamma(
            self.parent.opening_weight(totals.tables)
        )
        parent_probs = (masses + base_mass / (totals.words + 1)) / (
            totals.mass + base_mass
        )

        discount, (contexts, context_index) = self.context.discount, factorize(
            bigrams.context[repeated]
        )
        shapes = self.context.opening_weight(state.tables[contexts]) / discount
        auxiliary = sample_keyed_gamma(shapes, word_ids[contexts], self._key(sweep, 1))
        weights = discount * auxiliary[context_index] * parent_probs[word_index]
        rng = self._random(sweep, 2, shard)
        tables[repeated] = sample_table_counts(
            bigrams.count[repeated], weights, discount, rng
        )
        return tables

    def _parent_tables(
        self, sweep: int, shard: int, customers: np.ndarray
    ) -> np.ndarray:
        if not sweep:
            return np.minimum(customers, 1)
        (discount, strength), totals = self.parent, self.totals[sweep - 1]
        auxiliary = self._random(sweep, 3).gamma(strength / discount + totals.tables)
        weights = np.full(len(customers), discount * auxiliary / (totals.words + 1))
        return sample_table_counts(
            customers, weights, discount, self._random(sweep, 4, shard)
        )

    def _parent_masses(
        self,
        sweep: int,
        word_ids: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
    ) -> np.ndarray:
        """Sample the unnormalised Dirichlet weights of observed words in the parent."""
        return sample_keyed_gamma(
            customers - self.parent.discount * tables, word_ids, self._key(sweep, 5)
        )

    def _random(self, sweep: int, stream: int, shard: int = 0) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep, stream, shard])

    def _key(self, sweep: int, stream: int) -> int:
        return int(self._random(sweep, stream).integers(2**62))


def _compute_document_scores(
    routing: ShardRouting, totals: Records, block: Block, inbox: pa.Table
) -> dict:
    tokens = BlockTokens.of(block)
    num_rows = len(block.texts)
    *_, bigram_index = routing.pairs(tokens, inbox)
    word_counts = VOCABULARY.unpack(inbox).count
    unigram_log_probs = np.log10((word_counts + 1) / (totals.tokens + totals.words + 1))
    n_tokens = np.bincount(tokens.row_of)
    score = sum_by_group(
        tokens.row_of, SCORES.unpack(inbox).log10[bigram_index], num_rows
    )
    return {
        "text": block.texts.view(pa.string()),
        "held_out": ~np.asarray(block.extras.field("trains")),
        "n_tokens": n_tokens,
        "n_known": sum_by_group(tokens.row_of, word_counts[tokens.index] > 0, num_rows),
        "train_tokens": np.full(num_rows, totals.tokens),
        "base_score": sum_by_group(
            tokens.row_of, unigram_log_probs[tokens.index], num_rows
        ),
        "score": score,
        "perplexity": 10 ** (-score / n_tokens),
    }
