"""Compute sharded word and bigram counts for a corpus, and look up values by bigram.

Each text is tokenized into its words, with ASCII letters lowercased, followed by an end token. The
end token also serves as the context of the first word. Words are identified by a 64-bit hash and
assigned integer ids to keep bigram records compact.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm import arrays
from orderloom.llm.batches import TokenizedWords
from orderloom.llm.blocks import (
    BYTES_PER_WORD,
    Block,
    Corpus,
    RecordLayout,
    map_shards,
    save_messages,
    assign_shards,
)

END_KEY = 0
# Skew limit: the largest fraction of a shard's average load that one word may contribute.
MAX_WORD_LOAD = 0.01

BLOCK_WORD_COUNTS = RecordLayout("word uses", key=np.uint64, count=np.int32)
BLOCK_BIGRAM_COUNTS = RecordLayout(
    "pair uses", context=np.int64, word=np.int64, count=np.int32
)
# Per block: the id of each of its words and that word's count across all training texts.
VOCABULARY = RecordLayout("vocabulary", id=np.int64, count=np.int64)
# Per shard: its word ids, its bigrams as indices into those ids, and each bigram's source blocks.
WORD_IDS = RecordLayout("words", id=np.int64)
BIGRAM_COUNTS = RecordLayout("pairs", context=np.int32, word=np.int32, count=np.int64)
BIGRAM_SOURCES = RecordLayout("holders", block=np.int64, pair_step=np.int32)


class BlockTokens(NamedTuple):
    """A block's tokens: sorted distinct hashes, plus each token's hash index and source row."""

    keys: np.ndarray
    index: np.ndarray
    row_of: np.ndarray
    trains: np.ndarray

    @classmethod
    def of(cls, block: Block) -> BlockTokens:
        words = TokenizedWords.of(block.texts, lower=True)
        keys, key_indices = arrays.factorize(
            np.insert(words.hashes(), words.per_text.cumsum(), END_KEY)
        )
        row_indices = arrays.parent_indices(words.per_text + 1)
        return cls(
            keys,
            key_indices,
            row_indices,
            np.asarray(block.extras.field("trains"))[row_indices],
        )


class ShardRouting(NamedTuple):
    """Shard counts for words and bigrams, and the count above which a word is frequent."""

    word_shards: int
    pair_shards: int
    frequent: float

    @classmethod
    def of(cls, corpus: Corpus) -> ShardRouting:
        estimated_tokens = corpus.text_bytes / BYTES_PER_WORD
        shards = corpus.shards_for(estimated_tokens)
        return cls(
            corpus.shards_for(estimated_tokens / 3),
            shards,
            MAX_WORD_LOAD * estimated_tokens / shards,
        )

    def pairs(self, tokens: BlockTokens, inbox: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each distinct bigram's shard, context and word, and each token's bigram index.

        Bigrams are partitioned by their rarer word, so few words are replicated across many shards.
        A bigram of two frequent words is partitioned by both words to avoid skew.
        """
        vocabulary = VOCABULARY.unpack(inbox)
        vocab_size = len(tokens.keys)
        bigrams, bigram_indices = arrays.factorize(
            np.roll(tokens.index, 1) * vocab_size + tokens.index
        )
        context, word = np.divmod(bigrams, vocab_size)
        rarer_word = np.where(
            vocabulary.count[context] <= vocabulary.count[word], context, word
        )
        context = vocabulary.id[context]
        word = vocabulary.id[word]
        composite_key = arrays.splitmix64(context).view(np.int64) ^ word
        shard_key = np.where(
            vocabulary.count[rarer_word] > self.frequent,
            composite_key,
            vocabulary.id[rarer_word],
        )
        shards = assign_shards(arrays.splitmix64(shard_key), self.pair_shards)
        order = arrays.stable_argsort(shards)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return shards[order], context[order], word[order], inverse_order[bigram_indices]


def get_word_shard(word_ids: np.ndarray) -> np.ndarray:
    """Return the shard that assigned each word id."""
    return word_ids >> 32


def count_words(corpus: Corpus, routing: ShardRouting) -> DataFrame:
    """Build each block's `VOCABULARY`. The corpus's extra `trains` field flags training texts."""
    block_counts = corpus.per_block(partial(_count_block_words, routing.word_shards))
    return save_messages(map_shards(_assign_word_ids, block_counts), "vocabulary")


def count_bigrams(
    corpus: Corpus, routing: ShardRouting, vocabulary_df: DataFrame
) -> DataFrame:
    """Build each shard's `WORD_IDS`, `BIGRAM_COUNTS` and `BIGRAM_SOURCES`.

    Bigrams that occur in no training text have a count of 0.
    """
    block_counts = corpus.per_block(
        partial(_count_block_bigrams, routing), vocabulary_df
    )
    return save_messages(map_shards(_merge_bigram_counts, block_counts), "word-pairs")


def reply_to_source_blocks(
    reply_layout: RecordLayout, shard: int, inbox: pa.Table, **bigram_values: np.ndarray
) -> pa.Table:
    """Send each source block the values for its bigrams, in `ShardRouting.pairs` order."""
    sources = BIGRAM_SOURCES.unpack(inbox)
    bigram_indices = sources.pair_step.cumsum()
    return reply_layout.pack(
        shard,
        sources.block,
        **{name: bigram_values[name][bigram_indices] for name in bigram_values},
    )


def _count_block_words(shards: int, block: Block, _: pa.Table) -> pa.Table:
    tokens = BlockTokens.of(block)
    counts = np.bincount(tokens.index[tokens.trains], minlength=len(tokens.keys))
    target_shards = assign_shards(tokens.keys, shards)
    return BLOCK_WORD_COUNTS.pack(
        block.number, target_shards, key=tokens.keys, count=counts
    )


def _assign_word_ids(shard: int, inbox: pa.Table) -> pa.Table:
    block_counts = BLOCK_WORD_COUNTS.unpack(inbox)
    keys, key_indices = arrays.factorize(block_counts.key)
    counts = arrays.sum_by_group(key_indices, block_counts.count, len(keys))
    return VOCABULARY.pack(
        shard,
        block_counts.sender,
        id=(shard << 32) | key_indices,
        count=counts[key_indices],
    )


def _count_block_bigrams(
    routing: ShardRouting, block: Block, inbox: pa.Table
) -> pa.Table:
    tokens = BlockTokens.of(block)
    shards, context, word, bigram_indices = routing.pairs(tokens, inbox)
    counts = np.bincount(bigram_indices[tokens.trains], minlength=len(shards))
    return BLOCK_BIGRAM_COUNTS.pack(
        block.number, shards, context=context, word=word, count=counts
    )


def _merge_bigram_counts(shard: int, inbox: pa.Table) -> pa.Table:
    block_counts = BLOCK_BIGRAM_COUNTS.unpack(inbox)
    word_ids, word_indices = arrays.factorize(
        np.concatenate([block_counts.context, block_counts.word])
    )
    context, word = word_indices.reshape(2, -1)
    bigrams, bigram_indices = arrays.factorize(context * len(word_ids) + word)
    context, word = np.divmod(bigrams, len(word_ids))
    counts = arrays.sum_by_group(bigram_indices, block_counts.count, len(bigrams))
    return pa.concat_tables(
        [
            WORD_IDS.pack(shard, shard, id=word_ids),
            BIGRAM_COUNTS.pack(shard, shard, context=context, word=word, count=counts),
            BIGRAM_SOURCES.pack(
                shard,
                shard,
                block=block_counts.sender,
                pair_step=np.diff(bigram_indices, prepend=0),
            ),
        ]
    )
