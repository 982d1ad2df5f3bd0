"""Word shingle sets and an exact prefix filter for finding candidate pairs of similar sets.

A text's shingle set holds its distinct word n-grams, with ASCII letters lowercased. A text with
fewer than n words has its whole word sequence as its only shingle. A text with no words has an
empty set.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.llm import arrays
from orderloom.llm.batches import TokenizedWords
from orderloom.llm.blocks import (
    BYTES_PER_WORD,
    Block,
    Corpus,
    RecordLayout,
    map_shards,
    assign_shards,
)

BLOCK_SHINGLE_COUNTS = RecordLayout("uses", key=np.uint32, count=np.int32)
GLOBAL_SHINGLE_COUNTS = RecordLayout("totals", count=np.int64)


def shingle_set(text: bytes, length: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(length, len(words))))))


def hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the size of each set."""
    words = TokenizedWords.of(texts, lower=True)
    padded_sizes = np.where(words.per_text > 0, np.maximum(words.per_text, length), 0)
    padded = np.zeros(padded_sizes.sum(), np.uint64)
    padded[
        arrays.concat_ranges(arrays.sizes_to_offsets(padded_sizes)[:-1], words.per_text)
    ] = words.hashes()
    hashes = arrays.hash_windows(padded, length)[
        arrays.find_window_starts(padded_sizes, length)
    ]
    counts = np.maximum(padded_sizes - length + 1, 0)
    for text_hashes in np.split(hashes, counts.cumsum()):
        text_hashes.sort()
    text_idx = arrays.parent_indices(counts)
    breaks = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    distinct_idx, _ = arrays.runs_from_breaks(breaks, len(hashes))
    return hashes[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


def build_prefix_buckets(nodes: DataFrame, length: int, percent: int) -> DataFrame:
    """Bucket (`node`, `text`) rows so that any pair at least `percent` similar shares a bucket.

    Uses prefix filtering: with shingles sorted by ascending frequency, similar sets have a shingle
    in common in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). Each output row has a prefix shingle as `bucket`, the set's `size`, and the
    number of shingles from that one onward as `rest`.
    """
    corpus = Corpus.of(nodes, col("node"))
    shards = corpus.shards_for(corpus.text_bytes / BYTES_PER_WORD)
    global_counts = map_shards(
        _sum_shingle_counts,
        corpus.per_block(partial(_count_block_shingles, length, shards)),
    )
    schema = "bucket long, node long, size long, rest long"
    return corpus.per_block(
        partial(_select_prefixes, length, percent), global_counts, schema=schema
    )


def _count_block_shingles(
    length: int, shards: int, block: Block, _: pa.Table
) -> pa.Table:
    keys, counts = np.unique(hash_shingles(block.texts, length)[0], return_counts=True)
    return BLOCK_SHINGLE_COUNTS.pack(
        block.number, assign_shards(keys, shards), key=keys, count=counts
    )


def _sum_shingle_counts(shard: int, inbox: pa.Table) -> pa.Table:
    block_counts = BLOCK_SHINGLE_COUNTS.unpack(inbox)
    keys, key_idx = arrays.factorize(block_counts.key)
    return GLOBAL_SHINGLE_COUNTS.pack(
        shard,
        block_counts.sender,
        count=arrays.sum_by_group(key_idx, block_counts.count, len(keys))[key_idx],
    )


def _select_prefixes(
    length: int, percent: int, block: Block, inbox: pa.Table
) -> pa.Table:
    hashes, sizes = hash_shingles(block.texts, length)
    text_idx = arrays.parent_indices(sizes)
    global_counts = GLOBAL_SHINGLE_COUNTS.unpack(inbox).count[
        arrays.factorize(hashes)[1]
    ]
    rarest_first = np.lexsort((global_counts, text_idx))
    n_remaining = sizes.cumsum()[text_idx] - np.arange(len(hashes))
    selected = (100 * n_remaining >= percent * sizes[text_idx]) & (
        global_counts[rarest_first] > 1
    )
    return pa.table(
        {
            "bucket": hashes[rarest_first[selected]].view(np.int64),
            "node": block.extras.field("node").take(text_idx[selected]),
            "size": sizes[text_idx[selected]],
            "rest": n_remaining[selected],
        }
    )
