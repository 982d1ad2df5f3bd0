"""Deduplicate passages across the corpus by iteratively doubling the window length.

A window of words can only repeat if both of its halves do. All short windows are counted across the
corpus, then only the repeated ones are extended to twice their length, until the target length is
reached or no candidates remain. Windows are compared by hash. At intermediate levels a collision
only retains an extra candidate; the final level shards by one hash and compares a second 64-bit
hash within each shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom.llm import arrays
from orderloom.llm.batches import TokenizedWords, to_list_array, to_struct_array
from orderloom.llm.blocks import (
    BYTES_PER_WORD,
    Block,
    Corpus,
    RecordLayout,
    map_shards,
    save_messages,
    assign_shards,
)
from orderloom.llm.frames import passthrough_struct

RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, length: long>>"
MAX_DOC_ID = np.iinfo(np.int64).max

CANDIDATES = RecordLayout("candidates", start=np.int32)
WINDOW_OCCURRENCES = RecordLayout("sightings", key=np.uint32, twice=np.bool_)
REPEAT_FLAGS = RecordLayout("verdicts", repeated=np.bool_)
WINDOW_DOC_IDS = RecordLayout("claims", key=np.uint64, doc_id=np.int64)
FIRST_OCCURRENCE_FLAGS = RecordLayout("rulings", first=np.bool_)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shortest: int = 5
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs earlier in the corpus.

    Earlier means in a row with a smaller `doc_id`, or at a smaller offset in the same row. Rows
    with equal ids, such as duplicate rows, do not precede each other, and null ids sort last.
    Windows are matched against the original input. Doubling starts from at most `shortest` words,
    which affects performance only.

    `text` is replaced by the remaining words joined with single spaces, and is empty for a null
    text. `n_words` and `n_removed` count input words, and `spans` lists the removed ranges as
    zero-based word offsets and lengths.
    """
    if min(window, shortest) < 1:
        raise ValueError("a window needs at least one word")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    corpus = Corpus.of(
        docs, passthrough_struct(docs.columns, result_schema.names), doc_id
    )
    shards = corpus.shards_for(corpus.text_bytes / BYTES_PER_WORD)
    lengths = doubling_lengths(window, shortest)

    candidates = []
    for length, next_length in zip(lengths, lengths[1:]):
        level = _DoublingLevel(length, shards, is_first=not candidates)
        repeat_flags = map_shards(
            _flag_repeated_windows, corpus.per_block(level.sightings, *candidates)
        )
        extended = corpus.per_block(
            partial(level.extend, next_length), repeat_flags, *candidates
        )
        candidates = [save_messages(extended, "candidates")]
        if candidates[0].isEmpty():
            return corpus.per_document(
                _DoublingLevel(window, shards, False).cut, result_schema, *candidates
            )

    level = _DoublingLevel(window, shards, is_first=not candidates)
    first_occurrence_flags = map_shards(
        _flag_first_occurrences, corpus.per_block(level.claims, *candidates)
    )
    return corpus.per_document(
        level.cut, result_schema, first_occurrence_flags, *candidates
    )


def doubling_lengths(window: int, shortest: int) -> list[int]:
    """Return ascending window lengths up to `window`, each at most twice the previous one."""
    if window <= shortest:
        return [window]
    return [*doubling_lengths((window + 1) // 2, shortest), window]


class _DoublingLevel:
    """Per-block operations on the candidate windows of one length."""

    def __init__(self, length: int, shards: int, is_first: bool):
        self.length = length
        self.shards = shards
        self.is_first = is_first

    def sightings(self, block: Block, inbox: pa.Table) -> pa.Table:
        _, keys, key_idx = self._windows(TokenizedWords.of(block.texts), inbox)
        repeated_in_block = np.bincount(key_idx) > 1
        return WINDOW_OCCURRENCES.pack(
            block.number,
            assign_shards(keys, self.shards),
            key=keys,
            twice=repeated_in_block,
        )

    def extend(self, next_length: int, block: Block, inbox: pa.Table) -> pa.Table:
        """Return the windows of `next_length` words that begin and end with a repeated window."""
        words = TokenizedWords.of(block.texts)
        starts, _, key_idx = self._windows(words, inbox)
        repeated = np.zeros(len(words.starts), bool)
        repeated[starts] = REPEAT_FLAGS.unpack(inbox).repeated[key_idx]
        starts = arrays.find_window_starts(words.per_text, next_length)
        is_candidate = repeated[starts] & repeated[starts + next_length - self.length]
        return CANDIDATES.pack(block.number, block.number, start=starts[is_candidate])

    def claims(self, block: Block, inbox: pa.Table) -> pa.Table:
        """Return the minimum `doc_id` for each distinct candidate window in the block."""
        words = TokenizedWords.of(block.texts)
        starts, keys, key_idx = self._windows(words, inbox)
        secondary_keys = np.empty_like(keys)
        secondary_keys[key_idx] = arrays.hash_windows(
            words.hashes(), self.length, seed=1
        )[starts]
        doc_ids = _get_doc_ids(block)[arrays.parent_indices(words.per_text)[starts]]
        min_doc_ids = arrays.min_by_group(key_idx, doc_ids, len(keys))
        return WINDOW_DOC_IDS.pack(
            block.number,
            assign_shards(keys, self.shards),
            key=secondary_keys,
            doc_id=min_doc_ids,
        )

    def cut(self, block: Block, inbox: pa.Table) -> dict:
        words = TokenizedWords.of(block.texts)
        row_idx = arrays.parent_indices(words.per_text)
        n_rows = len(block.texts)
        starts, keys, key_idx = self._windows(words, inbox)
        doc_ids = _get_doc_ids(block)[row_idx[starts]]
        is_first = np.zeros(len(starts), bool)
        is_first[
            np.unique(key_idx * n_rows + row_idx[starts], return_index=True)[1]
        ] = True
        is_first &= doc_ids == arrays.min_by_group(key_idx, doc_ids, len(keys))[key_idx]
        is_first &= FIRST_OCCURRENCE_FLAGS.unpack(inbox).first[key_idx]

        removed = arrays.coverage_mask(starts[~is_first], self.length, len(row_idx))
        span_rows, span_starts, span_sizes = arrays.find_true_runs(
            removed, words.per_text
        )
        n_removed = arrays.sum_by_group(span_rows, span_sizes, n_rows)
        kept_words = to_list_array(
            words.take((~removed).nonzero()[0]), words.per_text - n_removed
        )
        spans = to_struct_array(start=span_starts, length=span_sizes)
        return {
            "text": pc.binary_join(kept_words, b" ").view(pa.string()),
            "n_words": words.per_text,
            "n_removed": n_removed,
            "spans": to_list_array(spans, np.bincount(span_rows, minlength=n_rows)),
        }

    def _windows(
        self, words: TokenizedWords, inbox: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidates' start offsets, distinct hashes, and indices into those hashes."""
        if self.is_first:
            starts = arrays.find_window_starts(words.per_text, self.length)
        else:
            starts = CANDIDATES.unpack(inbox).start
        return starts, *arrays.factorize(
            arrays.hash_windows(words.hashes(), self.length)[starts]
        )


def _get_doc_ids(block: Block) -> np.ndarray:
    return block.extras.field("doc_id").fill_null(MAX_DOC_ID).to_numpy()


def _flag_repeated_windows(shard: int, inbox: pa.Table) -> pa.Table:
    occurrences = WINDOW_OCCURRENCES.unpack(inbox)
    _, key_idx = arrays.factorize(occurrences.key)
    in_multiple_blocks = np.bincount(key_idx) > 1
    return REPEAT_FLAGS.pack(
        shard,
        occurrences.sender,
        repeated=occurrences.twice | in_multiple_blocks[key_idx],
    )


def _flag_first_occurrences(shard: int, inbox: pa.Table) -> pa.Table:
    occurrences = WINDOW_DOC_IDS.unpack(inbox)
    keys, key_idx = arrays.factorize(occurrences.key)
    min_doc_ids = arrays.min_by_group(key_idx, occurrences.doc_id, len(keys))
    return FIRST_OCCURRENCE_FLAGS.pack(
        shard, occurrences.sender, first=occurrences.doc_id == min_doc_ids[key_idx]
    )
