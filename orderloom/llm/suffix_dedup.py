"""Remove byte strings that occur more than once in the corpus, using suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so windows are partitioned into
buckets (the `home` column) such that equal windows are co-located:

1. A window's anchor is its minimizer, the fixed-length substring with the smallest hash. Its bucket
   is the kilobyte of the corpus in which that anchor first occurs. Equal windows share a bucket,
   and a window whose anchor occurs only once is unique.
2. A hot anchor would skew its bucket, so each of its windows is used as its own anchor instead.
3. Adjacent windows with the same bucket are shuffled as one text segment (the `piece` column).
   Identical segments are deduplicated and sent once, with their copy count.
4. A suffix array is built over each bucket's segments, in which equal windows are adjacent.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from orderloom.llm import arrays
from orderloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    to_struct_array,
)
from orderloom.llm.blocks import (
    Block,
    Corpus,
    RecordLayout,
    map_shards,
    save_messages,
    assign_shards,
)
from orderloom.llm.frames import passthrough_struct, materialize
from orderloom.llm.suffix_array import TERMINATOR, build_suffix_arrays

RESULT_SCHEMA = (
    "text string, kept_bytes binary, n_bytes long, n_removed long, "
    "spans array<struct<start: long, length: long>>"
)
RUN_SCHEMA = "receiver long, start long, windows long"

ANCHOR_BYTES = 32
BUCKET_BYTES = 1_024
MAX_PIECE_WINDOWS = 2 * BUCKET_BYTES
MAX_ANCHOR_FREQUENCY = 16
HASH_BATCH_SIZE = 1 << 15
SORT_BATCH_BYTES = 1 << 20
COMPARE_BATCH_SIZE = 1 << 19
UNIQUE, CROWDED = -1, -2

RUNS = RecordLayout("runs", start=np.int32, windows=np.int32, anchor=np.int32)
KEY_COUNTS = RecordLayout("uses", key=np.uint32, count=np.int32, cell=np.int32)
ANCHOR_BUCKETS = RecordLayout("anchor homes", home=np.int64)
WINDOW_BUCKETS = RecordLayout("window homes", home=np.int64)


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every sequence of `window` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Windows
    are matched against the original input and never cross text boundaries. Ids are ignored, so
    repeated rows count as duplicates of each other. A text shorter than the window is unchanged,
    and a null text becomes empty.

    `kept_bytes` holds the exact remaining bytes. `text` is replaced by the same content, minus any
    partial characters at span boundaries. `n_bytes` and `n_removed` count input bytes, and `spans`
    lists the maximal removed ranges as zero-based byte offsets and lengths.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    corpus = Corpus.of(docs, passthrough_struct(docs.columns, result_schema.names))
    segments = materialize(bucket_candidate_runs(corpus, window), "pieces")
    distinct_segments = segments.groupBy("home", "piece").agg(
        count("*").alias("copies"),
        *(F.min(name).alias(name) for name in ("receiver", "start")),
    )
    by_bucket = distinct_segments.repartition("home").sortWithinPartitions("home")
    unique_runs = by_bucket.mapInArrow(
        partial(_find_unique_windows, window), RUN_SCHEMA
    )
    return corpus.per_document(
        partial(_remove_duplicate_spans, window),
        result_schema,
        segments.select("receiver", "start", "windows", lit(False).alias("single")),
        unique_runs.withColumn("single", lit(True)),
    )


def bucket_candidate_runs(corpus: Corpus, window: int) -> DataFrame:
    """Return runs of windows that may repeat, with block, start, window count, bucket and text."""
    shards = corpus.shards_for(
        2 * corpus.text_bytes / (max(window - ANCHOR_BYTES, 0) + 2)
    )
    anchor_messages = save_messages(
        corpus.per_block(partial(_count_anchors, window, shards)), "anchors"
    )
    buckets = map_shards(
        partial(_assign_buckets, ANCHOR_BUCKETS, MAX_ANCHOR_FREQUENCY),
        KEY_COUNTS.among(anchor_messages),
    )
    anchor_inputs = RUNS.among(anchor_messages), save_messages(buckets, "homes")

    shards = corpus.shards_for(corpus.text_bytes / 2)
    window_counts = corpus.per_block(
        partial(_count_hot_anchor_windows, window, shards), *anchor_inputs
    )
    buckets = map_shards(
        partial(_assign_buckets, WINDOW_BUCKETS, np.inf), window_counts
    )
    schema = f"{RUN_SCHEMA}, home long, piece binary"
    return corpus.per_block(
        partial(_extract_candidate_runs, window), *anchor_inputs, buckets, schema=schema
    )


def _count_anchors(window: int, shards: int, block: Block, _: pa.Table) -> pa.Table:
    """Emit runs of windows that share an anchor to this block, and anchor counts to the shards."""
    data, sizes = flatten_bytes(block.texts)
    is_window_start = arrays.coverage_mask(
        arrays.sizes_to_offsets(sizes)[:-1],
        np.maximum(sizes - window + 1, 0),
        len(data),
    )
    batch_results = []
    for offset in range(0, len(data) + 1, HASH_BATCH_SIZE):
        hashes, anchors = _select_anchors(
            data[offset : offset + HASH_BATCH_SIZE + window - 1], window
        )
        valid = is_window_start[offset : offset + len(anchors)]
        starts, counts = arrays.find_equal_runs(np.where(valid, anchors, -1))
        starts, counts = starts[valid[starts]], counts[valid[starts]]
        batch_results.append((offset + starts, counts, hashes[anchors[starts]]))
    starts, counts, hashes = map(np.concatenate, zip(*batch_results))
    keys, key_idx = arrays.factorize(arrays.splitmix64(hashes))
    runs = RUNS.pack(
        block.number, block.number, start=starts, windows=counts, anchor=key_idx
    )
    return pa.concat_tables(
        [runs, _pack_key_counts(block, shards, starts, keys, key_idx)]
    )


def _select_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all candidate anchor hashes and the offset of each window's leftmost minimum."""
    anchor_size = min(ANCHOR_BYTES, window)
    hashes = arrays.hash_windows(data, anchor_size)
    minima = ((hashes >> 33 << 32) | np.arange(len(hashes), dtype=np.uint64)).view(
        np.int64
    )
    n_candidates = window - anchor_size + 1
    n_compared = 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        minima = np.minimum(minima[:-step], minima[step:])
        n_compared = n_compared + step
    return hashes, minima & 0xFFFFFFFF


def _pack_key_counts(
    block: Block, shards: int, starts: np.ndarray, keys: np.ndarray, key_idx: np.ndarray
) -> pa.Table:
    local_buckets = arrays.min_by_group(key_idx, starts, len(keys)) // BUCKET_BYTES
    counts = np.bincount(key_idx)
    return KEY_COUNTS.pack(
        block.number,
        assign_shards(keys, shards),
        key=keys,
        count=counts,
        cell=local_buckets,
    )


def _assign_buckets(
    reply: RecordLayout, max_uses: float, shard: int, inbox: pa.Table
) -> pa.Table:
    key_counts = KEY_COUNTS.unpack(inbox)
    _, first_idx, key_idx = np.unique(
        key_counts.key, return_index=True, return_inverse=True
    )
    totals = arrays.sum_by_group(key_idx, key_counts.count, len(first_idx))
    buckets = (arrays.splitmix64(key_counts.sender[first_idx]) >> 24).astype(
        np.int64
    ) + key_counts.cell[first_idx]
    buckets = np.select([totals == 1, totals > max_uses], [UNIQUE, CROWDED], buckets)
    return reply.pack(shard, key_counts.sender, home=buckets[key_idx])


def _find_hot_anchor_windows(
    window: int, block: Block, inbox: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offsets, distinct hashes and hash indices of windows with a hot anchor."""
    data, _ = flatten_bytes(block.texts)
    runs = RUNS.unpack(inbox)
    is_hot = ANCHOR_BUCKETS.unpack(inbox).home[runs.anchor] == CROWDED
    run_starts = runs.start[is_hot]
    counts = runs.windows[is_hot]
    covered_idx = arrays.coverage_mask(
        run_starts, counts + window - 1, len(data)
    ).nonzero()[0]
    hashes = arrays.hash_windows(data[covered_idx], window)
    hashes = hashes[arrays.concat_ranges(covered_idx.searchsorted(run_starts), counts)]
    return arrays.concat_ranges(run_starts, counts), *arrays.factorize(hashes)


def _count_hot_anchor_windows(
    window: int, shards: int, block: Block, inbox: pa.Table
) -> pa.Table:
    return _pack_key_counts(
        block, shards, *_find_hot_anchor_windows(window, block, inbox)
    )


def _extract_candidate_runs(window: int, block: Block, inbox: pa.Table) -> pa.Table:
    data, _ = flatten_bytes(block.texts)
    runs = RUNS.unpack(inbox)
    buckets = ANCHOR_BUCKETS.unpack(inbox).home[runs.anchor]
    has_bucket = buckets >= 0
    window_buckets = np.full(len(data), UNIQUE)
    counts = runs.windows[has_bucket]
    window_buckets[arrays.concat_ranges(runs.start[has_bucket], counts)] = buckets[
        has_bucket
    ].repeat(counts)
    starts, _, key_idx = _find_hot_anchor_windows(window, block, inbox)
    window_buckets[starts] = WINDOW_BUCKETS.unpack(inbox).home[key_idx]

    starts, counts = arrays.find_equal_runs(window_buckets)
    n_segments = np.where(
        window_buckets[starts] == UNIQUE, 0, -(-counts // MAX_PIECE_WINDOWS)
    )
    segment_offsets = MAX_PIECE_WINDOWS * arrays.concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    starts = starts.repeat(n_segments) + segment_offsets
    counts = np.minimum(counts.repeat(n_segments) - segment_offsets, MAX_PIECE_WINDOWS)
    segments = [
        data[start:end].tobytes()
        for start, end in zip(starts, starts + counts + window - 1)
    ]
    return pa.table(
        {
            "receiver": np.full(len(starts), block.number),
            "start": starts,
            "windows": counts,
            "home": window_buckets[starts],
            "piece": pa.array(segments, pa.binary()),
        }
    )


def _find_unique_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that occur once. Unlike duplicates, each has one block to notify."""
    for segments in _rebatch_by_bucket(batches):
        data, sizes = flatten_bytes(segments["piece"])
        bucket_starts, _ = arrays.find_equal_runs(segments["home"].to_numpy())
        symbols = np.insert(data.astype(np.uint16) + 1, sizes.cumsum(), TERMINATOR)
        order = build_suffix_arrays(symbols, np.add.reduceat(sizes + 1, bucket_starts))

        copies = np.zeros(len(symbols), np.int64)
        window_starts = arrays.find_window_starts(sizes + 1, window + 1)
        copies[window_starts] = segments["copies"].to_numpy().repeat(sizes - window + 1)
        order = order[copies[order] > 0]
        differs = _adjacent_windows_differ(
            (symbols - 1).astype(np.uint8), order, window
        )
        group_starts, _ = arrays.runs_from_breaks(differs, len(order))
        is_unique = np.zeros(len(symbols), bool)
        is_unique[order[group_starts]] = (
            np.add.reduceat(copies[order], group_starts) == 1
        )

        segment_idx, starts, counts = arrays.find_true_runs(is_unique, sizes + 1)
        yield pa.record_batch(
            {
                "receiver": segments["receiver"].take(segment_idx),
                "start": segments["start"].to_numpy()[segment_idx] + starts,
                "windows": counts,
            }
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket to about `SORT_BATCH_BYTES` each, never splitting a bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_starts, counts = arrays.find_equal_runs(batch["home"].to_numpy())
        offsets = arrays.sizes_to_offsets(flatten_bytes(batch["piece"])[1])[
            bucket_starts
        ].repeat(counts)
        *ready, last = (
            batch.slice(*run)
            for run in zip(*arrays.find_equal_runs(offsets // SORT_BATCH_BYTES))
        )
        yield from ready
        pending = [last]
    yield from pending


def _adjacent_windows_differ(
    data: np.ndarray, order: np.ndarray, window: int
) -> np.ndarray:
    """Return whether the window at each offset in `order` differs from the one at the next."""
    windows = sliding_window_view(data, window)
    step = COMPARE_BATCH_SIZE // window + 1
    chunks = (
        windows[order[start : start + step + 1]] for start in range(0, len(order), step)
    )
    return np.concatenate([(chunk[1:] != chunk[:-1]).any(axis=1) for chunk in chunks])


def _remove_duplicate_spans(window: int, block: Block, runs: pa.Table) -> dict:
    data, sizes = flatten_bytes(block.texts)
    starts, counts, is_unique = (
        runs[name].to_numpy() for name in ("start", "windows", "single")
    )
    repeated = arrays.coverage_mask(starts[~is_unique], counts[~is_unique], len(data))
    repeated &= ~arrays.coverage_mask(starts[is_unique], counts[is_unique], len(data))
    removed = arrays.coverage_mask(repeated.nonzero()[0], window, len(data))

    span_rows, starts, lengths = arrays.find_true_runs(removed, sizes)
    n_removed = arrays.sum_by_group(span_rows, lengths, len(sizes))
    spans = to_struct_array(start=starts, length=lengths)
    text_parts = [[] for _ in sizes]
    offsets = arrays.sizes_to_offsets(sizes)
    for row, start, length in zip(*arrays.find_true_runs(~removed, sizes)):
        text_parts[row].append(
            data[offsets[row] + start :][:length].tobytes().decode(errors="ignore")
        )
    return {
        "text": pa.array(["".join(parts) for parts in text_parts], pa.string()),
        "kept_bytes": to_binary_array(data[~removed], sizes - n_removed),
        "n_bytes": sizes,
        "n_removed": n_removed,
        "spans": to_list_array(spans, np.bincount(span_rows, minlength=len(sizes))),
    }
