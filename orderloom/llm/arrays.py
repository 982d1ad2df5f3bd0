"""NumPy utilities for ragged arrays, run-length encoding and hashing."""

import numpy as np

HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of concatenated segments."""
    return np.arange(len(sizes)).repeat(sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])


def runs_from_breaks(breaks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and sizes, given a mask of the breaks between adjacent elements."""
    is_boundary = np.ones(length + 1, bool)
    is_boundary[1:length] = breaks
    offsets = is_boundary.nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of equal values."""
    return runs_from_breaks(values[1:] != values[:-1], len(values))


def find_true_runs(
    mask: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, relative start and size of each true run in a segmented mask."""
    offsets = sizes_to_offsets(sizes)
    breaks = mask[1:] != mask[:-1]
    breaks[offsets[(offsets > 0) & (offsets < len(mask))] - 1] = True
    starts, lengths = runs_from_breaks(breaks, len(mask))
    starts, lengths = starts[mask[starts]], lengths[mask[starts]]
    segment_indices = offsets.searchsorted(starts, "right") - 1
    return segment_indices, starts - offsets[segment_indices], lengths


def coverage_mask(
    starts: np.ndarray, sizes: np.ndarray | int, length: int
) -> np.ndarray:
    """Return a mask marking which of `length` positions are covered by at least one range."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, starts + sizes, np.int32(-1))
    return deltas[:-1].cumsum(dtype=np.int32) > 0


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the values per group, exactly for integers and in double precision for floats."""
    totals = np.zeros(num_groups, np.float64 if values.dtype.kind == "f" else np.int64)
    np.add.at(totals, group_ids, values.astype(totals.dtype, copy=False))
    return totals


def min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the minimum integer per group, or the dtype's maximum for an empty group."""
    minimums = np.full(num_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, packing indices into the low bits for speed."""
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 63, 0)
    high_bits = (values >> dropped_bits).astype(np.int64) << index_bits
    order = np.sort(high_bits | np.arange(len(values))) & ((1 << index_bits) - 1)
    return order[values[order].argsort(kind="stable")] if dropped_bits else order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative integers and each input's index into them."""
    order = stable_argsort(values)
    sorted_values = values[order]
    codes = np.empty_like(order)
    run_starts, counts = find_equal_runs(sorted_values)
    codes[order] = parent_indices(counts)
    return sorted_values[run_starts], codes


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + HASH_MULTIPLIERS[:1] * np.uint64(
        seed + 1
    )
    mixed ^= mixed >> 30
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 27
    mixed *= HASH_MULTIPLIERS[2]
    mixed ^= mixed >> 31
    return mixed


def hash_windows(symbols: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window by combining the hashes of its two halves."""
    hashes = symbols.astype(np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        combined = hashes[:-step] * (
            HASH_MULTIPLIERS[1:2] + np.uint64(2 * (current_size + (seed << 32)))
        )
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        current_size = current_size + step
    return splitmix64(hashes, seed)


def find_window_starts(sizes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start offsets of windows that fit within one of the concatenated texts."""
    return concat_ranges(
        sizes_to_offsets(sizes)[:-1], np.maximum(sizes - window_size + 1, 0)
    )
