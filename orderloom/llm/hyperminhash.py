"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's hashes are partitioned into buckets. Each bucket has a 16-bit register that stores only the
leading zero count of its minimum hash and the ten bits after the leading one, or 0 if it is empty.
Sketches are stored as the rows of a matrix.
"""

import numpy as np

from orderloom.llm.arrays import min_by_group, splitmix64

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_BUCKETS = 1 << BUCKET_BITS
# The number of hash bits that a double can represent exactly.
VALUE_BITS = 53
MAX_MISS_RATE = 1e-6


def sketch(hashes: np.ndarray, set_ids: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one sketch per set from the 64-bit hash and the set id of each member."""
    bucket_ids = set_ids * NUM_BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    min_hashes = min_by_group(
        bucket_ids, (hashes & (2**VALUE_BITS - 1)) | 1, num_sets * NUM_BUCKETS
    )
    fraction, bit_length = np.frexp(min_hashes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = ((VALUE_BITS - bit_length + 1) << MANTISSA_BITS) | mantissa
    return (
        np.where(min_hashes >> VALUE_BITS, 0, registers)
        .astype(np.uint16)
        .reshape(num_sets, NUM_BUCKETS)
    )


def choose_band_width(similarity: float) -> int:
    """Return the largest LSH band width whose miss rate at `similarity` is within `MAX_MISS_RATE`."""
    widths = range(NUM_BUCKETS, 0, -1)
    return next(
        (
            w
            for w in widths
            if (1 - similarity**w) ** (NUM_BUCKETS // w) <= MAX_MISS_RATE
        ),
        1,
    )


def compute_band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each LSH band of `band_width` registers. The sketched sets must be non-empty."""
    num_bands = NUM_BUCKETS // band_width
    registers = _densify(sketches)[:, : num_bands * band_width].reshape(
        len(sketches), num_bands, band_width
    )
    keys = splitmix64(np.arange(num_bands))
    for offset in range(band_width):
        keys = splitmix64(keys ^ registers[:, :, offset])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of buckets it is based on."""
    used_buckets = ((left | right) > 0).sum(axis=1)
    matches = ((left == right) & (left > 0)).sum(axis=1)
    collisions = expected_collisions(left_sizes, right_sizes)
    return ((matches - collisions) / (used_buckets - collisions)).clip(0), used_buckets


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. Hashes with z leading zeros
    map to the same register value within each interval of width 2^-(z + 1 + MANTISSA_BITS).
    """
    left_rate = left_sizes[:, None] / NUM_BUCKETS
    right_rate = right_sizes[:, None] / NUM_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, VALUE_BITS + 1)
    range_probs = np.exp(-(left_rate + right_rate) * lower_bounds) - np.exp(
        -(left_rate + right_rate) * 2 * lower_bounds
    )
    collision_probs = (
        left_rate
        * right_rate
        / (left_rate + right_rate)
        * range_probs
        * lower_bounds
        / 2**MANTISSA_BITS
    )
    return NUM_BUCKETS * collision_probs.sum(axis=1)


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Fill each empty register from the first non-empty one in its fixed random probe sequence.

    See Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017). Each
    register is tagged with its source bucket, so that very small sets rarely collide.
    """
    tagged = (sketches.astype(np.uint32) << BUCKET_BITS) | np.arange(
        NUM_BUCKETS, dtype=np.uint32
    )
    probe_order = (
        splitmix64(np.arange(NUM_BUCKETS**2))
        .reshape(NUM_BUCKETS, NUM_BUCKETS)
        .argsort(axis=0)
    )
    rows, empty_buckets = (sketches == 0).nonzero()
    for source_buckets in probe_order:
        can_fill = sketches[rows, source_buckets[empty_buckets]] > 0
        tagged[rows[can_fill], empty_buckets[can_fill]] = tagged[
            rows[can_fill], source_buckets[empty_buckets[can_fill]]
        ]
        rows = rows[~can_fill]
        empty_buckets = empty_buckets[~can_fill]
    return tagged
