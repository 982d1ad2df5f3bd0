"""Detect benchmark contamination in documents using spaced seeds and only DataFrame functions.

A seed is the hash of the tokens at a mask's "1" positions. Other positions are ignored, so it
tolerates substitutions there (Ma, Tromp and Li, "PatternHunter", 2002). Matching seeds align a
document with a benchmark item, and the alignment is then verified token by token around them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from orderloom.llm.frames import (
    passthrough_struct,
    bind_once,
    materialize,
    text_or_empty,
)

# For any 3 substitutions in 13 tokens, at least one of these masks matches on the other 10.
MASKS = ("101111", "111011", "1100001011")
MAX_BROADCAST_SEEDS = 2_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 3,
    min_tokens: int = 6,
    masks: Sequence[str] = MASKS,
) -> DataFrame:
    """Flag each full text as `contaminated` if it matches a benchmark item (`item_id`, `text`).

    Tokens are case-insensitive runs of letters and digits. A text is contaminated if it contains
    `window` consecutive tokens of an item, with at most `substitutions` of them replaced or cut off
    by either end of the text. Shorter items must match exactly and in full, and items with fewer than
    `min_tokens` are ignored. The default masks, window and substitutions give no false negatives.

    `overlaps` has one entry per alignment: the `item_id`, and the zero-based `start` and `length`,
    in the text's tokens, of the span from the first matching window to the last. Duplicate items are
    reported under the smallest id. A null text on either side matches nothing. Document ids do not
    affect matching, so duplicate rows get identical results.
    """
    item_id = col("item_id").cast("long")
    items_df = benchmark.groupBy(_tokenize(text_or_empty()).alias("tokens")).agg(
        F.min(item_id)
    )
    items_df = items_df.toDF("tokens", "item_id").filter(size("tokens") >= min_tokens)
    items_df = materialize(
        items_df.withColumn("item", monotonically_increasing_id()), "benchmark"
    )
    [(total_tokens,)] = items_df.agg(F.sum(size("tokens"))).collect()
    join_hint = (
        "broadcast"
        if len(masks) * (total_tokens or 0) <= MAX_BROADCAST_SEEDS
        else "merge"
    )

    # Rows with the same join key share candidates, but each verifies them against its own text.
    keyed_df = docs.select(
        passthrough_struct(docs.columns, ["contaminated", "overlaps"]),
        xxhash64("doc_id", "text").alias("key"),
        text_or_empty().alias("text"),
    )
    doc_seeds_df = _generate_seeds(
        keyed_df.select("key", _tokenize(col("text")).alias("tokens")), "key", masks
    )
    item_seeds_df = _generate_seeds(items_df, "item", masks).withColumnRenamed(
        "place", "item_place"
    )
    shift = (col("place") - col("item_place")).alias("shift")
    alignments_df = (
        doc_seeds_df.join(item_seeds_df.hint(join_hint), "seed")
        .groupBy("key", "item", shift)
        .agg(
            F.min("item_place").alias("first_hit"),
            F.max("item_place").alias("last_hit"),
        )
        .join(items_df.hint(join_hint), "item")
        .groupBy("key")
        .agg(
            collect_list(struct("item_id", "tokens", "shift", "first_hit", "last_hit"))
        )
        .toDF("key", "alignments")
    )

    def verify_alignments(tokens: Column) -> Column:
        spans = transform(
            "alignments", lambda a: _find_overlap_span(tokens, a, window, substitutions)
        )
        return sort_array(array_compact(spans))

    overlaps = when(
        isnotnull("alignments"), bind_once(_tokenize(col("text")), verify_alignments)
    )
    verified_df = keyed_df.join(alignments_df, "key", "left").select(
        "row", overlaps.otherwise(array()).alias("overlaps")
    )
    return verified_df.select(
        "row.*", (size("overlaps") > 0).alias("contaminated"), "overlaps"
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(upper(text), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _generate_seeds(
    tokenized_df: DataFrame, key: str, masks: Sequence[str]
) -> DataFrame:
    """Generate a `seed` for each mask at every position (`place`) in `tokens` where it fits."""
    hashes, position = col("hashes"), col("place")

    def compute_seed(mask: str) -> Column:
        selected_hashes = (
            hashes[position + offset] for offset, bit in enumerate(mask) if bit == "1"
        )
        in_bounds = position + len(mask) <= size(hashes)
        return when(in_bounds, xxhash64(lit(int(mask, 2)), *selected_hashes))

    hashed_df = tokenized_df.select(
        key, transform("tokens", lambda t: xxhash64(t)).alias("hashes")
    )
    positions_df = hashed_df.select(
        "*", posexplode_outer(hashes).alias("place", "hash")
    )
    return positions_df.select(
        key, "place", explode(array(*map(compute_seed, masks))).alias("seed")
    )


def _find_overlap_span(
    tokens: Column, alignment: Column, window: int, substitutions: int
) -> Column:
    """Return the span of the matching windows around an alignment's hits, or null if none match."""
    item_tokens = alignment["tokens"]
    shift = alignment["shift"]
    width = least(size(item_tokens), lit(window))
    max_mismatches = when(width == window, substitutions).otherwise(0)

    def is_matching_window(start: Column) -> Column:
        positions = sequence(start, start + width - 1)
        mismatches = F.filter(
            positions, lambda i: ~item_tokens[i].eqNullSafe(get(tokens, i + shift))
        )
        return size(mismatches) <= max_mismatches

    def build_span(starts: Column) -> Column:
        start = greatest(array_min(starts) + shift, lit(0))
        end = least(array_max(starts) + shift + width, size(tokens))
        fields = {
            "item_id": alignment["item_id"],
            "start": start,
            "length": end - start,
        }
        span = struct(*(value.alias(name) for name, value in fields.items()))
        return when(size(starts) > 0, span)

    first_start = greatest(alignment["first_hit"] - width + 1, lit(0))
    last_start = least(alignment["last_hit"], size(item_tokens) - width)
    return bind_once(
        F.filter(sequence(first_start, last_start), is_matching_window), build_span
    )
