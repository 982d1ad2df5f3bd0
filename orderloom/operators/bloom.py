"""A blocked Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

Each id sets eight bits in one block of four 64-bit words (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). At 16 bits per id, the false positive rate is about 0.15%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from orderloom.operators.skew import salted_join

IDS_PER_BLOCK = 16
WORD_COLUMNS = ("word0", "word1", "word2", "word3")


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter of the non-null ids: one row per non-empty block, with the block count."""
    non_null_df = df.filter(isnotnull(column))
    [(approx_distinct,)] = non_null_df.agg(approx_count_distinct(column)).collect()
    num_blocks = approx_distinct // IDS_PER_BLOCK + 1
    return (
        non_null_df.groupBy(_block_index(column, num_blocks).alias("block"))
        .agg(
            *(
                expr(f"bit_or({_bit_mask_sql(column, word)}) AS {word}")
                for word in WORD_COLUMNS
            )
        )
        .select(lit(num_blocks).cast("bigint").alias("blocks"), "*")
    )


def filter_definitely_absent(
    df: DataFrame, column: str, bloom_df: DataFrame, salt_column: str
) -> DataFrame:
    """Return the rows whose id is null or definitely not in the Bloom filter."""
    size_row = bloom_df.select("blocks").first()
    keyed_df = df.withColumn(
        "block", _block_index(column, size_row.blocks if size_row else 1)
    )
    joined_df = salted_join(keyed_df, bloom_df.drop("blocks"), ["block"], salt_column)
    has_unset_bit = " OR ".join(
        f"({_bit_mask_sql(column, word)} & ~nvl({word}, 0)) != 0"
        for word in WORD_COLUMNS
    )
    return joined_df.filter(f"{column} IS NULL OR {has_unset_bit}").select(df.columns)


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks))


def _bit_mask_sql(column: str, word: str) -> str:
    """Return SQL for the two bits an id sets in a word, each from six bits of a second hash."""
    shifts = (12 * WORD_COLUMNS.index(word) + offset for offset in (0, 6))
    bit_positions = (
        f"int(shiftright(xxhash64(1, {column}), {shift}) & 63)" for shift in shifts
    )
    return (
        "("
        + " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        + ")"
    )
