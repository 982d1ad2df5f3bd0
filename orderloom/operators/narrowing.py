"""Prefilter a large table to avoid shuffling all of it when it is joined with a small batch.

Spark cannot broadcast the small side of a join that preserves that side's unmatched rows. Instead,
the hashes of the batch's ids are broadcast, and only the stored rows with a matching hash reach the
join. If the batch is too large for this, nothing is broadcast and the join shuffles as usual.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

MAX_BROADCAST_IDS = 2_000_000


def split_by_candidate_ids(
    stored_df: DataFrame, batch: DataFrame, id_col: str, batch_row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split the stored rows into those whose id may be in the batch and those whose id is not."""
    if batch_row_count > MAX_BROADCAST_IDS:
        return stored_df, stored_df.filter(lit(False))
    id_hashes = broadcast(batch.selectExpr(f"xxhash64({id_col}) AS id_hash"))
    join_condition = expr(f"xxhash64({id_col}) = id_hash")
    return stored_df.join(id_hashes, join_condition, "left_semi"), stored_df.join(
        id_hashes, join_condition, "left_anti"
    )


def prefilter_by_ids(
    stored_df: DataFrame, batch: DataFrame, id_col: str, batch_row_count: int
) -> DataFrame:
    """Return the stored rows whose id may be in the batch. False positives are possible."""
    return split_by_candidate_ids(stored_df, batch, id_col, batch_row_count)[0]
