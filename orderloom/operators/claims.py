"""First-writer-wins conflict resolution for atomic batches that claim keys.

A batch is rejected if an earlier accepted batch claims one of its keys, so each outcome can depend
on a chain of earlier ones. Only keys claimed by multiple batches matter. Their claims are
partitioned into ranges of consecutive batches, and each task resolves its range in order, leaving
batches that depend on an earlier range open. Every pass resolves the first range and all batches
with no earlier conflict, so further passes are needed only for chains that span ranges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    expr,
    lit,
    when,
    xxhash64,
)

from orderloom.operators.running import (
    sum_preceding,
    with_quantile_blocks,
    with_running_aggregates,
)
from orderloom.operators.skew import HotKeys, find_hot_keys, salted_join
from orderloom.session import create_local_df
from orderloom.sources.folders import materialize

CLAIMS_PER_RANGE = 500_000


def find_rejected_batches(claims: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return the rejected `batch` numbers, given distinct (`batch` bigint, `key` string) claims."""
    hot = find_hot_keys(claims, ["key"]) if hot is None else hot
    rejected_df = create_local_df(claims.sparkSession, [], "batch bigint")
    claims = _find_conflicting_claims(claims.withColumn("verdict", lit("open")), hot)
    while count := claims.count():
        verdicts_df = _resolve_conflicts(claims, count)
        rejected_df = rejected_df.union(
            verdicts_df.filter("verdict = 'refused'").select("batch")
        )
        if count <= CLAIMS_PER_RANGE:
            break
        remaining_df = verdicts_df.filter("verdict != 'refused'")
        claims = salted_join(
            claims.select("batch", "key"), remaining_df, ["batch"], "key", "inner"
        )
        claims = _find_conflicting_claims(claims, hot)
    return rejected_df


def _find_conflicting_claims(claims: DataFrame, hot: HotKeys) -> DataFrame:
    """Materialize the open claims that conflict, with each key's `first_batch` and `is_taken`.

    Keys claimed by the same set of batches are deduplicated to one representative, so a large batch
    sent ten times leaves only ten claims. A set of batches is identified by its minimum, maximum,
    size and 128-bit hash.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "batch")) for seed in (0, 1))
    key_stats_df = claims.groupBy("key").agg(
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
        expr("bool_or(verdict = 'accepted') AS is_taken"),
        F.count("*").alias("claimants"),
        array(*hashes).alias("set_hash"),
    )
    representative_keys_df = (
        key_stats_df.filter("claimants > 1")
        .groupBy("first_batch", "last_batch", "is_taken", "claimants", "set_hash")
        .agg(F.min("key").alias("key"))
    )
    open_claims_df = claims.filter("verdict = 'open'")
    conflicts_df = salted_join(
        open_claims_df, representative_keys_df, ["key"], "batch", "inner", hot
    )
    return materialize(
        conflicts_df.select("batch", "key", "first_batch", "is_taken"), "claims"
    )


def _resolve_conflicts(claims: DataFrame, count: int) -> DataFrame:
    """Materialize each batch's `verdict`: accepted, refused, or open if undecided in its range.

    Each range holds at most `CLAIMS_PER_RANGE` claims. A batch with more than half that many is
    excluded from the ranges and resolved by aggregation once no earlier conflicting batch is open.
    """
    if count <= CLAIMS_PER_RANGE:
        return materialize(
            _settle_ranges(claims.withColumn("range", lit("all"))), "verdicts"
        )
    half_range = CLAIMS_PER_RANGE // 2
    verdict_if_not_taken = expr("IF(min(first_batch) = batch, 'accepted', 'open')")
    verdict = (
        when(bool_or("is_taken"), "refused")
        .otherwise(verdict_if_not_taken)
        .alias("verdict")
    )
    batch_sizes_df = claims.groupBy("batch").agg(F.count("*").alias("n"), verdict)
    batch_sizes_df = materialize(batch_sizes_df, "claim-counts")
    small_batches_df = with_quantile_blocks(
        batch_sizes_df.filter(col("n") <= half_range),
        "batch",
        count // CLAIMS_PER_RANGE,
    )
    offsets_df = with_running_aggregates(
        small_batches_df, [], "batch", earlier=sum_preceding(col("n"))
    )
    ranges_df = offsets_df.selectExpr("batch", f"earlier div {half_range} AS range")
    verdicts_df = _settle_ranges(claims.join(ranges_df, "batch"))
    return materialize(
        verdicts_df.union(batch_sizes_df.filter(col("n") > half_range).drop("n")),
        "verdicts",
    )


def _settle_ranges(claims: DataFrame) -> DataFrame:
    def resolve_range(table: pa.Table) -> pa.Table:
        table = table.sort_by("batch")
        batches, starts = np.unique(table["batch"].to_numpy(), return_index=True)
        keys = table["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        is_taken, is_unresolved = np.zeros((2, len(keys)), bool)
        is_taken[keys] = table["is_taken"].to_numpy()
        is_unresolved[keys] = table["first_batch"].to_numpy() < batches[0]
        verdicts = []
        for batch_keys in np.split(keys, starts[1:]):
            if is_taken[batch_keys].any():
                verdicts.append("refused")
            elif is_unresolved[batch_keys].any():
                verdicts.append("open")
                is_unresolved[batch_keys] = True
            else:
                verdicts.append("accepted")
                is_taken[batch_keys] = True
        return pa.table({"batch": batches, "verdict": verdicts})

    return claims.groupBy("range").applyInArrow(
        resolve_range, "batch bigint, verdict string"
    )
