"""Validate an export against the store's constraints and report what would fail to load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderloom.functions.fields import is_missing
from orderloom.functions.text import fold_case_and_accents
from orderloom.operators.cleaning import (
    clean_records,
    has_bad_number,
    exceeds_column_limit,
)
from orderloom.operators.dedup import count_by_key
from orderloom.operators.integrity import flag_already_stored
from orderloom.operators.narrowing import prefilter_by_ids
from orderloom.operators.profile import aggregate_per_column, union_per_entity
from orderloom.operators.skew import find_hot_keys, salted_join
from orderloom.session import run_concurrently
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.tables import (
    CHILD_TABLES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    ROW_POS,
    TABLES,
    Table,
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resent rows that are null after cleaning, for each required column."""
    dataset = Dataset(spark, data_dir)
    return union_per_entity(
        lambda table: aggregate_per_column(
            clean_records(dataset.resent(table), table),
            (field for field in table.fields if field.required),
            lambda field: {
                "violations": count_if(isnull(field.name)),
                "first_row_pos": _first_row_pos_where(isnull(field.name)),
            },
        )
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resent values that are too long or too large for their column, and invalid numbers."""
    dataset = Dataset(spark, data_dir)

    def count_limit_violations(table: Table) -> DataFrame:
        bounded_fields = [field for field in table.fields if field.has_limit]
        bad_number_flags = {
            f"bad_{field.name}": has_bad_number([field]) for field in bounded_fields
        }
        return aggregate_per_column(
            clean_records(dataset.resent(table).withColumns(bad_number_flags), table),
            bounded_fields,
            lambda field: {
                "violations": count_if(exceeds_column_limit(field)),
                "bad_numbers": count_if(f"bad_{field.name}"),
                "first_row_pos": _first_row_pos_where(exceeds_column_limit(field)),
            },
        )

    return union_per_entity(count_limit_violations)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resent keys that are duplicated within their export or are already stored.

    Keys that contain a null or an invalid number are reported by the other checks.
    """
    dataset = Dataset(spark, data_dir)
    row_counts = run_concurrently(
        spark, lambda table: dataset.resent(table).count(), TABLES
    )

    def find_key_conflicts(table: Table) -> DataFrame:
        parsable_df = dataset.resent(table).filter(
            ~has_bad_number(map(table.field, table.key))
        )
        key_counts = count_by_key(
            clean_records(parsable_df, table).dropna(subset=table.key), table.key
        )
        sequence = col("payment_sequential") if table is PAYMENTS else lit(None)
        stored_df = prefilter_by_ids(
            dataset.stored(table),
            dataset.resent(table),
            table.key[0],
            row_counts[table],
        )
        return (
            flag_already_stored(key_counts, stored_df, table)
            .filter("copies > 1 OR is_stored")
            .select(
                "first_row_pos",
                col(table.key[0]).alias("key_id"),
                sequence.cast("bigint").alias("payment_sequential"),
                col("copies").alias("batch_rows"),
                col("is_stored").alias("already_stored"),
            )
        )

    return union_per_entity(find_key_conflicts)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that resent payments and reviews reference but that are not in the store.

    `parent_in_batch` indicates whether loading the resent orders first might resolve the violation.
    """
    dataset = Dataset(spark, data_dir)
    child_df = union_per_entity(
        lambda table: dataset.resent(table).select("order_id", ROW_POS), CHILD_TABLES
    )
    resent_orders = (
        dataset.resent(ORDERS)
        .select("order_id")
        .distinct()
        .withColumn("is_resent", lit(True))
    )
    return (
        count_by_key(child_df.filter(~is_missing("order_id")), ["entity", "order_id"])
        .join(dataset.stored(ORDERS), "order_id", "left_anti")
        .join(resent_orders, "order_id", "left")
        .select(
            "entity",
            "order_id",
            col("copies").alias("violations"),
            "first_row_pos",
            isnotnull("is_resent").alias("parent_in_batch"),
        )
    )


def check_folded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and resent ids that would collide under a case- and accent-insensitive collation.

    In any colliding pair, at least one id has an uppercase or accented character. Such ids are
    rare, so only the ids that share a folded form with one of them are processed further.
    """
    dataset = Dataset(spark, data_dir)

    def union_ids(table: Table) -> DataFrame:
        [key] = table.key
        resent_ids = (
            dataset.resent(table)
            .filter(~is_missing(key))
            .selectExpr(f"{key} AS key_id", ROW_POS)
        )
        return resent_ids.union(dataset.stored(table).selectExpr(key, "NULL"))

    group_cols = ["entity", "folded"]
    all_ids = union_per_entity(union_ids, (ORDERS, REVIEWS)).withColumn(
        "folded", fold_case_and_accents(col("key_id"))
    )
    hot_keys = find_hot_keys(all_ids, group_cols)
    candidate_groups = (
        all_ids.filter("key_id != lower(folded)").select(group_cols).distinct()
    )
    candidate_ids = (
        salted_join(
            all_ids,
            candidate_groups,
            group_cols,
            struct("key_id", ROW_POS),
            "left_semi",
            hot_keys,
        )
        .groupBy(*group_cols, "key_id")
        .agg(
            bool_or(isnull(ROW_POS)).alias("is_stored"),
            count(ROW_POS).alias("batch_rows"),
        )
    )
    candidate_ids = materialize(candidate_ids, "suspect-ids")
    collisions_df = (
        candidate_ids.groupBy(*group_cols)
        .agg(F.min("key_id").alias("group_id"), count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return salted_join(
        candidate_ids, collisions_df, group_cols, "key_id", "inner", hot_keys
    ).select("entity", "key_id", "group_id", "spellings", "is_stored", "batch_rows")


def _first_row_pos_where(condition: Column) -> Column:
    return F.min(when(condition, col(ROW_POS)))
