"""Audit the rows that a load silently drops from an export: duplicates and orphans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from orderloom.operators.cleaning import (
    any_of,
    nullify_missing_tokens,
    clean_records,
    clean_field,
    parse_field,
)
from orderloom.operators.dedup import keep_first, count_by_key
from orderloom.operators.integrity import get_known_order_ids
from orderloom.operators.profile import union_per_entity
from orderloom.operators.skew import find_hot_keys, flag_matches, salted_join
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


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's duplicates: before cleaning, removed by a load, and among null ids.

    A load can remove more payments than are duplicates before cleaning, because a missing
    sequence number is filled with 0.
    """
    data = Dataset(spark, data_dir)
    return union_per_entity(lambda table: count_duplicates(data.export(table), table))


def count_duplicates(records: DataFrame, table: Table) -> DataFrame:
    """Return a single row of duplicate counts for a table's raw records."""
    key_fields = [table.field(name) for name in table.key]
    was_filled = any_of(
        parse_field(field).isNull() for field in key_fields if field.is_number
    )
    key_counts = records.groupBy(
        *(clean_field(field).alias(field.name) for field in key_fields)
    ).agg(
        count("*").alias("copies"),
        (F.min(was_filled) != F.max(was_filled)).alias("joins_two_keys"),
    )
    null_id_count = f"sum(copies) FILTER (WHERE {table.key[0]} IS NULL)"
    return key_counts.selectExpr(
        "nvl(sum(copies), 0) AS rows_read",
        "nvl(sum(copies - 1), 0) - count_if(joins_two_keys) AS duplicates_before",
        "nvl(sum(copies - 1), 0) AS duplicates_removed",
        "count(*) AS rows_kept",
        f"greatest({null_id_count} - 1, 0) AS null_id_duplicates",
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record with a duplicate key and the columns that differ from the kept record."""
    data = Dataset(spark, data_dir)
    duplicates = run_concurrently(
        spark, lambda table: repeated_records(data.export(table), table), TABLES
    )
    return union_per_entity(duplicates.get)


def repeated_records(records: DataFrame, table: Table) -> DataFrame:
    """Compare each raw record whose cleaned key is duplicated with the first record for that key.

    Duplicates are identified from the keys alone, so only those records are cleaned and compared.
    The join key is a struct, which makes the join null-safe.
    """
    key = struct(*(clean_field(table.field(name)).alias(name) for name in table.key))
    keyed = records.withColumn("key", key)
    hot_keys = find_hot_keys(keyed, ["key"])
    duplicate_keys = count_by_key(keyed, ["key"]).filter("copies > 1")
    duplicates = clean_records(
        salted_join(keyed, duplicate_keys, ["key"], ROW_POS, "inner", hot_keys), table
    )
    duplicates = materialize(duplicates, "repeated-records")

    non_key_columns = [name for name in table.columns if name not in table.key]
    first_records = duplicates.filter(f"{ROW_POS} = first_row_pos")
    first_records = first_records.select("key", struct(*non_key_columns).alias("kept"))
    diff_exprs = ", ".join(
        f"IF({name} <=> kept.{name}, NULL, '{name}')" for name in non_key_columns
    )
    return salted_join(
        duplicates, first_records, ["key"], ROW_POS, "inner", hot_keys
    ).selectExpr(
        ROW_POS,
        "first_row_pos",
        "copies",
        f"concat_ws(',', {diff_exprs}) AS differing_columns",
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exported payments and reviews that have no matching order, with the likely `reason`.

    The reason is `missing_id`, `near_match` (a known id, ignoring case and padding) or
    `unknown_order`. `hides_valid_copy` marks the first record of a review that has a duplicate with
    a known order: a load deduplicates to the orphan, then drops it, and so loses the review. The
    orphans are materialized first, so that both checks run on the orphans only.
    """
    data = Dataset(spark, data_dir)
    order_ids = get_known_order_ids(data.stored(ORDERS), data.export(ORDERS))
    payments, reviews = (
        nullify_missing_tokens(data.export(table), table).selectExpr(
            f"'{table.name}' AS entity", ROW_POS, *table.linking_columns
        )
        for table in CHILD_TABLES
    )
    child_rows = reviews.unionByName(
        payments.drop("payment_sequential"), allowMissingColumns=True
    )
    normalized_id = lower(trim("order_id")).alias("loose_id")
    orphans = salted_join(child_rows, order_ids, ORDERS.key, ROW_POS, "left_anti")
    orphans = materialize(orphans.select("*", normalized_id), "orphans")

    orphan_ids = orphans.select("loose_id").distinct()
    near_match_ids = get_known_order_ids(
        data.stored(ORDERS), data.export(ORDERS), normalized_id
    )
    near_match_ids = near_match_ids.join(orphan_ids, "loose_id", "left_semi")
    reason = when(isnull("order_id"), "missing_id").when(col("is_near"), "near_match")
    return (
        flag_matches(orphans, near_match_ids, "is_near", ROW_POS)
        .join(_find_shadowing_orphans(orphans, reviews), ["entity", ROW_POS], "left")
        .select(
            "entity",
            ROW_POS,
            "order_id",
            reason.otherwise("unknown_order").alias("reason"),
            isnotnull("copies").alias("hides_valid_copy"),
        )
    )


def _find_shadowing_orphans(orphans: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the orphans that are the first record of a review with a non-orphan duplicate."""
    orphan_counts = count_by_key(orphans, REVIEWS.key).toDF(
        "review_id", "orphaned_copies", ROW_POS
    )
    return (
        count_by_key(reviews, REVIEWS.key)
        .join(orphan_counts, "review_id")
        .filter(f"first_row_pos = {ROW_POS} AND copies > orphaned_copies")
        .selectExpr(f"'{REVIEWS.name}' AS entity", ROW_POS, "copies")
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exported payment counts and amounts by outcome: `kept`, `duplicate` or `orphan`.

    Duplicate totals are the overall totals minus the deduplicated totals, which avoids joining
    each row to the first record for its key.
    """
    data = Dataset(spark, data_dir)
    is_value_missing = parse_field(PAYMENTS.field("payment_value")).isNull()
    payments = clean_records(
        data.export(PAYMENTS).withColumn("lacks_value", is_value_missing), PAYMENTS
    ).select(ROW_POS, *PAYMENTS.key, "payment_type", "payment_value", "lacks_value")
    aggregates = [
        count("*").alias("payments"),
        F.sum("payment_value").alias("total_value"),
        count_if("lacks_value").alias("zero_filled"),
    ]
    order_ids = get_known_order_ids(
        data.stored(ORDERS), data.export(ORDERS)
    ).withColumn("known", lit(True))
    overall_totals = payments.groupBy("payment_type").agg(*aggregates)
    deduplicated_totals = (
        keep_first(payments, PAYMENTS.key)
        .groupBy("order_id", "payment_type")
        .agg(*aggregates)
        .join(order_ids, "order_id", "left")
    )
    signed_totals = overall_totals.selectExpr(
        "*", "'duplicate' AS fate", "1Y AS sign"
    ).unionByName(
        deduplicated_totals.selectExpr(
            *overall_totals.columns,
            "stack(2, IF(known, 'kept', 'orphan'), 1Y, 'duplicate', -1Y) AS (fate, sign)",
        )
    )
    return (
        signed_totals.groupBy("payment_type", "fate")
        .agg(
            expr("sum(sign * payments) AS payments"),
            expr("CAST(sum(sign * total_value) AS decimal(38,2)) AS total_value"),
            expr("sum(sign * zero_filled) AS zero_filled"),
        )
        .filter("payments > 0")
    )
