"""Integrity constraints that Parquet cannot enforce: required columns, column limits and keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from orderloom.functions.fields import is_missing
from orderloom.operators.cleaning import any_of, fault, exceeds_column_limit
from orderloom.operators.skew import HotKeys, find_hot_keys, flag_matches
from orderloom.session import union_all
from orderloom.tables import ROW_POS, Table

HAS_ORDER = "has_order"


def get_known_order_ids(
    stored_orders: DataFrame,
    exported_orders: DataFrame,
    id_expr: str | Column = "order_id",
) -> DataFrame:
    """Return the distinct ids of stored and exported orders, optionally transformed by `id_expr`."""
    exported_ids = exported_orders.filter(~is_missing("order_id")).select("order_id")
    return (
        stored_orders.select("order_id").union(exported_ids).select(id_expr).distinct()
    )


def flag_has_order(
    df: DataFrame, orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `has_order`: whether `order_id` is in the distinct `orders`. Null ids never match."""
    return flag_matches(df, orders.select("order_id"), HAS_ORDER, ROW_POS, hot_keys)


def with_load_status(
    deduped_df: DataFrame,
    table: Table,
    stored_df: DataFrame,
    orders: DataFrame | None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add `has_order` and the row-by-row load status (`fate`) to cleaned, deduplicated rows."""
    flagged_df = flag_already_stored(deduped_df, stored_df, table)
    if table.parent:
        hot_keys = (
            find_hot_keys(deduped_df, table.parent.key)
            if hot_keys is None
            else hot_keys
        )
        flagged_df = flag_has_order(flagged_df, orders, hot_keys)
    else:
        flagged_df = flagged_df.withColumn(HAS_ORDER, lit(True))
    return flagged_df.select(*deduped_df.columns, HAS_ORDER, fate(table).alias("fate"))


def fate(table: Table) -> Column:
    """Return the load status of a cleaned, flagged row.

    This is its validation error (`fault`), else its `constraint_violation`, else `loaded`.
    """
    return coalesce(fault(table), constraint_violation(table), lit("loaded"))


def constraint_violation(table: Table) -> Column:
    """Return the key constraint that a row violates, or null if there is none.

    This is `orphan` for a child row without `has_order`, else `already_stored` if `is_stored`.
    """
    is_orphan = ~col(HAS_ORDER) if table.parent else lit(False)
    return when(is_orphan, "orphan").when(col("is_stored"), "already_stored")


def flag_already_stored(df: DataFrame, stored_df: DataFrame, table: Table) -> DataFrame:
    """Add `is_stored` to rows with distinct primary keys: whether the key exists in the table."""
    joined_df = df.join(
        stored_df.selectExpr(*table.key, "true AS is_stored"), list(table.key), "left"
    )
    return joined_df.withColumn("is_stored", isnotnull("is_stored"))


def count_unmatched_order_ids(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each `order_id` that is null or missing from `orders`, with its row `count`."""
    return df.groupBy("order_id").count().join(orders, "order_id", "left_anti")


def violations(
    df: DataFrame,
    table: Table,
    stored_df: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Count the cleaned rows that violate each constraint, as (`rule`, `column_name`, `violations`).

    `not_null`, `limit` and `repeated_key` are always checked; `stored_key` if the rows are to be
    appended to `stored_df`; and `foreign_key` if the table has a parent and `orders` is given.
    """
    conditions = {("not_null", name): isnull(name) for name in table.required_columns}
    conditions |= {
        ("limit", f.name): exceeds_column_limit(f) for f in table.fields if f.has_limit
    }
    invalid_df = df.filter(any_of(conditions.values()))
    checks = [
        _count_violations(
            invalid_df,
            {rule: count_if(condition) for rule, condition in conditions.items()},
        )
    ]

    key_counts = df.groupBy(*table.key).count()
    key_name = ",".join(table.key)
    key_rules = {("repeated_key", key_name): expr("nvl(sum(count - 1), 0)")}
    if stored_df is not None:
        key_counts = flag_already_stored(key_counts, stored_df, table)
        key_rules["stored_key", key_name] = count_if("is_stored")
    checks.append(_count_violations(key_counts, key_rules))

    if table.parent and orders is not None:
        unmatched_df = count_unmatched_order_ids(
            df.filter(isnotnull("order_id")), orders
        )
        orphan_count = expr("nvl(sum(count), 0)")
        checks.append(
            _count_violations(unmatched_df, {("foreign_key", "order_id"): orphan_count})
        )
    return union_all(checks)


def _count_violations(
    df: DataFrame, count_exprs: Mapping[tuple[str, str], Column]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{rule}', '{name}', counts[{i}]" for i, (rule, name) in enumerate(count_exprs)
    )
    totals_df = df.agg(array(*count_exprs.values()).alias("counts"))
    return totals_df.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (rule, column_name, violations)"
    )
