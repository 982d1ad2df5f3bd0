"""Pre-load profiling of an export: column statistics, sample records, data quality and drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from orderloom.functions import fields
from orderloom.operators.cleaning import (
    nullify_missing_tokens,
    clean_field,
    is_unreadable,
    parse_field,
)
from orderloom.operators.dedup import keep_first
from orderloom.operators.profile import (
    get_first_records,
    aggregate_per_column,
    union_per_entity,
)
from orderloom.operators.running import (
    max_preceding,
    with_quantile_blocks,
    with_running_aggregates,
)
from orderloom.session import union_all
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.tables import (
    AMOUNT,
    DATE,
    INT,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    ROW_POS,
    TABLES,
    TEXT,
    TIME,
    TINYINT,
    Field,
    Table,
)

ROWS_PER_BLOCK = 50_000_000
BLOCKS_PER_CORE = 8
READ_TYPES = {INT: "bigint", TINYINT: "bigint", AMOUNT: "double"}
FIELD_KINDS = ("null", "token", "bad", "rounded", "intact")
DRIFT_COLUMNS = {
    ORDERS: ("order_status",),
    PAYMENTS: ("payment_type", "payment_installments"),
    REVIEWS: ("review_score",),
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, row count and non-missing count of each export column before cleaning."""
    dataset = Dataset(spark, data_dir)
    return union_per_entity(
        lambda table: aggregate_per_column(
            dataset.export(table),
            table.fields,
            lambda field: {
                "position": lit(table.fields.index(field) + 1),
                "read_type": lit(READ_TYPES.get(field.data_type, TEXT)),
                "row_count": count("*"),
                "non_null_count": count(fields.parse_text(field.name)),
            },
        )
    )


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each export, unpivoted to one row per unparsed field."""
    dataset = Dataset(spark, data_dir)

    def sample_table(table: Table) -> DataFrame:
        sample_df = nullify_missing_tokens(
            get_first_records(dataset.export(table)), table
        )
        return sample_df.unpivot(ROW_POS, table.columns, "column_name", "value")

    return union_per_entity(sample_table)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, missing-token, invalid, rounded and intact values per column of both exports."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        count_field_kinds(read_table(table), table).select(
            lit(f"{source}_{table.name}").alias("table_name"), "*"
        )
        for source, read_table in (
            ("export", dataset.export),
            ("resent", dataset.resent),
        )
        for table in TABLES
    )


def count_field_kinds(raw_df: DataFrame, table: Table) -> DataFrame:
    """Count each column's raw values by cleaning outcome. The outcomes are mutually exclusive."""
    classified_df = raw_df.select(
        *(_classify_field(field).alias(field.name) for field in table.fields)
    )
    return aggregate_per_column(
        classified_df,
        table.fields,
        lambda field: {
            f"{kind}_fields": expr(f"count_if({field.name} = '{kind}')")
            for kind in FIELD_KINDS
        },
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exported and stored distributions of status, payment type, installments and score.

    Returns each value's row count and share on both sides, to expose new labels or distribution
    drift before the load. Export values that clean to null or are invalid numbers are excluded.
    """
    dataset = Dataset(spark, data_dir)

    def unpivot_values(df: DataFrame, is_stored: bool) -> DataFrame:
        string_exprs = (f"string({name}) AS {name}" for name in df.columns)
        flagged_df = df.selectExpr(f"{is_stored} AS is_stored", *string_exprs)
        return flagged_df.unpivot("is_stored", None, "column_name", "value")

    def clean_or_null(field: Field) -> Column:
        return when(~is_unreadable(field), clean_field(field)).alias(field.name)

    value_dfs = []
    for table, column_names in DRIFT_COLUMNS.items():
        export_df = dataset.export(table).select(
            *(clean_or_null(table.field(name)) for name in column_names)
        )
        value_dfs += [
            unpivot_values(dataset.stored(table).select(*column_names), True),
            unpivot_values(export_df, False),
        ]
    counts_df = (
        union_all(value_dfs)
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            expr("count_if(is_stored) stored_rows"),
            expr("count_if(!is_stored) export_rows"),
        )
    )
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum("stored_rows").alias("stored_total"),
        F.sum("export_rows").alias("export_total"),
    )
    return counts_df.join(broadcast(column_totals_df), "column_name").select(
        *counts_df.columns,
        try_divide("stored_rows", "stored_total").alias("stored_share"),
        try_divide("export_rows", "export_total").alias("export_share"),
    )


def export_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported orders by days of lateness relative to the latest preceding purchase date.

    The tail of the distribution shows how long late-arriving orders keep changing a day's metrics,
    and so when those are final. Only an order's first record counts, since a load drops duplicates.
    """
    raw_df = Dataset(spark, data_dir).export(ORDERS)
    purchase_date = fields.parse_date("order_purchase_timestamp").alias("purchased")
    min_blocks = BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    num_blocks = max(min_blocks, raw_df.count() // ROWS_PER_BLOCK)
    order_id = fields.parse_text("order_id").alias("order_id")
    deduped_df = keep_first(
        raw_df.select(ROW_POS, order_id, purchase_date), ORDERS.key
    ).drop("order_id")
    bucketed_df = with_quantile_blocks(
        materialize(deduped_df, "first-purchases"), ROW_POS, num_blocks
    )
    return (
        with_running_aggregates(
            bucketed_df, [], ROW_POS, newest=max_preceding(col("purchased"))
        )
        .filter(isnotnull("purchased"))
        .groupBy(expr("greatest(datediff(newest, purchased), 0) AS days_behind"))
        .agg(count("*").alias("records"), F.min(ROW_POS).alias("first_row_pos"))
    )


def _classify_field(field: Field) -> Column:
    kind = when(isnull(field.name), "null").when(fields.is_missing(field.name), "token")
    if field.data_type != TEXT:
        kind = kind.when(parse_field(field).isNull(), "bad")
    if field.data_type == TIME:
        kind = kind.when(fields.exceeds_scale(field.name), "rounded")
    elif field.data_type == AMOUNT:
        kind = kind.when(fields.exceeds_scale(field.name, places=2), "rounded")
    elif field.data_type == DATE:
        kind = kind.when(fields.has_time_of_day(field.name), "rounded")
    return kind.otherwise("intact")
