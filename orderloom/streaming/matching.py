"""Join a stream of reviews to a stream of orders, regardless of arrival order.

A stream-stream join would keep all reviews of an order in a single state partition indefinitely.
Instead, the state has one entry per review and one per order, which each batch's reviews look up.
Reviews that arrive before their order are buffered in a table, which is read only when an order
with pending reviews arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.fields import is_missing
from orderloom.functions.measures import days_between
from orderloom.operators.cleaning import clean_field
from orderloom.operators.skew import salted_join
from orderloom.session import cached, union_all
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import Location, create_scratch_folder
from orderloom.sources.parquet_table import ParquetTable
from orderloom.streaming.replay import replay
from orderloom.streaming.runner import (
    MicroBatch,
    StreamOptions,
    track_key_states,
    start,
)
from orderloom.tables import ORDERS, REVIEWS, ROW_POS, Table

_REVIEW_SCHEMA = "review_id string, order_id string, review_score bigint"
_ORDER_SCHEMA = "customer_id string, order_status string"
_ORDER_FIELDS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]


class ReviewMatcher:
    """Write matched reviews to `matches` and buffer those awaiting their order in `parked`."""

    def __init__(self, root: Location):
        self.matches = ParquetTable(
            root / "matches", f"{_REVIEW_SCHEMA}, {_ORDER_SCHEMA}, days_to_review int"
        )
        self.parked = ParquetTable(
            root / "parked", f"{_REVIEW_SCHEMA}, review_creation_date date"
        )

    def start(
        self, reviews: DataFrame, orders: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        """Start the query that writes each review once its order arrives, with no timeout.

        Reviews and orders are deduplicated by key, keeping the first record. The state stores raw
        fields because a cleaned score is non-nullable, which would change the state schema in a
        batch with no orders.
        """
        keyed_streams = [
            _select_keyed_records(reviews, REVIEWS, self.parked.columns),
            _select_keyed_records(orders, ORDERS, _ORDER_FIELDS),
            reviews.selectExpr(f"'{ORDERS.name}' AS entity", "order_id AS id"),
        ]
        seen_in_earlier_batch = expr(
            "min(batch_time) < max(batch_time) AS came_up_before"
        )
        states = track_key_states(
            union_all(keyed_streams, fill=True), ["entity", "id"], seen_in_earlier_batch
        )
        return start(
            states.filter(~is_missing("id") & isnotnull(ROW_POS)), self._write, options
        )

    def waiting(self) -> DataFrame:
        """Return the pending reviews whose order has not arrived yet."""
        return self.parked.read()

    def _write(self, batch: MicroBatch) -> None:
        """Write a micro-batch's matched reviews and buffer the unmatched ones.

        Matches are written first so that a retried batch still finds the pending reviews.
        """
        orders = _select_cleaned_fields(batch.rows, ORDERS, _ORDER_FIELDS)
        reviews = _select_cleaned_fields(
            batch.rows.filter("is_new"), REVIEWS, self.parked.columns
        )
        reviews = reviews.filter(isnotnull("order_id"))
        write_pending = self.parked.append
        if not batch.rows.filter("is_new AND came_up_before").isEmpty():
            reviews = reviews.union(self.parked.read())
            write_pending = self.parked.replace

        days_to_review = days_between(
            "order_purchase_timestamp", "review_creation_date"
        )
        joined = salted_join(
            reviews, orders.withColumn("met", lit(True)), ORDERS.key, "review_id"
        )
        with cached(joined.withColumn("days_to_review", days_to_review)) as joined:
            self.matches.append(
                joined.filter("met").select(self.matches.columns), batch.name
            )
            write_pending(
                joined.filter("met IS NULL").select(self.parked.columns), batch.name
            )
        self.matches.compact()
        self.parked.compact()


def stream_reviews_await_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reviews and orders exports and return the reviews matched to an order."""
    dataset = Dataset(spark, data_dir)
    matcher = ReviewMatcher(create_scratch_folder(spark, "review-matches"))
    replay(matcher.start, dataset.export(REVIEWS), dataset.export(ORDERS))
    return matcher.matches.read()


def _select_keyed_records(
    records: DataFrame, table: Table, columns: list[str]
) -> DataFrame:
    return records.selectExpr(
        f"'{table.name}' AS entity", f"{table.key[0]} AS id", ROW_POS, *columns
    )


def _select_cleaned_fields(
    states: DataFrame, table: Table, columns: list[str]
) -> DataFrame:
    records = states.filter(col("entity") == table.name)
    return records.select(
        *(clean_field(table.field(name)).alias(name) for name in columns)
    )
