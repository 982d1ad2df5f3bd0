"""Specs for the shop's three tables. Readers, cleaning, validation and DDL derive from them."""

from __future__ import annotations

from dataclasses import dataclass

ROW_POS = "row_pos"
"""Name of the column that holds a record's unique position in file and arrival order."""

TEXT = "string"
TIME = "timestamp_ntz"
DATE = "date"
INT = "int"
TINYINT = "tinyint"
AMOUNT = "decimal(10,2)"

# Minimum and maximum value of each stored numeric type.
NUMERIC_RANGES = {
    TINYINT: ("-128", "127"),
    INT: ("-2147483648", "2147483647"),
    AMOUNT: ("-99999999.99", "99999999.99"),
}


@dataclass(frozen=True)
class Field:
    """Name, data type and constraints of a stored column."""

    name: str
    data_type: str
    required: bool = True
    max_chars: int | None = None
    max_bytes: int | None = None

    @property
    def is_number(self) -> bool:
        return self.data_type in NUMERIC_RANGES

    @property
    def has_limit(self) -> bool:
        return self.is_number or bool(self.max_chars or self.max_bytes)


@dataclass(frozen=True)
class Table:
    """A stored table's definition. Foreign key columns are named after the parent's primary key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    parent: Table | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def time_fields(self) -> list[Field]:
        """The timestamp and date fields."""
        return [field for field in self.fields if field.data_type in (TIME, DATE)]

    @property
    def linking_columns(self) -> list[str]:
        """The primary key and foreign key columns."""
        return list(dict.fromkeys(self.key + (self.parent.key if self.parent else ())))

    @property
    def schema(self) -> str:
        """DDL schema of the stored rows."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def raw_schema(self) -> str:
        """DDL schema of raw export records: `row_pos` and every field as an unparsed string."""
        return ", ".join(
            [f"{ROW_POS} bigint", *(f"{name} string" for name in self.columns)]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


ORDERS = Table(
    name="orders",
    fields=(
        Field("order_id", TEXT, max_chars=50),
        Field("customer_id", TEXT, max_chars=50),
        Field("order_status", TEXT, max_chars=20),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME, required=False),
        Field("order_delivered_carrier_date", TIME, required=False),
        Field("order_delivered_customer_date", TIME, required=False),
        Field("order_estimated_delivery_date", TIME),
    ),
    key=("order_id",),
)

PAYMENTS = Table(
    name="payments",
    fields=(
        Field("order_id", TEXT, max_chars=50),
        Field("payment_sequential", INT),
        Field("payment_type", TEXT, max_chars=20),
        Field("payment_installments", INT),
        Field("payment_value", AMOUNT),
    ),
    key=("order_id", "payment_sequential"),
    parent=ORDERS,
)

REVIEWS = Table(
    name="reviews",
    fields=(
        Field("review_id", TEXT, max_chars=50),
        Field("order_id", TEXT, max_chars=50),
        Field("review_score", TINYINT),
        Field("review_comment_title", TEXT, required=False, max_chars=255),
        Field("review_comment_message", TEXT, required=False, max_bytes=65_535),
        Field("review_creation_date", DATE),
        Field("review_answer_timestamp", TIME, required=False),
    ),
    key=("review_id",),
    parent=ORDERS,
)

CHILD_TABLES = (PAYMENTS, REVIEWS)
TABLES = (ORDERS, *CHILD_TABLES)
"""All tables in load order: the parent comes first."""

TABLES_BY_DEPTH = ((ORDERS,), CHILD_TABLES)
"""Tables grouped by dependency level. Tables in the same level can be processed concurrently."""
