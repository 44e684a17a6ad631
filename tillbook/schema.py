"""Declarative schemas and constraints for the five business tables.

Readers, converters, checks, merges and deletes are all driven by these declarations.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]
"""DataFrames by table name."""

ColumnTypes = Mapping[str, str]
"""Spark SQL types by column name."""


def to_ddl(columns: ColumnTypes) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Select exactly `columns` from `df`, in the given order and cast to the given types."""
    return df.selectExpr(
        *(
            f"cast({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


class FieldKind(Enum):
    """The logical type of a column. The enum value is its Spark SQL type."""

    TEXT = "string"
    DATE = "date"
    INTEGER = "bigint"
    MONEY = "decimal(18,2)"
    FLAG = "boolean"


@dataclass(frozen=True)
class Field:
    """A required column.

    A field with a `parent` is a foreign key and has the same name as that table's primary key. If `cascades` is set,
    deleting the parent deletes the row (ON DELETE CASCADE); otherwise the row blocks the delete (ON DELETE RESTRICT).
    `default` is the raw value to use when the entire column is missing from an input.
    """

    name: str
    kind: FieldKind = FieldKind.TEXT
    unique: bool = False
    parent: str | None = None
    cascades: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A business table. Its first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def unique_fields(self) -> list[Field]:
        return [field for field in self.fields if field.unique]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    def types(self, *names: str) -> dict[str, str]:
        """Return the Spark SQL types of the named columns, or of all columns if no names are given."""
        return {
            field.name: field.kind.value
            for field in self.fields
            if not names or field.name in names
        }

    def delivery_types(self) -> dict[str, str]:
        """Return the column types of raw records: source sequence number, every field as a string, and arrival time."""
        return {
            "record_no": "bigint",
            **dict.fromkeys(self.columns, "string"),
            "received_at": "timestamp",
        }

    @property
    def schema(self) -> str:
        return to_ddl(self.types())

    @property
    def delivery_schema(self) -> str:
        return to_ddl(self.delivery_types())


USERS = Table(
    "users",
    (
        Field("user_id"),
        Field("first_name"),
        Field("last_name"),
        Field("email", unique=True),
        Field("country"),
        Field("signup_date", FieldKind.DATE),
        Field("segment"),
        Field("is_active", FieldKind.FLAG),
        Field("loyalty_score", FieldKind.INTEGER),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id"),
        Field("name"),
        Field("category"),
        Field("price", FieldKind.MONEY),
        Field("currency"),
        Field("inventory_count", FieldKind.INTEGER),
        Field("is_active", FieldKind.FLAG),
    ),
)

ORDERS = Table(
    "orders",
    (
        Field("order_id"),
        Field("user_id", parent="users", cascades=True),
        Field("order_date", FieldKind.DATE),
        Field("status"),
        Field("shipping_method"),
        Field("discount_amount", FieldKind.MONEY, default="0"),
        Field("total_amount", FieldKind.MONEY),
        Field("currency"),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id"),
        Field("order_id", parent="orders", cascades=True),
        Field("product_id", parent="products"),
        Field("quantity", FieldKind.INTEGER),
        Field("unit_price", FieldKind.MONEY),
        Field("line_total", FieldKind.MONEY),
    ),
)

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id"),
        Field("order_id", parent="orders", cascades=True),
        Field("payment_date", FieldKind.DATE),
        Field("amount", FieldKind.MONEY),
        Field("status"),
        Field("payment_method"),
        Field("transaction_reference"),
    ),
)

DEPENDENCY_TIERS = ((USERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS, PAYMENTS))
"""Tables in dependency order, parents first. Tables in the same tier do not depend on each other."""

TABLES = {table.name: table for tier in DEPENDENCY_TIERS for table in tier}

# Statuses are free text. Metrics recognize only these exact values.
SUCCEEDED = "succeeded"
FAILED = "failed"
CANCELLED = "cancelled"
PROCESSING = "processing"

# A variant's name is another product's name followed by a space and one of these suffixes.
VARIANT_SUFFIXES = ("Plus", "Mini", "XL")
