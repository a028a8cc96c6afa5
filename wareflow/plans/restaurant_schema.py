"""Declared schema of the restaurant tables: column types, required columns, text limits,
primary keys and relationships. The load job and the data-quality reports share it."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "order_lines": _schema(
        ("row_id", LongType()), ("order_id", StringType()), ("created_at", TimestampNTZType()),
        ("item_id", StringType()), ("quantity", IntegerType()), ("cust_id", LongType()),
        ("delivery", BooleanType()), ("add_id", LongType()),
    ),
    "addresses": _schema(
        ("add_id", LongType()), ("delivery_address1", StringType()), ("delivery_address2", StringType()),
        ("delivery_city", StringType()), ("delivery_zipcode", StringType()),
    ),
    "menu_items": _schema(
        ("item_id", StringType()), ("sku", StringType()), ("item_name", StringType()),
        ("item_cat", StringType()), ("item_size", StringType()), ("item_price", DecimalType(10, 2)),
    ),
    "ingredients": _schema(
        ("ing_id", StringType()), ("ing_name", StringType()), ("ing_weight", IntegerType()),
        ("ing_meas", StringType()), ("ing_price", DecimalType(5, 2)),
    ),
    "recipes": _schema(
        ("row_id", LongType()), ("recipe_id", StringType()), ("ing_id", StringType()), ("quantity", IntegerType()),
    ),
    "inventory": _schema(("inv_id", LongType()), ("item_id", StringType()), ("quantity", IntegerType())),
    "staff": _schema(
        ("staff_id", StringType()), ("first_name", StringType()), ("last_name", StringType()),
        ("position", StringType()), ("hourly_rate", DecimalType(5, 2)),
    ),
    "rota": _schema(
        ("row_id", LongType()), ("rota_id", StringType()), ("date", TimestampNTZType()),
        ("shift_id", StringType()), ("staff_id", StringType()),
    ),
    "shifts": _schema(
        ("shift_id", StringType()), ("day_of_week", StringType()), ("start_time", IntegerType()),
        ("end_time", IntegerType()),
    ),
}

# Columns that must not be null: every column, except the optional second address line.
REQUIRED: dict[str, list[str]] = {
    name: [f.name for f in schema.fields if (name, f.name) != ("addresses", "delivery_address2")]
    for name, schema in SCHEMAS.items()
}

# Longest text, in characters, that each declared varchar column accepts.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "order_lines": {"order_id": 10, "item_id": 10},
    "addresses": {"delivery_address1": 200, "delivery_address2": 200, "delivery_city": 50, "delivery_zipcode": 20},
    "menu_items": {"item_id": 10, "sku": 20, "item_name": 100, "item_cat": 100, "item_size": 10},
    "ingredients": {"ing_id": 10, "ing_name": 200, "ing_meas": 20},
    "recipes": {"recipe_id": 20, "ing_id": 10},
    "inventory": {"item_id": 10},
    "staff": {"staff_id": 20, "first_name": 20, "last_name": 20, "position": 100},
    "rota": {"rota_id": 20, "shift_id": 20, "staff_id": 20},
    "shifts": {"shift_id": 20, "day_of_week": 10},
}

PRIMARY_KEYS: dict[str, list[str]] = {
    "order_lines": ["row_id"],
    "addresses": ["add_id"],
    "menu_items": ["item_id"],
    "ingredients": ["ing_id"],
    "recipes": ["row_id"],
    "inventory": ["inv_id"],
    "staff": ["staff_id"],
    "rota": ["row_id"],
    "shifts": ["shift_id"],
}

# (child table, child column, parent table, parent column). The inventory's item_id holds an
# ingredient id, so it is checked against ingredients, as the stock reports join it.
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("order_lines", "item_id", "menu_items", "item_id"),
    ("order_lines", "add_id", "addresses", "add_id"),
    ("recipes", "recipe_id", "menu_items", "sku"),
    ("recipes", "ing_id", "ingredients", "ing_id"),
    ("inventory", "item_id", "ingredients", "ing_id"),
    ("rota", "staff_id", "staff", "staff_id"),
    ("rota", "shift_id", "shifts", "shift_id"),
]

# Parents load before children, so references are checked against loaded rows.
LOAD_ORDER = ["menu_items", "addresses", "ingredients", "staff", "shifts", "order_lines", "recipes", "inventory", "rota"]
