"""JSON column helpers for keeping whole records next to their typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_raw(*cols: str | Column) -> Column:
    """The given columns as one JSON object; nulls are written, non-ASCII text is kept."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def json_fields(raw: Column, fields: list[str]) -> list[Column]:
    """Top-level fields of JSON text as strings (numbers in their decimal spelling); a missing
    field is null."""
    doc = F.try_parse_json(raw)
    return [F.try_variant_get(doc, f"$.{name}", "string").alias(name) for name in fields]
