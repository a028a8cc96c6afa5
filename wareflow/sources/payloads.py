"""Landed API responses: one JSON document per row, parsed with Spark's VARIANT type.

``try_parse_json`` parses each body once into a VARIANT (null when the text is not valid
JSON); fields are then read by path without re-parsing text. A response must fit in one
task, which holds for API pages; scale comes from many responses, not large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text from this length on can be valid JSON and still be more than a VARIANT holds.
LARGE_TEXT = 2**24

MARKED = "__marked"
DOC = "__doc"
ELEMENTS = "__elements"


def with_elements(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Add ``__doc`` (the parsed body, null when malformed) and ``__elements`` (its array
    elements, null when the document is not a JSON array).

    The parser ignores what follows the first value, so the body is parsed as the first element of an
    array whose second is the body's own hash. Only if that is found there is the body one whole value.

    A valid body that is too large for VARIANT raises an error, so that it isn't taken for malformed.
    """
    mark = F.xxhash64(body)
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(","), mark.cast("string"), F.lit("]")))
    payloads = payloads.withColumn(MARKED, parsed)
    whole = F.try_variant_get(F.col(MARKED), "$[1]", "bigint") == mark
    as_texts = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), "array<string>", {"maxStringLen": str(2**31 - 1)})
    too_large = F.concat(F.lit("a response is valid JSON but too large to parse, characters: "), F.length(body).cast("string"))
    doc = F.when(whole, F.try_variant_get(F.col(MARKED), "$[0]", "variant")).when(
        (F.length(body) >= LARGE_TEXT) & F.col(MARKED).isNull() & as_texts.isNotNull(), F.raise_error(too_large).cast("variant")
    )
    return payloads.withColumn(DOC, doc).drop(MARKED).withColumn(
        ELEMENTS, F.try_variant_get(F.col(DOC), "$", "array<variant>")
    )


def is_string(value: Column) -> Column:
    """True when a VARIANT value is a JSON string."""
    return F.schema_of_variant(value) == F.lit("STRING")


def text_at(value: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as is, numbers in their decimal spelling,
    objects and arrays as JSON; null when missing or JSON null."""
    return F.try_variant_get(value, path, "string")


def as_json(value: Column) -> Column:
    """A VARIANT value written back as JSON text (non-ASCII characters kept as they are)."""
    return F.to_json(value)


def explode_elements(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element: ``keep`` columns, ``pos`` (0-based) and ``element``."""
    return parsed.where(F.col(ELEMENTS).isNotNull()).select(
        *keep, F.posexplode(F.col(ELEMENTS)).alias("pos", "element")
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed response files under ``path`` as ``(file, body)``, one row per whole file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("body")
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed response files under ``path`` as one row per array element: ``file, pos, raw``.

    Every file must hold a JSON array; a file holding anything else (an error object,
    truncated text) raises, so a load never half-reads a bad response.
    """
    files = with_elements(read_landed_files(spark, path))
    bad = files.where(F.col(ELEMENTS).isNull()).select("file").limit(1).collect()
    if bad:
        raise ValueError(f"landed response is not a JSON array: {bad[0]['file']}")
    return explode_elements(files, ["file"]).select("file", F.col("pos").cast("int").alias("pos"),
                                                     as_json(F.col("element")).alias("raw"))
