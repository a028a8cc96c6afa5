"""Delimited-text sources: exported tables read with a declared schema, never inferred.

Files are UTF-8 with a header line. Quotes inside a value are doubled, so backslashes and line breaks
stand for themselves. A null is nothing between two commas, an empty text is a pair of quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

# How values are written, for reading and writing alike.
FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}

# Most rows of a written file. A file is read by one task, so this bounds the task, whatever the table's size.
ROWS_PER_FILE = 500_000

# Decimals are read this wide, so that digits beyond the declared scale are noticed.
WIDE = DecimalType(38, 18)


def _exact(name: str, declared: DataType) -> Column:
    """The column as declared; a decimal that the declared type can't hold exactly raises an error."""
    if not isinstance(declared, DecimalType):
        return F.col(name)
    value = F.col(name).cast(declared)
    message = F.concat(F.lit(f"{name} does not fit {declared.simpleString()}: "), F.col(name).cast("string"))
    return F.when(F.col(name).isNull() | (value == F.col(name)), value).otherwise(F.raise_error(message)).cast(declared).alias(name)


def read_csv(spark: SparkSession, path: str, schema: StructType, fail_fast: bool = True, **options) -> DataFrame:
    """Read CSV files with a header under ``path`` as ``schema``.

    With ``fail_fast`` a row that does not fit the schema (wrong type, wrong column count, other column
    names) fails the read instead of turning into nulls. A value may hold line breaks, so each file is
    read by one task; large exports should come in several files.
    """
    wide = StructType([StructField(f.name, WIDE if isinstance(f.dataType, DecimalType) else f.dataType) for f in schema])
    # The parser takes text equal to the null marker for null, so the marker is one that no file holds.
    settings = FORMAT | {"nullValue": f"null-{uuid.uuid4().hex}", "multiLine": "true", "enforceSchema": "false"}
    reader = spark.read.schema(wide).option("mode", "FAILFAST" if fail_fast else "PERMISSIVE").options(**settings | options)
    return reader.csv(path).select(*[_exact(f.name, f.dataType) for f in schema])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header (full rebuild of ``path``); ``read_csv`` gives the same rows.

    A large table comes in more files, not in larger ones.
    """
    df.write.mode("overwrite").options(maxRecordsPerFile=ROWS_PER_FILE, **FORMAT).csv(path)
