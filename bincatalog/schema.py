"""The three relations the catalogue works with, as Spark schemas.

* ``BINARY_FILE_SCHEMA`` - one row per stored object, exactly what Spark's
  ``binaryFile`` reader produces (path, modificationTime, length, content).
* ``METADATA_SCHEMA`` - the six values extracted from one file.
* ``CATALOG_SCHEMA`` - the append-only catalogue table.
"""

from __future__ import annotations

from pyspark.sql import types as T

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modificationTime", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("file_type", T.StringType(), True),
        T.StructField("architecture", T.StringType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("imports", T.IntegerType(), True),
        T.StructField("exports", T.IntegerType(), True),
    ]
)
METADATA_COLUMNS = [f.name for f in METADATA_SCHEMA.fields]

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("file_path", T.StringType(), True),
        T.StructField("size", T.IntegerType(), True),
        T.StructField("file_type", T.StringType(), True),
        T.StructField("architecture", T.StringType(), True),
        T.StructField("imports", T.IntegerType(), True),
        T.StructField("exports", T.IntegerType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
# Catalogue columns a caller supplies; ``id`` is assigned on insert.
RECORD_COLUMNS = [c for c in CATALOG_COLUMNS if c != "id"]
# Columns whose values describe a file (everything but identity and time).
VALUE_COLUMNS = ["size", "file_type", "architecture", "imports", "exports"]

# Labels the extractor produces; anything else in the catalogue is free text.
FILE_TYPES = ("DLL", "EXE")
ARCHITECTURES = ("x64", "x32")

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
