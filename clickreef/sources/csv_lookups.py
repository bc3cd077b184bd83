"""Parse the raw lookup CSV files into typed tables.

The files carry a header row, CRLF line ends, sometimes a UTF-8 byte-order
mark, the literal text ``NULL`` for missing values (also in integer columns)
and day-first dates. They are parsed with Spark's own CSV parser and a declared
schema in FAILFAST mode, so a malformed line or date stops the job instead of
being dropped.

Two entry points share the options: :func:`read_lookup_csv` for files on
storage and :func:`parse_csv_bodies` for file bodies held in a table column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickreef.model import CAMPAIGNS_SCHEMA, EVENT_TYPES_SCHEMA, PAGE_HIERARCHY_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NULL",
    "dateFormat": "dd-MM-yyyy",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# Raw file name -> declared schema of the typed table.
LOOKUP_FILES = {
    "event_identifier.csv": EVENT_TYPES_SCHEMA,
    "page_hierarchy.csv": PAGE_HIERARCHY_SCHEMA,
    "campaign_identifier.csv": CAMPAIGNS_SCHEMA,
}

_BOM = "\ufeff"


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lookup CSV file from storage with its declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def parse_csv_bodies(bodies: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse whole CSV file texts held in column ``body`` into rows of ``schema``.

    The first line of each body is the header and is skipped; a byte-order
    mark and carriage returns are removed; blank trailing lines are ignored.
    """
    lines = bodies.select(
        F.posexplode(F.split(F.regexp_replace("body", "^" + _BOM, ""), "\r?\n")).alias("pos", "line")
    ).filter((F.col("pos") > 0) & (F.length("line") > 0))
    # FAILFAST rejects lines with too few or too many fields, bad numbers and
    # impossible dates.
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding")}
    parsed = lines.select(F.from_csv("line", schema.simpleString(), options).alias("r"))
    return parsed.select("r.*")


def parse_lookup_file(lookup_files: DataFrame, file_name: str) -> DataFrame:
    """Parse one raw lookup file of the ``lookup_files`` table by name."""
    schema = LOOKUP_FILES[file_name]
    return parse_csv_bodies(lookup_files.filter(F.col("file_name") == file_name), schema)
