"""Readers for the staging feeds under their declared text schemas.

Feeds are never inferred: the schema is always given, so a malformed file
cannot change column types. Parquet is the default; delimited text in the
Hive default layout (``\\x01`` separated, ``\\N`` for NULL) and CSV with a
header are also read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerhouse.functions.parse import int_text
from layerhouse.schemas import META_TABLES, META_TYPE, STAGING

CONTROL = {"f_meta_tables": META_TABLES, "f_meta_type": META_TYPE}


def read_staging(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one feed at ``path`` with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "hive_text":
        return (
            reader.option("sep", "\x01")
            .option("nullValue", "\\N")
            .option("quote", "")
            .option("escape", "")
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    raise ValueError(f"unknown feed format: {fmt}")


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A staging feed (``stg_billing``, ``stg_issue``, ``stg_payment``, ``stg_traffic``)."""
    if name not in STAGING:
        raise KeyError(f"not a staging feed: {name}")
    return read_staging(spark, table_path(source_dir, name), STAGING[name])


def read_text_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A staging feed from its lines of delimited text, in table ``txt_<feed>``.

    Fields stand in the feed's column order with \\x01 between them; \\N is
    NULL, empty text stays empty, missing last fields are NULL and extra ones
    are ignored. Line ends inside a value end the line too.
    """
    lines = spark.read.schema("line string").parquet(table_path(source_dir, name.replace("stg_", "txt_", 1)))
    lines = lines.select(F.explode(F.split("line", "\r\n|\r|\n")).alias("line"))
    fields = lines.select(F.split("line", "\x01").alias("f"))

    def value(place: int, field):
        text = F.nullif(F.get("f", F.lit(place)), F.lit("\\N"))
        return (text if field.dataType.typeName() == "string" else int_text(text)).alias(field.name)

    return fields.select(*[value(i, field) for i, field in enumerate(STAGING[name].fields)])


def read_control(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A control table of the metadata-driven load."""
    return read_staging(spark, table_path(source_dir, name), CONTROL[name])
