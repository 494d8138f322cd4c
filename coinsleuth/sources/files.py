"""Scans and sinks.

Every reader takes an explicit schema so no job pays for (or is surprised by) type
inference, and every writer produces many records per file: one landing set per
feed, never one file per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coinsleuth import schemas


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one captured table ``<folder>/<name>.parquet`` with its declared schema."""
    schema = schema or schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder}/{name}.parquet")


def read_address_seeds(spark: SparkSession, path: str) -> DataFrame:
    """The investigator's address list: ``;``-separated CSV with a header."""
    return (spark.read.schema(schemas.SEED)
            .option("header", True).option("sep", ";")
            .option("quote", '"').option("escape", "\\").option("charToEscapeQuoteEscaping", "\\")
            .csv(path))


def read_ledger_csv(spark: SparkSession, folder: str, glob: str = "*.csv",
                    schema: T.StructType | None = None) -> DataFrame:
    """All landed ledger CSV files of a folder as one table, every column text.

    The header must name the columns in the declared order; text is never inferred
    as numbers, so signed amounts keep their sign.
    """
    return (spark.read.schema(schema or schemas.LEDGER_CSV)
            .option("header", True).option("enforceSchema", False)
            .option("quote", '"').option("escape", "\\")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True)
            .csv(folder))


def read_json_feed(spark: SparkSession, folder: str, glob: str = "*",
                   schema: T.StructType | None = None) -> DataFrame:
    """Landed JSON documents of one feed; a top-level array yields one row per element.

    A folder that exists but holds no matching file gives zero rows instead of failing.
    """
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(folder)


def with_found_fields(declared: T.DataType, found: T.DataType) -> T.DataType:
    """``declared`` plus the fields that only ``found`` has, at any depth."""
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(with_found_fields(declared.elementType, found.elementType))
    if not (isinstance(declared, T.StructType) and isinstance(found, T.StructType)):
        return declared
    there = {f.name: f.dataType for f in found.fields}
    names = {f.name.lower() for f in declared.fields}
    known = [T.StructField(f.name, with_found_fields(f.dataType, there.get(f.name, f.dataType)))
             for f in declared.fields]
    return T.StructType(known + [f for f in found.fields if f.name.lower() not in names])


def read_whole_json(spark: SparkSession, folder: str, declared: T.StructType) -> DataFrame:
    """Landed JSON documents with every field they carry; ``declared`` fields keep their types."""
    return read_json_feed(spark, folder, schema=with_found_fields(declared, read_json_feed(spark, folder).schema))


def write_address_seeds(seeds: DataFrame, path: str) -> None:
    """Write an address list in the form that ``read_address_seeds`` reads, to the character."""
    (seeds.select("address").write.option("header", True).option("sep", ";").option("quoteAll", True)
     .option("escape", "\\").option("charToEscapeQuoteEscaping", "\\")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_ledger_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet form of the ledger, whose timestamps may be legacy INT96 values.

    Amounts in this form are doubles that have lost their sign marker, so the table
    is read for inspection and reconciliation, not as input to the typed ledger.
    """
    return (spark.read.schema(schemas.LEDGER_PARQUET)
            .option("int96RebaseMode", "CORRECTED")
            .option("datetimeRebaseMode", "CORRECTED")
            .parquet(path))


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Opaque landing files as (path, modificationTime, length, content) records.

    Spark's scan passes over files without content, so those give no record.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def write_quoted_csv(df: DataFrame, path: str, mode: str = "append", by: Sequence[str] = ()) -> None:
    """Land tabular records as comma CSV with a header and every text value quoted.

    ``by`` names columns whose values become folders.
    """
    (df.write.mode(mode).partitionBy(*by).option("header", True).option("quoteAll", True)
     .option("escape", "\\").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json_texts(df: DataFrame, path: str, mode: str = "append", by: Sequence[str] = ()) -> None:
    """Land JSON documents given as text, one a line, with every field they came with.

    ``by`` names columns whose values become folders.
    """
    df.write.mode(mode).partitionBy(*by).text(path)


def write_json_feed(df: DataFrame, path: str, mode: str = "append") -> None:
    """Land JSON records as they are, NULL fields kept, many records per file."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
