"""Which fields JSON texts carry, without knowing their shape.

Values are taken apart one level of nesting at a time, for all texts at once, until no objects
or arrays are left. Nothing is inferred or declared, so a field that no schema knows counts too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinsleuth.session import cut_lineage


def json_kind(value: Column) -> Column:
    """object, array, string, number, boolean or null, as the value is written in the JSON."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").otherwise("number"))


def parts(value: Column, kind: Column) -> Column:
    """The entries of an object, or the elements of an array under the name ``[]``."""
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    elements = F.transform(F.try_variant_get(value, "$", "array<variant>"),
                           lambda x: F.struct(F.lit("[]").alias("key"), x.alias("value")))
    return F.when(kind == "object", entries).otherwise(elements)


def json_records(texts: DataFrame, body: str) -> DataFrame:
    """``texts`` with a row per record and its ``value``: an object, or each object of a top-level array.

    Malformed texts, and those that hold something else, give none.
    """
    parsed = texts.withColumn("value", F.try_parse_json(body)).drop(body)
    parsed = parsed.where(F.col("value").isNotNull()).withColumn("kind", json_kind(F.col("value")))
    listed = F.when(F.col("kind") == "object", F.array("value")).when(
        F.col("kind") == "array", F.try_variant_get("value", "$", "array<variant>"))
    return (parsed.withColumn("value", F.explode(listed)).withColumn("kind", json_kind(F.col("value")))
            .where(F.col("kind") == "object"))


def field_inventory(texts: DataFrame, body: str, group: str, seen: str) -> DataFrame:
    """Every (``group``, path, type) in the records of ``texts``, with counts and first and last ``seen``.

    ``occurrences`` counts values and ``records`` the records that hold at least one. A path joins names
    by dots and adds ``[]`` for the elements of an array.
    """
    level = cut_lineage(json_records(texts.select(group, seen, body), body)
                        .withColumns({"record": F.monotonically_increasing_id(), "path": F.lit("")}))
    counts = []
    while not level.isEmpty():
        name = F.col("part.key")
        path = (F.when(F.col("kind") == "array", F.concat("path", name)).when(F.col("path") == "", name)
                .otherwise(F.concat_ws(".", "path", name)))
        inside = (level.withColumn("part", F.explode(parts(F.col("value"), F.col("kind"))))
                  .select(group, seen, "record", path.alias("path"), F.col("part.value").alias("value"))
                  .withColumn("kind", json_kind(F.col("value"))))
        nested = F.col("kind").isin("object", "array")
        # Only objects and arrays are taken apart further; of other values the type is enough.
        inside = cut_lineage(inside.withColumn("value", F.when(nested, F.col("value"))))
        counts.append(inside.groupBy(group, "path", "kind", "record", seen).agg(F.count("*").alias("times")))
        level = inside.where(nested)
    if not counts:
        counts = [level.select(group, "path", "kind", "record", seen, F.lit(0).cast("long").alias("times"))]
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more)
    return every.groupBy(group, "path", F.col("kind").alias("type")).agg(
        F.sum("times").alias("occurrences"), F.count("*").alias("records"),
        F.min(seen).alias("first_seen"), F.max(seen).alias("last_seen"))
