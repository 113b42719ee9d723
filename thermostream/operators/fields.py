"""Which fields message bodies carry, known or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermostream.functions.messages import decode_body, parse_whole


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", "null")
        .when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Messages and arrival period per top-level field and JSON type.

    Bodies that are not valid UTF-8 or not one complete JSON object are left out.  A field that a
    body repeats with the same type counts once.
    """
    text = messages.where(F.is_valid_utf8(F.col("body").cast("string"))).select(
        "enqueued_time", decode_body(F.col("body")).alias("payload")
    )
    parts = parse_whole(F.col("payload"), "array<map<string, variant>>", "seal")
    # The parse is the only element of a generated column, so that it happens once per message.
    parsed = text.withColumn("parts", F.explode(F.array(parts)))
    seal = F.try_variant_get(F.get("parts", F.lit(1))["seal"], "$", "string")
    fields = F.transform(
        F.map_entries(F.get("parts", F.lit(0))),
        lambda entry: F.struct(entry["key"].alias("field"), _json_type(entry["value"]).alias("json_type")),
    )
    return (
        parsed.where(seal == F.xxhash64("payload").cast("string"))
        .select("enqueued_time", F.inline(F.array_distinct(fields)))
        .groupBy("field", "json_type")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("enqueued_time").alias("first_seen"),
            F.max("enqueued_time").alias("last_seen"),
        )
    )
