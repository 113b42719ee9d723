"""Decode hub message bodies into readings and encode readings back.

A body is UTF-8 JSON of one object with the fields ``timestamp``
(``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six digits,
UTC), ``deviceId`` (a 32-bit integer) and ``temperature`` (a number; bare
``NaN`` and the quoted texts ``NaN``, ``Infinity`` and ``-Infinity`` are
accepted).  Anything else in a field makes that field null; a body that is
not a JSON object makes every field null.  All expressions are built-in
Spark functions, so they run inside the JVM on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

# The event time layout on the wire, and the layout used to render it.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
EVENT_TIME_PARSE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The body as JSON is read with the event time kept as text, so that only the
# exact wire layout is accepted (Spark's own timestamp reader also takes dates,
# zones and epoch numbers).
_WIRE = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("deviceId", IntegerType()),
        StructField("temperature", DoubleType()),
    ]
)


def decode_body(body: Column) -> Column:
    """Message bytes as UTF-8 text; a null body stays null."""
    return body.cast("string")


def parse_event_time(text: Column) -> Column:
    """Wire-format event time text as a UTC timestamp, else null."""
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(EVENT_TIME_PARSE_FORMAT)),
    )


# Passing an explicit option keeps Catalyst from rewriting each field access
# into a separate single-field parse of the same payload.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def _seal(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def parse_whole(payload: Column, schema: str | StructType, field: str) -> Column:
    """The payload parsed as the first element of a list, before a seal of its own.

    A payload that is cut off, or followed by anything but white space, spoils the list or shifts the
    seal, a hash of the payload in ``field`` of the second element.
    """
    listed = F.concat(F.lit("["), payload, F.lit(f',{{"{field}":"'), _seal(payload), F.lit('"}]'))
    return F.from_json(listed, schema, _JSON_OPTIONS)


def _wires(payload: Column) -> Column:
    return parse_whole(payload, ArrayType(_WIRE), "timestamp")


def _quoted_infinity(payload: Column) -> Column:
    """Whether the temperature is one of the two texts for infinite values (not a bare word or 1e999)."""
    value = F.from_json(payload, "temperature variant", _JSON_OPTIONS)["temperature"]
    text = F.try_variant_get(value, "$", "string").isin("Infinity", "-Infinity")
    return (F.schema_of_variant(value) == "STRING") & text


def _reading_of(payload: Column, wires: Column) -> Column:
    wire = F.when(F.get(wires, F.lit(1))["timestamp"] == _seal(payload), F.get(wires, F.lit(0)))
    endless = F.abs(wire["temperature"]) == F.lit(float("inf"))
    return F.when(
        payload.isNotNull(),
        F.struct(
            parse_event_time(wire["timestamp"]).alias("timestamp"),
            wire["deviceId"].alias("deviceId"),
            F.when(~endless, wire["temperature"])
            .when(_quoted_infinity(payload), wire["temperature"])
            .alias("temperature"),
        ),
    )


def parse_reading(payload: Column) -> Column:
    """The reading struct ``(timestamp, deviceId, temperature)`` of a payload.

    Null for a null payload; all fields null when the payload is not a
    JSON object.
    """
    return _reading_of(payload, _wires(payload))


# A whole text that is one JSON number.
NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def repair_reading(payload: Column) -> Column:
    """The reading of a badly formatted payload, like ``parse_reading``.

    A byte order mark at the start is dropped, and a temperature sent as text counts if the whole text
    is one finite JSON number.
    """
    bare = F.regexp_replace(payload, "^\ufeff", "")
    reading = parse_reading(bare)
    texts = parse_whole(bare, "array<struct<temperature: string, seal: string>>", "seal")
    text = F.when(F.get(texts, F.lit(1))["seal"] == _seal(bare), F.get(texts, F.lit(0))["temperature"])
    number = F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))
    finite = F.when(F.abs(number) < F.lit(float("inf")), number)
    return reading.withField("temperature", F.coalesce(reading["temperature"], finite))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``payload`` (body text) and ``json`` (parsed reading) to envelopes.

    The payload is parsed exactly once per message: the parse is the single
    element of a generated column, so filters on the parsed fields (such as
    validity) stay above it instead of being pushed down as a second parse.
    """
    payload = F.col("payload")
    with_payload = messages.withColumn("payload", decode_body(F.col("body")))
    parsed = with_payload.withColumn(
        "_wires", F.explode(F.array(_wires(payload)))
    )
    return parsed.withColumn("json", _reading_of(payload, F.col("_wires"))).drop("_wires")


def valid_reading() -> Column:
    """A message is valid when its temperature parsed."""
    return F.col("json.temperature").isNotNull()


def event_time_text(ts: Column) -> Column:
    """A timestamp rendered in the wire layout, always six fraction digits."""
    return F.date_format(ts, EVENT_TIME_FORMAT)


def encode_reading(ts: Column, device_id: Column, temperature: Column) -> Column:
    """JSON body text of a reading; a null temperature is written as ERROR.

    Numbers use Java's shortest round-tripping form, NaN is written bare and
    the infinities as the quoted texts the decoder accepts, so decoding the
    body gives the reading back.
    """
    ts_json = F.when(ts.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit('"'), event_time_text(ts), F.lit('"'))
    )
    device_json = F.coalesce(device_id.cast("string"), F.lit("null"))
    temp_json = (
        F.when(temperature.isNull(), F.lit('"ERROR"'))
        .when(F.isnan(temperature), F.lit("NaN"))
        .when(temperature == F.lit(float("inf")), F.lit('"Infinity"'))
        .when(temperature == F.lit(float("-inf")), F.lit('"-Infinity"'))
        .otherwise(temperature.cast("string"))
    )
    return F.concat(
        F.lit('{"timestamp": '),
        ts_json,
        F.lit(', "deviceId": '),
        device_json,
        F.lit(', "temperature": '),
        temp_json,
        F.lit("}"),
    )
