"""Topic records: reading them, batch or streaming, and decoding their JSON.

A topic record has `key` and `value` bytes, `topic`, `partition`, `offset` and
`timestamp` (the record time, when it was consumed), as Spark's Kafka source
delivers them; stored captures use the same columns. Keys are JSON objects
`{tagSet, name, clazz, id}`; values are JSON objects
`{refSiteId, assetId, siteDate, value, latesValue, ts}`.

Decoding parses each payload once into a VARIANT and checks JSON types there,
so that truncated text, the text `null`, quoted or boolean readings and
non-integer times are told apart exactly; all of it is built-in and stays in
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagroll.functions.time import epoch_ms

TELEMETRY_TOPIC = "plant.telemetry.active.json"
HEARTBEAT_TOPIC = "plant.telemetry.heartbeat.json"

# JSON property names of the key and of the value, and the columns they fill.
KEY_FIELDS = (("tagSet", "tag_set"), ("name", "name"), ("clazz", "clazz"), ("id", "id"))
TEXT_FIELDS = (("refSiteId", "ref_site_id"), ("assetId", "asset_id"), ("siteDate", "site_date"))
READING_FIELDS = (("value", "value"), ("latesValue", "latest_value"))

_INTEGER = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


# ---------------------------------------------------------------- reading --

def topic_records(raw: DataFrame, dedupe: bool = False) -> DataFrame:
    """Topic columns as (topic, part, seq, arrival_ms, key, value).

    With dedupe, a record delivered twice under the same offset appears once;
    the decode-and-window path does not need it, because the last-arrived
    choice and the heartbeat reduction are indifferent to identical copies.
    """
    out = raw.select(F.col("topic"), F.col("partition").cast("int").alias("part"),
                     F.col("offset").cast("bigint").alias("seq"),
                     epoch_ms(F.col("timestamp")).alias("arrival_ms"), F.col("key"), F.col("value"))
    return out.dropDuplicates(["topic", "part", "seq"]) if dedupe else out


def heartbeat_changelog(raw: DataFrame, dedupe: bool = False) -> DataFrame:
    """Heartbeat topic records with `deleted`, true exactly when the value is
    SQL NULL; an empty value or the text null is not a delete."""
    return topic_records(raw, dedupe).withColumn("deleted", F.col("value").isNull())


def kafka_stream(spark: SparkSession, topic: str, options: dict,
                 starting_offsets: str = "earliest", clock: str = "record") -> DataFrame:
    """A streaming read of one topic through Spark's Kafka source. `options`
    carries the `kafka.*` client settings (servers, security).

    `clock` says what a record's time is: `record`, the timestamp its producer or
    broker gave it, or `consumption` (see with_clock)."""
    reader = (spark.readStream.format("kafka").option("subscribe", topic)
              .option("startingOffsets", starting_offsets).option("failOnDataLoss", "true"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return with_clock(reader.load().select("key", "value", "topic", "partition", "offset", "timestamp"), clock)


def with_clock(records: DataFrame, clock: str) -> DataFrame:
    """Topic records whose `timestamp` follows the `record` or `consumption` clock.
    The latter is the time at which the micro-batch that reads them began. Spark logs
    it with the batch, so a batch that is run again keeps it."""
    if clock not in ("record", "consumption"):
        raise ValueError(f"clock is 'record' or 'consumption', not {clock!r}")
    return records.withColumn("timestamp", F.current_timestamp()) if clock == "consumption" else records


# --------------------------------------------------------------- decoding --

# Follows a payload while it is parsed, so that text after the JSON value shows.
_END = "end of record"


def _parse(b: Column) -> Column:
    """The one JSON value of a payload; null if the bytes are not UTF-8 or hold
    anything else besides white space. The parser stops after a first value, so
    the payload is parsed as an array that has to end with a mark of our own."""
    text = b.cast("string")
    row = F.try_parse_json(F.concat(F.lit("["), F.when(F.is_valid_utf8(text), text), F.lit(f', "{_END}"]')))
    return F.when(F.try_variant_get(row, "$[1]", "string") == _END, F.try_variant_get(row, "$[0]", "variant"))


def _type(v: Column, prop: str) -> Column:
    """JSON type of one property: null when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{prop}", "variant"))


def _text(v: Column, prop: str) -> Column:
    return F.try_variant_get(v, f"$.{prop}", "string")


# Text that may have been a JSON number.
_NUMERIC = r"\A-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?\z"


def _written_text(v: Column, prop: str, payload: str) -> Column:
    """A property as text, where a number keeps its written form: 7.50 is another id
    than 7.5. Parsed values have lost that form, so it is read from the payload."""
    text = _text(v, prop)
    written = F.regexp_extract(F.col(payload).cast("string"), rf'"{prop}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(text.rlike(_NUMERIC) & (written.try_cast("double") == text.try_cast("double")), written).otherwise(text)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _reading_ok(v: Column, prop: str, reading_type: str) -> Column:
    t = _type(v, prop)
    if reading_type == "variant":
        scalar = ~(t.startswith("OBJECT") | t.startswith("ARRAY"))
    else:
        scalar = t.rlike(_NUMBER_PATTERN)
    return t.isNull() | (t == "VOID") | scalar


def _ts_ok(v: Column) -> Column:
    t = _type(v, "ts")
    return t.isNull() | (t == "VOID") | t.isin(*_INTEGER)


def _reading(v: Column, prop: str, reading_type: str) -> Column:
    if reading_type == "variant":
        x = F.try_variant_get(v, f"$.{prop}", "variant")
        return F.when(~F.is_variant_null(x), x)
    return F.try_variant_get(v, f"$.{prop}", "double")


def classify_records(records: DataFrame, kind: str = "telemetry", reading_type: str = "double") -> DataFrame:
    """Parse key and value and add `reason`: null for an accepted record,
    else a short label of why it cannot be decoded.

    kind is 'telemetry' or 'heartbeat'. For heartbeats a value that is SQL
    NULL is a tombstone, accepted when the key is. reading_type 'double'
    accepts numeric readings only; 'variant' accepts any JSON scalar.
    """
    # The payloads are parsed inside a one-row generator: predicates on the
    # parsed values cannot be pushed below it, so each payload is parsed once
    # instead of once per test that reads it.
    parsed = records.select("*", F.inline(F.array(F.struct(_parse(F.col("key")).alias("_k"),
                                                           _parse(F.col("value")).alias("_v")))))
    k, v = F.col("_k"), F.col("_v")
    tombstone = F.col("value").isNull() if kind == "heartbeat" else F.lit(False)
    reason = (F.when(~_is_object(k), F.lit("key is not a JSON object"))
              .when(_text(k, "name").isNull(), F.lit("key has no name"))
              .when(tombstone, F.lit(None).cast("string"))
              .when(F.col("value").isNull(), F.lit("value is missing"))
              .when(~_is_object(v), F.lit("value is not a JSON object"))
              .when(~_reading_ok(v, "value", reading_type), F.lit("reading has a wrong type"))
              .when(~_reading_ok(v, "latesValue", reading_type), F.lit("second reading has a wrong type"))
              .when(~_ts_ok(v), F.lit("ts is not an integer")))
    return parsed.withColumn("reason", reason)


def decoded_columns(kind: str = "telemetry", reading_type: str = "double") -> list:
    k, v = F.col("_k"), F.col("_v")
    cols = [F.col("part"), F.col("seq"), F.col("arrival_ms")]
    cols += [_written_text(k, prop, "key").alias(name) for prop, name in KEY_FIELDS]
    if kind == "heartbeat":
        cols += [F.try_variant_get(v, "$.ts", "bigint").alias("ts"), F.col("deleted")]
        return cols
    cols += [_written_text(v, prop, "value").alias(name) for prop, name in TEXT_FIELDS]
    cols += [_reading(v, prop, reading_type).alias(name) for prop, name in READING_FIELDS]
    cols += [F.try_variant_get(v, "$.ts", "bigint").alias("ts")]
    return cols


def decode_telemetry(records: DataFrame, reading_type: str = "double") -> DataFrame:
    """Accepted telemetry records as typed rows (see TELEMETRY_COLUMNS)."""
    c = classify_records(records, "telemetry", reading_type)
    return c.filter(F.col("reason").isNull()).select(*decoded_columns("telemetry", reading_type))


def decode_heartbeats(changelog: DataFrame) -> DataFrame:
    """Accepted heartbeat records as changelog rows; tombstones have null ts."""
    c = classify_records(changelog, "heartbeat")
    return c.filter(F.col("reason").isNull()).select(*decoded_columns("heartbeat"))


def rejected_records(records: DataFrame, kind: str = "telemetry", reading_type: str = "double") -> DataFrame:
    """Records that cannot be decoded, with raw bytes and the reason."""
    c = classify_records(records, kind, reading_type)
    return c.filter(F.col("reason").isNotNull()).select(
        "topic", "part", "seq", "arrival_ms", "key", "value", "reason")


def reading_types(records: DataFrame) -> DataFrame:
    """`value_type`, the JSON type class of each record's reading: unparsed,
    number, string, boolean, null, absent or other."""
    v = F.col("_v")
    t = _type(v, "value")
    kind = (F.when(~_is_object(v), F.lit("unparsed"))
            .when(t.isNull(), F.lit("absent"))
            .when(t == "VOID", F.lit("null"))
            .when(t.rlike(_NUMBER_PATTERN), F.lit("number"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("other")))
    return records.select(F.inline(F.array(F.struct(_parse(F.col("value")).alias("_v"))))).select(kind.alias("value_type"))


# --------------------------------------------------------------- encoding --

def _finite(x: Column) -> Column:
    """JSON has no NaN or infinity, so such a reading is left out."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def encode_rows(rows: DataFrame, explicit_nulls: bool = False) -> DataFrame:
    """Serialise output rows to the wire format: `key` is the tag key as
    `{tagSet, name, clazz, id}` and `value` the ten output fields. Null
    properties are left out unless explicit_nulls. Other columns are kept."""
    doubles = {c for c, kind in rows.dtypes if kind == "double"}
    reading = lambda c: _finite(F.col(c)) if c in doubles else F.col(c)
    opts = {"ignoreNullFields": "false" if explicit_nulls else "true"}
    key = F.to_json(F.struct(F.col("tag_set").alias("tagSet"), F.col("name"),
                             F.col("myclass").alias("clazz"), F.col("id")), opts)
    value = F.to_json(F.struct(
        F.col("tag_set").alias("tagSet"), F.col("name"), F.col("myclass"),
        F.col("ref_site_id").alias("refSiteId"), F.col("asset_id").alias("assetId"),
        F.col("site_date").alias("siteDate"), reading("value").alias("value"),
        reading("latest_value").alias("latestValue"), F.col("ts"), F.col("id")), opts)
    return rows.withColumns({"key": key, "value": value})
