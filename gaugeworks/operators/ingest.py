"""From raw device messages to typed readings.

Each check is a column expression over the message table, so the whole path
from topic filter to typed row runs in whole-stage generated code. Payloads
are parsed once, into a flat description of the nine reading keys; only the
payloads the strict JVM JSON parser rejects go through the lenient Python
parser (an Arrow-batched pandas UDF), so the common path never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import iso_text
from ..functions.lenient_json import MEASURE_KEYS, READING_KEYS, describe_payloads, replace_topics
from ..functions.loose_values import safe_float, safe_int, text_or_json
from ..session import ship_package

SENSOR_FILTER = "iot/sensors/#"
FORWARD_TOPIC = "iot_logs"

# Stored column limits of a reading.
DEVICE_ID_MAX_CHARS = 100
STATUS_MAX_CHARS = 50
# Largest magnitudes below which a rounded measure fits its decimal type.
MEASURE_LIMITS = {"temperature": 1000, "humidity": 1000, "pressure": 100000, "battery_level": 1000}
MEASURE_PRECISION = {"temperature": 5, "humidity": 5, "pressure": 7, "battery_level": 5}


# ------------------------------------------------------------------ topics

def topic_filter_regex(subscription: str) -> str:
    """Java regex equivalent of an MQTT subscription filter.

    Levels split on '/'; '+' is exactly one level; a trailing '#' is any number
    of further levels, including none; other levels match literally.
    """
    levels = subscription.split("/")
    out = []
    for i, level in enumerate(levels):
        last = i == len(levels) - 1
        if level == "#" and last:
            out.append("(?:/.*)?" if i > 0 else ".*")
            continue
        piece = "[^/]*" if level == "+" else "\\Q" + level.replace("\\E", "\\E\\\\E\\Q") + "\\E"
        out.append(piece if i == 0 else "/" + piece)
    return "(?s)^" + "".join(out) + r"(?![\s\S])"


_END_MARK = "end of payload"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: rows sharing a ``seq`` are landed copies.

    Copies are few, so rows are not searched for them before the shuffle. A plan that
    reads the result in several places also shuffles the messages only once that way.
    """
    return messages.repartition("seq").dropDuplicates(["seq"])


def filter_topic(messages: DataFrame, subscription: str = SENSOR_FILTER) -> DataFrame:
    """Messages whose topic matches the subscription filter."""
    return (distinct_messages(messages)
            .where(F.col("topic").rlike(topic_filter_regex(subscription)))
            .select("seq", "topic", "payload", "arrival_ts"))


# ------------------------------------------------------------------ parsing

def _field_struct_type() -> T.StructType:
    fields = [T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
              T.StructField("device_key", T.StringType()),
              T.StructField("metadata_merged", T.StringType())]
    for k in READING_KEYS:
        fields += [T.StructField(f"{k}_kind", T.StringType()), T.StructField(f"{k}_text", T.StringType())]
    for k in MEASURE_KEYS:
        fields.append(T.StructField(f"{k}_num", T.DoubleType()))
    fields.append(T.StructField("signal_strength_int", T.LongType()))
    return T.StructType(fields)


FIELD_STRUCT = _field_struct_type()
FIELD_COLUMNS = [f.name for f in FIELD_STRUCT.fields]


@F.pandas_udf(FIELD_STRUCT)
def _describe_lenient(bodies, topics):
    return describe_payloads(bodies, topics)


def _variant_kind(e: Column, s: Column) -> Column:
    return (F.when(e.isNull(), F.lit("absent"))
            .when(s == "VOID", F.lit("null"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("number")))


_KEY_VALUES = "struct<" + ",".join(f"{k}:variant" for k in READING_KEYS) + ">"


def _jvm_description(df: DataFrame) -> DataFrame:
    """Describe the Variant ``__v`` of every row of ``df``.

    One cast takes the values of all keys out of the Variant. Each value and its
    type name are projected once, so the expressions that follow read columns
    instead of walking the Variant again in every branch.
    """
    fields = F.try_variant_get(F.col("__v"), "$", _KEY_VALUES)
    step = df.select("*", fields.alias("__fields"))
    step = step.select(*df.columns, *[F.col(f"__fields.{k}").alias(f"__e_{k}") for k in READING_KEYS])
    step = step.select("*", *[F.schema_of_variant(F.col(f"__e_{k}")).alias(f"__s_{k}") for k in READING_KEYS])
    cols = []
    kinds = {}
    for k in READING_KEYS:
        e, s = F.col(f"__e_{k}"), F.col(f"__s_{k}")
        kind = _variant_kind(e, s)
        kinds[k] = F.col(f"{k}_kind")
        text = (F.when(s == "STRING", F.variant_get(e, "$", "string"))
                .when(e.isNotNull() & (s != "VOID"), F.to_json(e)))
        cols += [kind.alias(f"{k}_kind"), text.alias(f"{k}_text")]
    step = step.select("*", *cols)
    more = []
    for k in MEASURE_KEYS:
        more.append(F.when(kinds[k] == "number", F.try_variant_get(F.col(f"__e_{k}"), "$", "double"))
                    .alias(f"{k}_num"))
    more.append(F.when(kinds["signal_strength"] == "number",
                       F.try_variant_get(F.col("__e_signal_strength"), "$", "bigint")).alias("signal_strength_int"))
    dk, dt = kinds["device_id"], F.col("device_id_text")
    device_key = (F.when(dk == "absent", F.lit("unknown")).when(dk == "null", F.lit("None"))
                  .when(dk == "boolean", F.when(dt == "true", F.lit("True")).otherwise(F.lit("False")))
                  .otherwise(dt))
    meta, mk, topic = F.col("__e_metadata"), kinds["metadata"], F.col("topic")
    merged = (F.when(mk == "absent", F.to_json(F.create_map(F.lit("mqtt_topic"), topic)))
              .when(mk == "object", F.to_json(F.map_concat(
                  F.map_filter(meta.cast("map<string,variant>"), lambda key, _: key != F.lit("mqtt_topic")),
                  F.create_map(F.lit("mqtt_topic"), topic.cast("variant"))))))
    more += [device_key.alias("device_key"), merged.alias("metadata_merged")]
    return step.select("*", *more)


def _computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once for a row.

    Spark puts the expression of a selected column into every filter that reads it and
    moves such filters towards the source: a payload would be parsed dozens of times,
    and all of them by the lenient parser. The output of a generator stays in its place.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def _with_strict_value(df: DataFrame, column: str) -> DataFrame:
    """Adds ``__v``: the text's JSON value, or null if the lenient parser must decide.

    The Variant parser stops after the first value and forgets how a number was
    written. Parsed as the first element of an array whose second is a mark, text
    with anything after its value fails or has no mark in second place. Texts that
    hold the mark themselves, and device ids that are neither text nor whole
    numbers, are left to the lenient parser.
    """
    body, pair = F.col(column), F.col("__pair")
    parsed = _computed_once(df, F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_MARK}"]'))).alias("__pair"))
    whole = ~body.contains(_END_MARK) & F.try_variant_get(pair, "$[1]", "string").eqNullSafe(F.lit(_END_MARK))
    id_type = F.schema_of_variant(F.try_variant_get(pair, "$[0].device_id", "variant"))
    plain = F.coalesce(id_type.isin("STRING", "VOID", "BOOLEAN", "BIGINT"), F.lit(True))
    return _computed_once(parsed, F.when(whole & plain, F.variant_get(pair, "$[0]", "variant")).alias("__v")).drop("__pair")


def parse_messages(messages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Decode and describe every distinct message.

    Adds ``body`` (UTF-8 text or null), ``accepted``, ``reason``
    (``invalid_utf8``, ``invalid_json`` or ``not_object``), ``device_key`` and
    the per-key description columns of :data:`FIELD_COLUMNS`. With ``fields``, only
    those of them are worked out: Spark does not drop the unread ones by itself.
    """
    ship_package(messages.sparkSession)
    read = (messages.select("seq", "topic", "payload", "arrival_ts")
            .withColumn("body", F.try_validate_utf8(F.col("payload").cast("string"))))
    base = _with_strict_value(read, "body")
    keep = ["seq", "topic", "payload", "arrival_ts", "body"]
    strict = _jvm_description(base.where(F.col("__v").isNotNull()))
    is_obj = F.col("__v_schema").startswith("OBJECT")
    strict = strict.withColumn("__v_schema", F.schema_of_variant("__v"))
    desc_cols = [c for c in FIELD_COLUMNS if c not in ("accepted", "reason") and (fields is None or c in fields)]
    strict = _computed_once(strict.select(*keep, "__v_schema", *[F.col(c).alias(f"__{c}") for c in desc_cols]),
                            is_obj.alias("accepted"), F.when(~is_obj, F.lit("not_object")).alias("reason"),
                            *[F.when(is_obj, F.col(f"__{c}")).alias(c) for c in desc_cols])
    lenient = (_computed_once(base.where(F.col("__v").isNull() & F.col("body").isNotNull()),
                              _describe_lenient(F.col("body"), F.col("topic")).alias("__d"))
               .select(*keep, *[F.col(f"__d.{c}").alias(c) for c in ("accepted", "reason", *desc_cols)]))
    broken = (read.where(F.col("body").isNull())
              .select(*keep, F.lit(False).alias("accepted"), F.lit("invalid_utf8").alias("reason"),
                      *[F.lit(None).cast(FIELD_STRUCT[c].dataType).alias(c) for c in desc_cols]))
    cols = [*keep, "accepted", "reason", *desc_cols]
    return strict.select(*cols).unionByName(lenient.select(*cols)).unionByName(broken.select(*cols))


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Per message: body, acceptance, rejection reason and device key."""
    return parse_messages(distinct_messages(messages), ["device_key"]).select(
        "seq", "topic", "arrival_ts", "body", "accepted", "reason", "device_key")


@F.pandas_udf(T.StringType())
def _replace_topics(bodies, topics):
    return replace_topics(bodies, topics)


def forwarded_records(accepted: DataFrame) -> DataFrame:
    """``seq, topic, key, value, arrival_ts`` of accepted messages for the message log.

    ``value`` is the message's JSON object with its topic as ``mqtt_topic``; ``key`` is
    its device id if that is text, and null otherwise."""
    ship_package(accepted.sparkSession)
    read = _with_strict_value(accepted.withColumn("body", F.col("payload").cast("string")), "body")
    fields = F.map_filter(F.col("__v").cast("map<string,variant>"), lambda k, _: k != F.lit("mqtt_topic"))
    strict = F.to_json(F.map_concat(fields, F.create_map(F.lit("mqtt_topic"), F.col("topic").cast("variant"))))
    key = F.when((F.col("device_id_kind") == "string") & (F.col("device_id_text") != ""), F.col("device_id_text"))
    rows = lambda df, value: df.select("seq", F.lit(FORWARD_TOPIC).alias("topic"), key.alias("key"),
                                       value.alias("value"), "arrival_ts")
    return rows(read.where("__v is not null"), strict).unionByName(
        rows(read.where("__v is null"), _replace_topics("body", "topic")))


# ------------------------------------------------------------------ validation

#: What :func:`validate` and :func:`normalize` read of a message's description.
VALIDATED_FIELDS = ["device_id_kind", "device_id_text"]
NORMALIZED_FIELDS = [c for c in FIELD_COLUMNS if c not in ("device_key", "metadata_kind", "metadata_text")]


def validate(parsed: DataFrame) -> DataFrame:
    """Adds ``valid``, ``valid_reason`` and ``device_id`` to accepted rows."""
    kind, text = F.col("device_id_kind"), F.col("device_id_text")
    valid = (kind == "string") & (text != "")
    return (parsed.withColumn("valid", valid)
            .withColumn("valid_reason", F.when(valid, F.lit(None).cast("string"))
                        .when(kind == "absent", F.lit("missing_device_id"))
                        .otherwise(F.lit("invalid_device_id")))
            .withColumn("device_id", F.when(valid, text)))


def validate_readings(parsed_accepted: DataFrame) -> DataFrame:
    return validate(parsed_accepted).select(
        "seq", "device_id", "valid", F.col("valid_reason").alias("reason"))


# ------------------------------------------------------------------ normalising

def normalize(valid_rows: DataFrame) -> DataFrame:
    """The nine reading fields with defaults for absent keys; ``ok`` is false
    with ``bad_metadata`` when metadata is null or not an object."""
    ts_kind = F.col("timestamp_kind")
    ts_text = (F.when(ts_kind == "absent", iso_text("arrival_ts"))
               .otherwise(text_or_json(ts_kind, F.col("timestamp_text"))))
    st_kind = F.col("status_kind")
    status = (F.when(st_kind == "absent", F.lit("normal"))
              .otherwise(text_or_json(st_kind, F.col("status_text"))))
    out = valid_rows.withColumn("timestamp_text", ts_text)
    for k in MEASURE_KEYS:
        out = out.withColumn(k, safe_float(F.col(f"{k}_kind"), F.col(f"{k}_text"), F.col(f"{k}_num")))
    ok = F.col("metadata_merged").isNotNull()
    return (out.withColumn("signal_strength",
                           safe_int(F.col("signal_strength_kind"), F.col("signal_strength_text"),
                                    F.col("signal_strength_int")))
            .withColumn("status", status)
            .withColumn("metadata", F.col("metadata_merged"))
            .withColumn("ok", ok)
            .withColumn("normalize_reason", F.when(~ok, F.lit("bad_metadata"))))


NORMALIZED_COLUMNS = ["seq", "device_id", "timestamp_text", "temperature", "humidity", "pressure",
                      "battery_level", "signal_strength", "status", "metadata", "ok"]


def normalize_readings(valid_rows: DataFrame) -> DataFrame:
    return normalize(valid_rows).select(*NORMALIZED_COLUMNS, F.col("normalize_reason").alias("reason"))


# ------------------------------------------------------------------ storage types

# ISO-8601 date or date-time: 'T' or space, optional seconds and fraction,
# optional 'Z' or numeric offset (ignored: the wall clock is kept).
ISO_TIMESTAMP = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?"
                 r"(?:Z|z|[+-]\d{2}(?::?\d{2})?)?\z")


def parse_iso_wall_clock(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of an ISO-8601 text, or null."""
    day = F.regexp_extract(text, ISO_TIMESTAMP, 1)
    clock = F.regexp_extract(text, ISO_TIMESTAMP, 2)
    joined = F.when(clock == "", day).otherwise(F.concat(day, F.lit(" "), clock))
    return F.when(text.rlike(ISO_TIMESTAMP), joined.try_cast("timestamp_ntz"))


def _rounded(x: Column) -> Column:
    # Shortest decimal form of the double, then half-away-from-zero to 2 places.
    return F.round(x.try_cast(T.DecimalType(38, 18)), 2)


def enforce(normalized_ok: DataFrame) -> DataFrame:
    """Storage types; ``accepted`` false with the first failing rule's reason
    (``bad_timestamp``, ``out_of_range``, ``too_long``)."""
    ts = parse_iso_wall_clock(F.col("timestamp_text"))
    out = _computed_once(normalized_ok, ts.alias("__ts"), *[_rounded(F.col(k)).alias(f"__{k}") for k in MEASURE_KEYS])
    misfit = F.lit(False)
    for k in MEASURE_KEYS:
        bad = F.col(k).isNotNull() & (F.col(f"__{k}").isNull()
                                      | (F.abs(F.col(f"__{k}")) >= F.lit(MEASURE_LIMITS[k])))
        misfit = misfit | bad
    sig = F.col("signal_strength")
    misfit = misfit | (sig.isNotNull() & ((sig < F.lit(-(2 ** 31))) | (sig > F.lit(2 ** 31 - 1))))
    too_long = ((F.length("device_id") > DEVICE_ID_MAX_CHARS)
                | (F.coalesce(F.length("status"), F.lit(0)) > STATUS_MAX_CHARS))
    reason = (F.when(F.col("__ts").isNull(), F.lit("bad_timestamp"))
              .when(misfit, F.lit("out_of_range"))
              .when(too_long, F.lit("too_long")))
    out = _computed_once(out, reason.alias("schema_reason")).withColumn("accepted", F.col("schema_reason").isNull())
    acc = F.col("accepted")
    typed = [F.when(acc, F.col("__ts")).alias("timestamp")]
    for k in MEASURE_KEYS:
        typed.append(F.when(acc, F.col(f"__{k}").cast(T.DecimalType(MEASURE_PRECISION[k], 2))).alias(k))
    typed += [F.when(acc, sig.cast("int")).alias("signal_strength"),
              F.when(acc, F.col("status")).alias("status"),
              F.when(acc, F.col("metadata")).alias("metadata")]
    keep = [c for c in out.columns
            if c not in ("timestamp", "signal_strength", "status", "metadata", *MEASURE_KEYS)
            and not c.startswith("__")]
    return out.select(*keep, *typed)


ENFORCED_COLUMNS = ["seq", "device_id", "timestamp", "temperature", "humidity", "pressure",
                    "battery_level", "signal_strength", "status", "metadata", "accepted"]


def enforce_schema(normalized_ok: DataFrame) -> DataFrame:
    return enforce(normalized_ok).select(*ENFORCED_COLUMNS, F.col("schema_reason").alias("reason"))


# ------------------------------------------------------------------ registry

def mark_registered(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Adds ``registered``: the device_id equals a registry id exactly.

    The registry side is a distinct key projection; Spark broadcasts it when
    its measured size is under the broadcast threshold and otherwise runs a
    shuffle join, so a large registry still works.
    """
    ids = devices.select(F.col("device_id").alias("__rid")).distinct()
    return (readings.join(ids, readings["device_id"] == ids["__rid"], "left")
            .withColumn("registered", F.col("__rid").isNotNull()).drop("__rid"))


def split_registered(readings: DataFrame, devices: DataFrame) -> DataFrame:
    return mark_registered(readings, devices).select(
        "seq", "device_id", "registered",
        F.when(~F.col("registered"), F.lit("unregistered_device")).alias("reason"))
