"""The lenient JSON dialect of device payloads, for the few payloads that the
strict JVM parser rejects.

Device payloads follow Python's ``json`` rules: the literals ``NaN``,
``Infinity`` and ``-Infinity`` are numbers and a repeated key keeps its last
value. Spark's Variant parser accepts neither, so payloads it rejects are sent,
in Arrow batches, through :func:`describe_payloads`, which returns exactly the
field description the JVM path builds for the others.
"""

from __future__ import annotations

import json
import math

import pandas as pd

# The keys of a reading message that the ingest step looks at.
READING_KEYS = ("device_id", "timestamp", "temperature", "humidity", "pressure",
                "battery_level", "signal_strength", "status", "metadata")
MEASURE_KEYS = ("temperature", "humidity", "pressure", "battery_level")

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _json_text(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _as_float(value) -> float:
    """Numbers beyond the range of a double are infinite, as in JSON text like 1e999."""
    try:
        return float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf


def _storable(value):
    """Text without lone surrogates, which UTF-8 has no form for."""
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else value


def _as_int(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if INT64_MIN <= value <= INT64_MAX else None
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return None
        v = int(value)
        return v if INT64_MIN <= v <= INT64_MAX else None
    return None


def describe(body: str | None, topic: str | None) -> dict:
    """Field description of one payload text under the lenient dialect."""
    out = {"accepted": False, "reason": None, "device_key": None, "metadata_merged": None}
    for k in READING_KEYS:
        out[f"{k}_kind"] = None
        out[f"{k}_text"] = None
    for k in MEASURE_KEYS:
        out[f"{k}_num"] = None
    out["signal_strength_int"] = None
    try:
        obj = json.loads(body)
    except (ValueError, TypeError, RecursionError):
        out["reason"] = "invalid_json"
        return out
    if not isinstance(obj, dict):
        out["reason"] = "not_object"
        return out
    out["accepted"] = True
    for k in READING_KEYS:
        if k not in obj:
            out[f"{k}_kind"] = "absent"
            continue
        v = obj[k]
        kind = _kind(v)
        out[f"{k}_kind"] = kind
        if kind == "string":
            out[f"{k}_text"] = v
        elif kind != "null":
            out[f"{k}_text"] = _json_text(v)
        if k in MEASURE_KEYS and kind == "number":
            out[f"{k}_num"] = _as_float(v)
        if k == "signal_strength" and kind == "number":
            out["signal_strength_int"] = _as_int(v)
    if "device_id" not in obj:
        out["device_key"] = "unknown"
    else:
        v = obj["device_id"]
        kind = _kind(v)
        out["device_key"] = (v if kind == "string" else "None" if kind == "null"
                             else ("True" if v else "False") if kind == "boolean"
                             else _json_text(v))
    meta = obj.get("metadata", {}) if "metadata" in obj else {}
    if isinstance(meta, dict):
        merged = dict(meta)
        merged["mqtt_topic"] = topic
        out["metadata_merged"] = _json_text(merged)
    return out


def describe_payloads(bodies: pd.Series, topics: pd.Series) -> pd.DataFrame:
    """Vectorised entry point for a pandas UDF returning a struct."""
    rows = [{k: _storable(v) for k, v in describe(b, t).items()} for b, t in zip(bodies, topics)]
    return pd.DataFrame(rows)


def replace_topics(bodies: pd.Series, topics: pd.Series) -> pd.Series:
    """JSON objects with ``mqtt_topic`` set; of a repeated key the last value counts."""
    return pd.Series([json.dumps(json.loads(b) | {"mqtt_topic": t}) for b, t in zip(bodies, topics)], dtype=object)
