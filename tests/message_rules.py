"""A plain-Python statement of the message checks, one message at a time,
used to test the Spark implementation."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FLOAT_RE = re.compile(r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\s*$", re.I)
INT_RE = re.compile(r"^\s*[+-]?\d+\s*$")
ISO_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(?:Z|z|[+-]\d{2}(?::?\d{2})?)?$")
LIMITS = {"temperature": 1000, "humidity": 1000, "pressure": 100000, "battery_level": 1000}


def iso(ts: dt.datetime) -> str:
    return ts.isoformat()


def json_text(v) -> str:
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def safe_float(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and FLOAT_RE.match(v):
        return float(v.strip())
    return None


def safe_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -(2 ** 63) <= v < 2 ** 63 else None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        r = int(v)
        return r if -(2 ** 63) <= r < 2 ** 63 else None
    if isinstance(v, str) and INT_RE.match(v):
        r = int(v.strip())
        return r if -(2 ** 63) <= r < 2 ** 63 else None
    return None


def parse_ts(text):
    if text is None:
        return None
    m = ISO_RE.match(text)
    if not m:
        return None
    day, clock = m.group(1), m.group(2)
    try:
        if not clock:
            return dt.datetime.fromisoformat(day)
        if len(clock) == 5:
            clock += ":00"
        if "." in clock:
            head, frac = clock.split(".")
            clock = head + "." + (frac + "000000")[:6]
        return dt.datetime.fromisoformat(day + " " + clock)
    except ValueError:
        return None


def round2(x: float):
    try:
        d = Decimal(repr(x))
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def check(seq, topic, payload: bytes, arrival: dt.datetime) -> dict:
    """Outcome of one message through parse, validate, normalize and enforce."""
    try:
        body = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return {"seq": seq, "reason": "invalid_utf8"}
    try:
        obj = json.loads(body)
    except ValueError:
        return {"seq": seq, "reason": "invalid_json"}
    if not isinstance(obj, dict):
        return {"seq": seq, "reason": "not_object"}
    if "device_id" not in obj:
        return {"seq": seq, "reason": "missing_device_id"}
    did = obj["device_id"]
    if not isinstance(did, str) or did == "":
        return {"seq": seq, "reason": "invalid_device_id"}
    ts_text = iso(arrival) if "timestamp" not in obj else (
        None if obj["timestamp"] is None else obj["timestamp"] if isinstance(obj["timestamp"], str)
        else json_text(obj["timestamp"]))
    status = "normal" if "status" not in obj else (
        None if obj["status"] is None else obj["status"] if isinstance(obj["status"], str)
        else json_text(obj["status"]))
    meta = obj.get("metadata", {}) if "metadata" in obj else {}
    if not isinstance(meta, dict):
        return {"seq": seq, "reason": "bad_metadata"}
    meta = dict(meta)
    meta["mqtt_topic"] = topic
    ts = parse_ts(ts_text)
    if ts is None:
        return {"seq": seq, "reason": "bad_timestamp"}
    out = {"seq": seq, "reason": None, "device_id": did, "timestamp": ts, "status": status, "metadata": meta}
    for k in LIMITS:
        v = safe_float(obj.get(k))
        if v is None:
            out[k] = None
            continue
        r = round2(v)
        if r is None or abs(r) >= LIMITS[k]:
            return {"seq": seq, "reason": "out_of_range"}
        out[k] = r
    sig = safe_int(obj.get("signal_strength"))
    if sig is not None and not (-(2 ** 31) <= sig < 2 ** 31):
        return {"seq": seq, "reason": "out_of_range"}
    out["signal_strength"] = sig
    if len(did) > 100 or (status is not None and len(status) > 50):
        return {"seq": seq, "reason": "too_long"}
    return out
