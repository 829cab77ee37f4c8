"""A plain-Python model of the consumer's per-record rules, used as the
brute-force side of the ingest tests (one record at a time, no Spark)."""

import base64
import binascii
import json
import math
import re
from datetime import datetime
from decimal import Decimal, InvalidOperation

B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\Z")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\Z")


def decode(data):
    """(payload, error, obj)"""
    if not B64.match(data):
        return None, "base64", None
    raw = base64.b64decode(data)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, "utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return text, "json", None
    if not isinstance(obj, dict):
        return text, "not_object", None
    return text, None, obj


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def exact_decimal(v):
    if is_number(v):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        return Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def storable(obj):
    keys = ("symbol", "timestamp", "price", "price_change", "pct_change", "volume")
    if not all(k in obj for k in keys):
        return False
    if not isinstance(obj["symbol"], str):
        return False
    ts = obj["timestamp"]
    if not isinstance(ts, str) or not ISO.match(ts):
        return False
    if any(exact_decimal(obj[k]) is None for k in ("price", "price_change", "pct_change")):
        return False
    vol = obj["volume"]
    return vol is None or (isinstance(vol, int) and not isinstance(vol, bool)) or (
        isinstance(vol, str) and vol.isdigit() and vol.isascii())


def check(obj, threshold=1.0):
    """(anomaly, check_error)"""
    if "pct_change" not in obj:
        return False, False
    pct = obj["pct_change"]
    if not is_number(pct):
        return False, True
    anomaly = not (isinstance(pct, float) and math.isnan(pct)) and abs(pct) > threshold
    return anomaly, anomaly and not is_number(obj.get("price"))


def summary(records):
    """{(shard, batch): [processed, archived, stored, anomalies, errors]} over distinct records."""
    out = {}
    for r in records:
        c = out.setdefault((r["shard_id"], r["batch_id"]), [0, 0, 0, 0, 0])
        _, err, obj = decode(r["data"])
        if obj is None:
            c[4] += 1
            continue
        c[1] += 1
        if storable(obj):
            c[2] += 1
        anomaly, bad = check(obj)
        c[3] += int(anomaly)
        c[4] += int(bad)
        c[0] += int(not bad)
    return out


def alert_message(obj):
    sym = obj.get("symbol", "UNKNOWN")
    return f"ANOMALY DETECTED: {sym} moved {obj['pct_change']:+.2f}% to ${obj['price']:.2f}"
