"""Consumer rules: decoding, storing, anomaly checks, counters, archive and store."""

import base64
import json
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

import consumer_model as model
from tickflow import schemas
from tickflow.operators import ingest
from tickflow.sources import tables

ARRIVAL = datetime(2025, 11, 4, 16, 5, tzinfo=timezone.utc)

# A made-up tick message in the producer's shape, for the tests only.
BASE = {"symbol": "ZORB", "name": "Zorb Works", "price": 48.25, "price_change": 0.12,
        "pct_change": 0.25, "volume": 7300, "timestamp": "2025-11-04T15:40:12+00:00",
        "date": "2025-11-04", "hour": "15", "source": "simulator"}


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def batch(spark, payloads, batch_id=1, raw=False):
    rows = []
    for i, p in enumerate(payloads):
        data = p if raw else b64(p if isinstance(p, str) else json.dumps(p))
        rows.append(("shard-1", f"{batch_id:04d}{i:06d}", batch_id, i, ARRIVAL, "k", data))
    return spark.createDataFrame(rows, schemas.DELIVERY_RECORDS)


def counters(spark, payloads, raw=False):
    r = ingest.ingest_summary(batch(spark, payloads, raw=raw)).first()
    return (r.processed, r.archived, r.stored, r.anomalies, r.errors)


def with_(**kw):
    d = dict(BASE)
    for k, v in kw.items():
        if v is KeyError:
            d.pop(k, None)
        else:
            d[k] = v
    return d


@pytest.mark.parametrize("payloads,expected", [
    ([BASE], (1, 1, 1, 0, 0)),
    ([with_(symbol="QUILL", price=9.75, pct_change=2.75)], (1, 1, 1, 1, 0)),
    ([with_(symbol="MOSS", pct_change=0.9999)], (1, 1, 1, 0, 0)),
    ([with_(symbol=s, pct_change=p) for s, p in zip(["ZORB", "QUILL", "MOSS"], [-0.4, 3.5, 0.0])], (3, 3, 3, 1, 0)),
    ([with_(pct_change=1.0)], (1, 1, 1, 0, 0)),
    ([with_(pct_change=-1.5)], (1, 1, 1, 1, 0)),
    ([BASE, BASE], (2, 2, 2, 0, 0)),
    (["{}"], (1, 1, 0, 0, 0)),
    ([with_(pct_change=KeyError)], (1, 1, 0, 0, 0)),
    ([with_(pct_change=None)], (0, 1, 0, 0, 1)),
    ([with_(pct_change="1.5")], (0, 1, 1, 0, 1)),
    ([with_(pct_change=1.5, price=KeyError)], (0, 1, 0, 1, 1)),
    (["not json"], (0, 0, 0, 0, 1)),
    (["[1]"], (0, 0, 0, 0, 1)),
])
def test_batch_counters(spark, payloads, expected):
    assert counters(spark, payloads) == expected


def test_undecodable_records_fail_alone(spark):
    bad_utf8 = base64.b64encode(b"\xff\xfe{}").decode()
    assert counters(spark, ["@@@", bad_utf8, b64(json.dumps(BASE))], raw=True) == (1, 1, 1, 0, 2)
    errs = {r.decode_error for r in ingest.decode_ticks(batch(spark, ["@@@", bad_utf8], raw=True)).collect()}
    assert errs == {"base64", "utf8"}


def test_a_second_value_after_the_object_is_not_json(spark):
    texts = ['{"a": 1}{"b": 2}', '{"a": 1} trailing', '{"a": {"b": "}{"}}', ' {"a": [1, {"b": 2}]} ']
    errs = [r.decode_error for r in ingest.decode_ticks(batch(spark, texts)).orderBy("position").collect()]
    assert errs == ["json", "json", None, None]


def test_nan_is_a_number_but_never_an_anomaly(spark):
    text = json.dumps(with_(pct_change=float("nan")))
    assert "NaN" in text
    assert counters(spark, [text]) == (1, 1, 0, 0, 0)


def test_archive_key_uses_arrival_hour(spark):
    r = ingest.archive_raw(batch(spark, [BASE])).first()
    assert r.archive_key == "year=2025/month=11/day=04/hour=16/ZORB_2025-11-04T15-40-12-00-00.json"
    assert json.loads(r.payload) == BASE


def test_two_spellings_of_one_instant_are_one_key(spark):
    later = with_(timestamp="2025-11-04T16:40:12+01:00", price=228.0)
    store = ingest.upsert_ticks(batch(spark, [BASE, later])).collect()
    assert len(store) == 1 and float(store[0].price) == 228.0


def test_alert_text(spark):
    r = ingest.anomaly_alerts(batch(spark, [with_(symbol="QVLT", pct_change=1.525, price=186.1)])).first()
    assert r.message == "ANOMALY DETECTED: QVLT moved +1.52% to $186.10"


@pytest.fixture(scope="module")
def odd_records(odd):
    df = pd.read_parquet(f"{odd}/delivery_records.parquet")
    return df.drop_duplicates(["shard_id", "sequence_number"]).to_dict("records")


def test_decode_matches_model_on_odd_feed(spark, odd, odd_records):
    got = {(r.shard_id, r.sequence_number): r.decode_error
           for r in ingest.decode_ticks(tables.delivery_records(spark, odd)).collect()}
    want = {(r["shard_id"], r["sequence_number"]): model.decode(r["data"])[1] for r in odd_records}
    assert got == want


def test_summary_matches_model_on_odd_feed(spark, odd, odd_records):
    got = {(r.shard_id, r.batch_id): [r.processed, r.archived, r.stored, r.anomalies, r.errors]
           for r in ingest.ingest_summary(tables.delivery_records(spark, odd)).collect()}
    assert got == model.summary(odd_records)


def test_store_rows_match_model_on_odd_feed(spark, odd, odd_records):
    want = {}
    for r in sorted(odd_records, key=lambda r: (r["arrival_time"], r["batch_id"], r["position"], r["shard_id"])):
        _, _, obj = model.decode(r["data"])
        if obj is not None and model.storable(obj):
            ts = datetime.fromisoformat(obj["timestamp"].replace("Z", "+00:00"))
            want[(obj["symbol"], ts)] = model.exact_decimal(obj["price"])
    got = {(r.symbol, r.timestamp.replace(tzinfo=timezone.utc) if r.timestamp.tzinfo is None else r.timestamp): r.price
           for r in ingest.upsert_ticks(tables.delivery_records(spark, odd)).collect()}
    assert len(got) == len(want)
    mism = [k for k in want if k not in got or got[k] != want[k].quantize(got[k])]
    assert not mism


def test_alerts_match_model_on_odd_feed(spark, odd, odd_records):
    want = {}
    for r in odd_records:
        _, _, obj = model.decode(r["data"])
        if obj is None:
            continue
        anomaly, _ = model.check(obj)
        if anomaly and model.is_number(obj.get("price")):
            want[(r["shard_id"], r["sequence_number"])] = model.alert_message(obj)
    got = {(r.shard_id, r.sequence_number): r.message
           for r in ingest.anomaly_alerts(tables.delivery_records(spark, odd)).collect()}
    assert got == want


def test_dead_letters_match_model_on_odd_feed(spark, odd, odd_records):
    want = set()
    for r in odd_records:
        _, err, obj = model.decode(r["data"])
        key = (r["shard_id"], r["sequence_number"])
        if obj is None:
            want.add(key + ("decode",))
            continue
        if not model.storable(obj):
            want.add(key + ("store",))
        if model.check(obj)[1]:
            want.add(key + ("check",))
    got = {(r.shard_id, r.sequence_number, r.stage)
           for r in ingest.rejected_records(tables.delivery_records(spark, odd)).collect()}
    assert got == want


def test_anomaly_flags_match_model_on_odd_feed(spark, odd, odd_records):
    import math
    want = {}
    for r in odd_records:
        _, _, obj = model.decode(r["data"])
        if obj is None:
            continue
        pct = obj.get("pct_change", 0)
        if not model.is_number(pct):
            want[(r["shard_id"], r["sequence_number"])] = None
        else:
            want[(r["shard_id"], r["sequence_number"])] = (not math.isnan(pct)) and abs(pct) > 1.0
    got = {(r.shard_id, r.sequence_number): r.is_anomaly
           for r in ingest.flag_anomalies(tables.delivery_records(spark, odd)).collect()}
    assert got == want


def lags_model(odd_records):
    out = []
    for r in odd_records:
        _, _, obj = model.decode(r["data"])
        if obj is not None and model.storable(obj):
            ts = datetime.fromisoformat(obj["timestamp"].replace("Z", "+00:00"))
            arrival = r["arrival_time"].to_pydatetime()
            out.append((obj["symbol"], arrival, (arrival - ts).total_seconds()))
    return out


def test_late_arrivals_match_model(spark, odd, odd_records):
    want = {}
    for sym, _, lag in lags_model(odd_records):
        if lag > 3600:
            n, worst = want.get(sym, (0, -1e18))
            want[sym] = (n + 1, max(worst, lag))
    got = {r.symbol: (r.late, r.max_lag_seconds)
           for r in ingest.late_arrivals(tables.delivery_records(spark, odd)).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], abs=1e-6)


def test_lag_quantiles_within_rank_error(spark, odd, odd_records):
    import numpy as np
    by_hour = {}
    for _, arrival, lag in lags_model(odd_records):
        by_hour.setdefault(arrival.replace(minute=0, second=0, microsecond=0), []).append(lag)
    got = {r.arrival_hour.replace(tzinfo=timezone.utc) if r.arrival_hour.tzinfo is None else r.arrival_hour: r
           for r in ingest.ingest_lag_quantiles(tables.delivery_records(spark, odd)).collect()}
    assert set(got) == set(by_hour)
    for hour, lags in by_hour.items():
        lags = np.sort(np.array(lags))
        g = got[hour]
        assert g.records == len(lags)
        for q, v in ((0.5, g.p50), (0.99, g.p99)):
            lo, hi = np.searchsorted(lags, v - 1e-6, "left"), np.searchsorted(lags, v + 1e-6, "right")
            target = q * len(lags)
            assert lo - 0.01 * len(lags) - 1 <= target <= hi + 0.01 * len(lags) + 1


def test_alert_with_nan_price_prints_nan(spark):
    text = json.dumps(with_(pct_change=-2.25, price=float("nan")))
    r = ingest.anomaly_alerts(batch(spark, [text])).first()
    assert r.message == "ANOMALY DETECTED: ZORB moved -2.25% to $nan"


def test_iso_text_leaves_out_a_zero_fraction(spark):
    from tickflow.functions.timefmt import iso_text
    stamps = [datetime(2026, 3, 2, 9, 30, tzinfo=timezone.utc),
              datetime(2026, 3, 2, 9, 30, 1, 5, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp")
    assert [r.s for r in df.select(iso_text(F.col("t")).alias("s")).collect()] == [t.isoformat() for t in stamps]


# Deliberately damaged messages, made up for the test.
DAMAGED = ['{"a":1}}', '{"a":1}]', '{"a":1},', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} x', '{"a":1', '{"a":1,}',
           '1,"value":2', '1],[2', '1},{"value":2', '{"a":[1,2]]}', '[1]]', '"a""b"', '', ' ', '{}}', '{"a":"}"}', '{"a":1,"a":2}',
           ' {"a":{"b":[]}}\n', '[1,2]', '42', 'null', '"text"', 'NaN', "{'a':1}", '{"a":01}', '{"a":1}\n\t ', '{"a":"\\""}']


def test_only_whole_json_values_are_accepted(spark):
    got = {r.position: (r.payload, r.decode_error) for r in ingest.decode_ticks(batch(spark, DAMAGED)).collect()}
    for i, text in enumerate(DAMAGED):
        assert got[i] == model.decode(b64(text))[:2], text


def test_the_last_of_repeated_keys_counts(spark):
    text = json.dumps(BASE)[:-1] + ', "volume": 11, "volume": 12}'
    assert ingest.normalize_ticks(batch(spark, [text])).first().volume == 12


def test_text_that_only_nearly_has_the_right_form_is_refused(spark):
    assert ingest.decode_ticks(batch(spark, [b64("{}") + "\n"], raw=True)).first().decode_error == "base64"
    nearly = [with_(timestamp=BASE["timestamp"] + "\n"), with_(price="+1.5 "), with_(price="1.5\n"), with_(volume="12\n")]
    assert ingest.normalize_ticks(batch(spark, nearly)).count() == 0
    assert ingest.normalize_ticks(batch(spark, [with_(price="1.5e1")])).first().price == 15


def test_other_spellings_of_infinity_are_not_json(spark):
    """Made-up texts: inside a string such a spelling is text like any other."""
    texts = ['{"a":+Infinity}', '{"a":-INF}', '{"a":INF}', '{"a":Infinity}', '{"a":-Infinity}', '{"a":"x \\" +Infinity INF"}']
    errors = [r.decode_error for r in ingest.decode_ticks(batch(spark, texts)).orderBy("position").collect()]
    assert errors == ["json", "json", "json", None, None, None]


@pytest.mark.parametrize("volume,stored", [
    (99999999999999999999, False), ("99999999999999999999", False), (5.0, False), ("5.0", False), (True, False),
    (9223372036854775807, True), ("0005", True), (None, True)])
def test_volumes_that_the_store_cant_hold_go_to_the_dead_letters(spark, volume, stored):
    records = batch(spark, [with_(volume=volume)])
    assert [r.volume for r in ingest.normalize_ticks(records).collect()] == ([volume and int(volume)] if stored else [])
    assert [r.stage for r in ingest.rejected_records(records).collect()] == ([] if stored else ["store"])


def test_dead_letters_by_hour(spark):
    """Counted per arrival hour and stage; a record may fail in two stages."""
    got = {(r.arrival_hour.hour, r.stage): r.records for r in ingest.reject_reasons_by_hour(
        batch(spark, ["not json", "[1]", with_(pct_change=None), BASE])).collect()}
    assert got == {(16, "decode"): 2, (16, "store"): 1, (16, "check"): 1}
