"""The consumer side: delivered stream records to archive, store, alerts and metrics.

A delivery record carries base64 text of a UTF-8 JSON tick message.  Each
record is decoded once into a VARIANT; every rule below reads typed fields of
it.  No record can fail a batch: a record that cannot be decoded is marked
with the first check it fails.

Records delivered twice (same ``shard_id`` and ``sequence_number``) are
identical rows and count once.  A message *sent* twice arrives under a new
sequence number and counts as a separate record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.jsonfields import Field, field_columns, is_object, parse_one_value, with_fields
from tickflow.functions.numeric import fixed_text
from tickflow.functions.timefmt import iso_text, seconds_between
from tickflow.operators.common import computed_once
from tickflow.schemas import TICK_COLUMNS

RECORD_COLUMNS = ["shard_id", "sequence_number", "batch_id", "position", "arrival_time", "data"]
RECORD_KEY = ["shard_id", "sequence_number"]

# Standard base64: alphabet A-Z a-z 0-9 + /, length a multiple of 4, '=' only as final padding.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
# ISO-8601 instant with a UTC offset or Z.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
DIGITS_PATTERN = r"^[0-9]+\z"

MESSAGE_KEYS = ("symbol", "timestamp", "name", "price", "price_change", "pct_change",
                "volume", "date", "hour", "source")
DEFAULT_THRESHOLD = 1.0
UNKNOWN_SYMBOL = "UNKNOWN"


def distinct_records(delivery: DataFrame) -> DataFrame:
    """One row per record; re-delivered copies are identical rows."""
    return delivery.select(*RECORD_COLUMNS).distinct()


def decode(records: DataFrame) -> DataFrame:
    """Add ``payload`` (decoded text), ``decode_error`` and ``msg`` (the parsed
    object, NULL unless the record is a JSON object)."""
    data = F.col("data")
    b64_ok = data.rlike(BASE64_PATTERN)
    text = F.when(b64_ok, F.try_to_binary(data, F.lit("base64"))).cast("string")
    utf8_ok = F.is_valid_utf8(text)
    staged = records.withColumns({"_b64": b64_ok, "payload": F.when(b64_ok & utf8_ok, text), "_utf8": utf8_ok})
    staged = staged.withColumn("_v", parse_one_value(F.col("payload")))
    error = (F.when(~F.col("_b64"), "base64")
              .when(~F.col("_utf8"), "utf8")
              .when(F.col("_v").isNull(), "json")
              .when(~is_object(F.col("_v")), "not_object"))
    staged = staged.withColumn("decode_error", error)
    return staged.withColumn("msg", F.when(F.col("decode_error").isNull(), F.col("_v"))).drop("_b64", "_utf8", "_v")


def typed_fields(f: dict[str, Field]) -> dict[str, Column]:
    """The fields of a message that the store types, each judged by itself: null where its rule refuses the value."""
    instant, volume = f["timestamp"], f["volume"]
    return {
        "symbol": F.when(f["symbol"].is_string, f["symbol"].text()),
        "timestamp": F.when(instant.is_string & instant.text().rlike(ISO_INSTANT_PATTERN), instant.text().try_cast("timestamp")),
        **{name: f[name].decimal() for name in ("price", "price_change", "pct_change")},
        "volume": (F.when(volume.is_integer, F.try_variant_get(volume.value, "$", "bigint"))
                   .when(volume.is_string & volume.text().rlike(DIGITS_PATTERN), volume.text().try_cast("bigint"))),
    }


def table_of_messages(lines: DataFrame) -> DataFrame:
    """Archived messages as a typed table: ``lines`` has a message in ``value`` and its arrival
    hour in year, month, day and hour.

    Every message gives a row, storable or not. Text columns are null unless the message has text
    there, the others unless the store would take the value; nothing is defaulted.
    """
    arrival = F.to_timestamp(F.concat_ws("-", "year", "month", "day", "hour"), "yyyy-MM-dd-HH").alias("arrival_hour")
    parsed = lines.select(arrival, parse_one_value(F.col("value")).alias("msg"))
    parsed, f = with_fields(parsed, "msg", (*MESSAGE_KEYS, "minute"))
    columns = typed_fields(f) | {name: F.when(f[name].is_string, f[name].text())
                                 for name in ("name", "date", "hour", "minute", "source")}
    order = [c if c != "source" else "minute" for c in TICK_COLUMNS] + ["source"]
    return parsed.select("arrival_hour", *[columns[name].alias(name) for name in order])


def classify(decoded: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add every per-record flag and typed field the consumer's rules use.

    Columns added: ``is_obj``, normalized store fields prefixed ``n_`` and
    ``storable``; ``pct`` (double per the anomaly check), ``pct_number``,
    ``price_number``, ``price_d``, ``anomaly``, ``check_error``; ``sym_text``,
    ``sym_present`` and ``ts_text``.
    """
    msg = F.col("msg")
    decoded, f = with_fields(decoded, "msg", MESSAGE_KEYS)
    is_obj = msg.isNotNull()
    typed = typed_fields(f)

    def defaulted(field: Field, default: str):
        return F.when(~field.present, F.lit(default)).otherwise(field.text())

    cols = {
        "is_obj": is_obj,
        "sym_present": f["symbol"].present,
        "sym_text": f["symbol"].text(),
        "ts_text": f["timestamp"].text(),
        **{f"n_{name}": value for name, value in typed.items()},
        "n_name": defaulted(f["name"], ""),
        "n_date": defaulted(f["date"], ""),
        "n_hour": defaulted(f["hour"], ""),
        "n_source": defaulted(f["source"], "simulator"),
        "_volume_ok": f["volume"].is_null | typed["volume"].isNotNull(),
        "pct_present": f["pct_change"].present,
        "pct_number": f["pct_change"].is_number,
        "pct_d": f["pct_change"].double(),
        "price_number": f["price"].is_number,
        "price_d": f["price"].double(),
    }
    out = decoded.withColumns(cols)
    c = F.col
    storable = (c("is_obj") & c("n_symbol").isNotNull() & c("n_timestamp").isNotNull()
                & c("n_price").isNotNull() & c("n_price_change").isNotNull()
                & c("n_pct_change").isNotNull() & f["volume"].present & c("_volume_ok"))
    # The anomaly check reads pct_change with 0 for a missing key; a value
    # that is not a number makes the check fail.
    pct = F.when(~c("pct_present"), F.lit(0.0)).when(c("pct_number"), c("pct_d"))
    anomaly = c("pct_number") & ~F.isnan(c("pct_d")) & (F.abs(c("pct_d")) > F.lit(threshold))
    bad_pct = c("pct_present") & ~c("pct_number")
    check_error = c("is_obj") & (bad_pct | (anomaly & ~c("price_number")))
    out = out.withColumns({
        "storable": c("is_obj") & F.coalesce(storable, F.lit(False)),
        "pct": pct,
        "anomaly": c("is_obj") & F.coalesce(anomaly, F.lit(False)),
        "check_error": F.coalesce(check_error, F.lit(False)),
    }).drop("_volume_ok", *field_columns(MESSAGE_KEYS))
    return computed_once(out)


def classified(delivery: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct records, decoded and classified."""
    return classify(decode(distinct_records(delivery)), threshold)


def decode_ticks(delivery: DataFrame) -> DataFrame:
    """One row per record: its place in the feed, the decoded text and the first failed check."""
    return decode(distinct_records(delivery)).select(
        "shard_id", "sequence_number", "batch_id", "position", "arrival_time", "payload", "decode_error")


def normalized(cl: DataFrame) -> DataFrame:
    """Storable objects in the stored tick shape (classified input)."""
    return cl.where(F.col("storable")).select(
        "shard_id", "sequence_number", *[F.col(f"n_{c}").alias(c) for c in TICK_COLUMNS])


def normalize_ticks(delivery: DataFrame) -> DataFrame:
    """Every storable decoded object as a stored tick."""
    return normalized(classified(delivery))


def flag_anomalies(delivery: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per decoded object: its percent move and whether it exceeds the threshold."""
    cl = classified(delivery, threshold).where(F.col("is_obj"))
    pct = F.col("pct")
    flag = F.when(pct.isNull(), F.lit(None).cast("boolean")).otherwise(
        ~F.isnan(pct) & (F.abs(pct) > F.lit(threshold)))
    return cl.select("shard_id", "sequence_number",
                     F.when(F.col("sym_present"), F.col("sym_text")).alias("symbol"),
                     pct.alias("pct_change"), flag.alias("is_anomaly"))


def alerts(cl: DataFrame) -> DataFrame:
    """Alert rows for anomalies with a numeric price (classified input)."""
    hits = cl.where(F.col("anomaly") & F.col("price_number"))
    symbol = F.when(F.col("sym_present"), F.col("sym_text")).otherwise(F.lit(UNKNOWN_SYMBOL))
    # A symbol key holding JSON null is written the way Python prints None.
    shown = F.coalesce(symbol, F.lit("None"))
    message = F.concat(F.lit("ANOMALY DETECTED: "), shown, F.lit(" moved "),
                       fixed_text(F.col("pct_d"), 2, signed=True), F.lit("% to $"),
                       fixed_text(F.col("price_d"), 2))
    return hits.select("shard_id", "sequence_number", "arrival_time", symbol.alias("symbol"),
                       F.col("pct_d").alias("pct_change"), F.col("price_d").alias("price"),
                       message.alias("message"))


def anomaly_alerts(delivery: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One alert per anomalous tick with symbol, signed move and price at two decimals."""
    return alerts(classified(delivery, threshold))


def rejections(cl: DataFrame) -> DataFrame:
    """Dead-letter rows, one per record and failed stage (classified input)."""
    stages = F.array_compact(F.array(
        F.when(F.col("decode_error").isNotNull(), F.lit("decode")),
        F.when(F.col("is_obj") & ~F.col("storable"), F.lit("store")),
        F.when(F.col("check_error"), F.lit("check"))))
    return (cl.select("shard_id", "sequence_number", F.explode(stages).alias("stage"),
                      "batch_id", "arrival_time", "data"))


def rejected_records(delivery: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every record failing decoding, storing or the anomaly check, per failed stage."""
    return rejections(classified(delivery, threshold))


def reject_reasons_by_hour(delivery: DataFrame) -> DataFrame:
    """Dead-lettered records per arrival hour and failed stage."""
    return (rejected_records(delivery)
            .groupBy(F.date_trunc("hour", F.col("arrival_time")).alias("arrival_hour"), "stage")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records")))


OUTCOME_COLUMNS = ["shard_id", "sequence_number", "batch_id", "decode_error", "is_obj", "storable", "anomaly", "check_error"]


def outcomes(cl: DataFrame) -> DataFrame:
    """What became of each record (classified input): all that the counters need."""
    return cl.select(*OUTCOME_COLUMNS)


def batch_counters(cl: DataFrame) -> DataFrame:
    """Per (shard_id, batch_id): processed, archived, stored, anomalies, errors
    (classified input, or :func:`outcomes`)."""
    c = F.col
    errors = c("decode_error").isNotNull() | c("check_error")
    return (cl.groupBy("shard_id", "batch_id").agg(
        F.count_if(c("is_obj") & ~c("check_error")).alias("processed"),
        F.count_if(c("is_obj")).alias("archived"),
        F.count_if(c("storable")).alias("stored"),
        F.count_if(c("anomaly")).alias("anomalies"),
        F.count_if(errors).alias("errors")))


def ingest_summary(delivery: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The consumer's per-batch counters over the whole feed."""
    return batch_counters(classified(delivery, threshold))


def archive_entries(cl: DataFrame) -> DataFrame:
    """Every decoded object with its archive name (classified input).

    The name is ``year=YYYY/month=MM/day=DD/hour=HH/S_T.json`` from the UTC
    arrival hour, the symbol (UNKNOWN when absent or null) and the tick's
    timestamp text (the arrival instant when absent, null or empty) with
    ':', '+' and '.' replaced by '-'.
    """
    objs = cl.where(F.col("is_obj"))
    arrival = F.col("arrival_time")
    parts = {"year": F.date_format(arrival, "yyyy"), "month": F.date_format(arrival, "MM"),
             "day": F.date_format(arrival, "dd"), "hour": F.date_format(arrival, "HH")}
    symbol = F.coalesce(F.col("sym_text"), F.lit(UNKNOWN_SYMBOL))
    ts_text = F.when(F.col("ts_text").isNull() | (F.col("ts_text") == ""), iso_text(arrival)).otherwise(F.col("ts_text"))
    name = F.concat(F.lit("year="), parts["year"], F.lit("/month="), parts["month"], F.lit("/day="),
                    parts["day"], F.lit("/hour="), parts["hour"], F.lit("/"), symbol, F.lit("_"),
                    F.translate(ts_text, ":+.", "---"), F.lit(".json"))
    return objs.select(name.alias("archive_key"), *[v.alias(k) for k, v in parts.items()],
                       "payload", "arrival_time", "batch_id", "position")


def latest_archive(entries: DataFrame) -> DataFrame:
    """One object per archive name: the last written, by (arrival_time, batch_id, position)."""
    last = F.max(F.struct("arrival_time", "batch_id", "position", "year", "month", "day", "hour", "payload"))
    return entries.groupBy("archive_key").agg(last.alias("_w")).select(
        "archive_key", "_w.year", "_w.month", "_w.day", "_w.hour", "_w.payload")


def archive_raw(delivery: DataFrame) -> DataFrame:
    """The raw archive's final content: one object per archive name."""
    return latest_archive(archive_entries(classified(delivery)))


def store_writes(cl: DataFrame) -> DataFrame:
    """Storable ticks in write order (classified input)."""
    return cl.where(F.col("storable")).select(
        *[F.col(f"n_{c}").alias(c) for c in TICK_COLUMNS],
        "arrival_time", "batch_id", "position", "shard_id")


WRITE_ORDER = ["arrival_time", "batch_id", "position", "shard_id"]


def merged_writes(writes: DataFrame, *parts: str) -> DataFrame:
    """One row per (symbol, timestamp instant): the last write by
    (arrival_time, batch_id, position, shard_id), with these columns, so that
    later writes can be merged in the same way.

    ``parts`` are columns that follow from the instant. Writes that are already
    placed by ranges of them and the key are merged where they lie."""
    values = [c for c in TICK_COLUMNS if c not in ("symbol", "timestamp")]
    last = F.max(F.struct(*WRITE_ORDER, *values))
    return writes.groupBy(*parts, "symbol", "timestamp").agg(last.alias("_w")).select(
        *parts, "symbol", "timestamp", *[F.col(f"_w.{c}").alias(c) for c in values + WRITE_ORDER])


def last_writes(writes: DataFrame) -> DataFrame:
    """The merged writes in the stored tick shape."""
    return merged_writes(writes).drop(*WRITE_ORDER)


def upsert_ticks(delivery: DataFrame) -> DataFrame:
    """The tick store built from the whole feed."""
    return last_writes(store_writes(classified(delivery)))


def ticks_of_archive(objects: DataFrame) -> DataFrame:
    """The tick store that archived objects give: per (symbol, instant) the storable
    object with the greatest archive name, so a later arrival hour wins."""
    parsed = objects.select("archive_key", "payload", parse_one_value(F.col("payload")).alias("msg"))
    values = [c for c in TICK_COLUMNS if c not in ("symbol", "timestamp")]
    last = F.max(F.struct("archive_key", *[F.col(f"n_{c}").alias(c) for c in values])).alias("_w")
    return (classify(parsed).where(F.col("storable"))
            .groupBy(F.col("n_symbol").alias("symbol"), F.col("n_timestamp").alias("timestamp")).agg(last)
            .select(*[F.col(c) if c in ("symbol", "timestamp") else F.col(f"_w.{c}").alias(c) for c in TICK_COLUMNS]))


def duplicate_deliveries(delivery: DataFrame) -> DataFrame:
    """Message texts carried by two or more distinct records."""
    recs = distinct_records(delivery)
    return (recs.groupBy("data")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("arrival_time").alias("first_arrival"),
                 F.max("arrival_time").alias("last_arrival"))
            .where(F.col("copies") >= 2)
            .select("data", F.col("copies").cast("bigint"), "first_arrival", "last_arrival"))


def lags(delivery: DataFrame) -> DataFrame:
    """Storable records with their delivery lag in seconds."""
    st = classified(delivery).where(F.col("storable"))
    return st.select("shard_id", "sequence_number", F.col("n_symbol").alias("symbol"), "arrival_time",
                     seconds_between(F.col("arrival_time"), F.col("n_timestamp")).alias("lag"))


def late_arrivals(delivery: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    """Per symbol: storable ticks arriving more than ``limit_seconds`` late and the worst lag."""
    late = lags(delivery).where(F.col("lag") > F.lit(limit_seconds))
    return late.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("late"),
                                      F.max("lag").alias("max_lag_seconds"))


def ingest_lag_quantiles(delivery: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of delivery lag per arrival hour."""
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return (lags(delivery).groupBy(F.date_trunc("hour", F.col("arrival_time")).alias("arrival_hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"), q.alias("_q"))
            .select("arrival_hour", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))

