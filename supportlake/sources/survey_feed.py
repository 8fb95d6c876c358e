"""Decode the survey service's JSON responses into raw survey rows.

A response counts when its HTTP status is 200 and its body is a JSON array;
every other response is quarantined whole.  Each element becomes one row, so
a page fetched twice gives repeated rows, which keep-last dedup later folds.
Decoding is a built-in ``from_json`` on executors.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlake.functions.time import parse_strict_timestamp

ELEMENT = T.StructType([
    T.StructField(name, T.StringType(), True)
    for name in ("survey_id", "ticket_id", "customer_rating", "feedback_sentiment", "submitted_at")
])

# A JSON number, or text holding one.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# Executors get the fetch helper by value, so they need not have the
# package installed.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

# Array positions that row_seq reserves for a response numbered below 2^31: as many as an array can have.
POSITIONS_PER_RESPONSE = 1 << 31
# Values of row_seq for all responses between a higher power of two and the next.
VALUES_PER_POWER = 1 << 57


@dataclass
class DecodedFeed:
    rows: DataFrame
    quarantine: DataFrame


def rating_value(text: Column) -> Column:
    """A number (or numeric text) truncated toward zero; anything else NULL."""
    return F.when(text.rlike(NUMBER), text.try_cast(T.DoubleType()).try_cast(T.IntegerType()))


def response_order(payload_id: Column, position: Column) -> Column:
    """A number that orders rows by response, then position, whatever else the load holds.

    It is ``payload_id * 2^31 + position`` for numbers below 2^31.  Greater ones, up to 2^58, share what is left of the
    range: the greater the number, the fewer positions it has (262,144 at 10^12, 256 at 10^15).  A longer array is an error.
    """
    size = F.abs(payload_id)
    power = F.length(F.bin(size)) - 1
    shift = lambda value, bits: F.call_function("shiftleft", value.cast("long"), bits.cast("int"))
    room = shift(F.lit(1), F.lit(57) - power)
    beyond = (F.lit(1 << 62) + (power - 31).cast("long") * F.lit(VALUES_PER_POWER)
              + (size - shift(F.lit(1), power)) * room)
    start = F.when(payload_id < 0, -beyond).otherwise(beyond)
    fits = (power <= 57) & (position < room)
    too_long = F.raise_error(F.concat(F.lit("no room to number the rows of survey response "), payload_id.cast("string")))
    return (F.when(size < F.lit(1 << 31), payload_id * F.lit(POSITIONS_PER_RESPONSE) + position)
             .when(fits, start + position).otherwise(too_long.cast("long")))


def decode_survey_payloads(payloads: DataFrame, batch_id: int, ingestion_ts: str,
                           source_file: str = "survey_api") -> DecodedFeed:
    """Survey rows with lineage from the fetched responses.

    ``row_seq`` orders rows by ``payload_id``, then position in the array
    (see ``response_order``).  A body counts only if all of it is one
    valid JSON array; each element gives a row, whatever its kind.
    """
    from supportlake.functions.time import ntz_literal

    # Bodies are far smaller in files than in memory, so a single file would leave all decoding to one task.
    payloads = payloads.repartition("payload_id")
    # Inside one more array, text after the body's own array shows as a second element or an error.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    one_array = (F.try_variant_get(whole, "$[0]", "array<variant>").isNotNull()
                 & F.try_variant_get(whole, "$[1]", "variant").isNull())
    parsed = payloads.withColumn("_items", F.from_json(F.col("body"), T.ArrayType(T.StringType())))
    good = (F.col("http_status") == 200) & one_array & F.col("_items").isNotNull()
    quarantine = parsed.where(~F.coalesce(good, F.lit(False))).select(
        "payload_id", "endpoint", "fetched_at", "http_status",
        F.when(F.col("http_status") != 200, F.lit("http_status"))
         .otherwise(F.lit("unparseable_body")).alias("reason"))
    items = parsed.where(good).select("payload_id", F.posexplode("_items").alias("_pos", "_text")).withColumn(
        "_item", F.from_json("_text", ELEMENT))
    rows = items.select(
        F.col("_item.survey_id").alias("survey_id"),
        F.col("_item.ticket_id").alias("ticket_id"),
        rating_value(F.col("_item.customer_rating")).alias("customer_rating"),
        F.col("_item.feedback_sentiment").alias("feedback_sentiment"),
        parse_strict_timestamp(F.col("_item.submitted_at")).alias("submitted_at"),
        ntz_literal(ingestion_ts).alias("ingestion_ts"),
        F.lit(source_file).alias("source_file"),
        F.lit(batch_id).cast("int").alias("batch_id"),
        response_order(F.col("payload_id"), F.col("_pos")).alias("row_seq"),
    )
    return DecodedFeed(rows, quarantine)


RESPONSE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def _fetch_batches(timeout_seconds: float):
    import datetime as dt
    import urllib.error
    import urllib.request

    import pandas as pd

    def run(batches):
        for batch in batches:
            out = []
            for payload_id, url in zip(batch["payload_id"], batch["endpoint"]):
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                        status = getattr(response, "status", None) or 200
                        body = response.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as err:
                    status, body = err.code, err.read().decode("utf-8", errors="replace")
                except (urllib.error.URLError, OSError) as err:
                    status, body = 0, str(err)
                out.append((int(payload_id), url, fetched, int(status), body))
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    return run


def fetch_responses(urls: DataFrame, timeout_seconds: float = 30.0) -> DataFrame:
    """GET each ``endpoint`` of ``urls`` (``payload_id``, ``endpoint``) on the
    executors and return one response row per URL, shaped like the stored
    survey payloads.  Failures become rows with their status (0 when no HTTP
    status was received), so a failed page is quarantined, not lost.

    Fetching happens each time the result is evaluated, so callers store it
    once and decode the stored responses."""
    return urls.select("payload_id", "endpoint").mapInPandas(_fetch_batches(timeout_seconds), RESPONSE_SCHEMA)
