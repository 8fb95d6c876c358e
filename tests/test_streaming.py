"""Streams fed in shuffled, split arrival order with a restart midway give
the same result as the batch computation."""

from __future__ import annotations

import os
import random
import uuid

from pyspark.sql import functions as F

from supportlake import jobs, schemas
from supportlake.operators.dedup import keep_last
from supportlake.sources.tables import RawTables, TableStore


def _split_into_files(spark, df, folder, parts, seed):
    chunks = df.withColumn("_part", F.pmod(F.xxhash64("row_seq", "batch_id", F.lit(seed)), F.lit(parts)))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for i, part in enumerate(order):
        chunks.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/chunk={i:02d}")
    return [f"{folder}/chunk={i:02d}" for i in range(parts)]


def _feed(spark, run_dir, raw):
    base = f"{run_dir}/stream-{uuid.uuid4().hex[:6]}"
    staged = _split_into_files(spark, raw, f"{base}/staged", 6, 11)
    landing = f"{base}/landing"
    os.makedirs(landing, exist_ok=True)
    return base, staged, landing


def _arrive(spark, staged, landing, indexes):
    for i in indexes:
        spark.read.parquet(staged[i]).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part{i:02d}")


def _stream(spark, landing):
    return spark.readStream.schema(schemas.RAW["raw_tickets"]).option("recursiveFileLookup", True).parquet(landing)


def test_streamed_surveys_reach_the_raw_layer_once(spark, run_dir, sf0001):
    folder = f"{run_dir}/responses-{uuid.uuid4().hex[:6]}"
    payloads = spark.read.parquet(f"{sf0001}/survey_payloads.parquet")
    store = TableStore.for_source(spark, folder)
    landed = lambda: store.read_loads("raw", "raw_surveys", schemas.RAW["raw_surveys"])
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    for rest in (0, 1):
        payloads.where(F.col("payload_id") % 2 == rest).write.mode("append").parquet(f"{folder}/survey_payloads.parquet")
        streamed = rows(jobs.stream_survey_landing(spark, folder))
        assert streamed == rows(landed())
    # the same load landed whole takes the place of its streamed parts
    assert rows(jobs.land_survey_feed(spark, folder)) == streamed == rows(landed())
    # a replayed micro-batch replaces its own rows; the first one starts the load anew
    one = landed().limit(1)
    for part, want in ((0, 1), (1, 2), (1, 2), (0, 1)):
        store.write_load(one, "raw", "raw_surveys", jobs.NEW_LOAD, part)
        assert landed().count() == want


def test_streamed_surveys_of_high_response_numbers_land(spark, run_dir, sf0001):
    folder = f"{run_dir}/responses-{uuid.uuid4().hex[:6]}"
    payloads = spark.read.parquet(f"{sf0001}/survey_payloads.parquet").withColumn("payload_id", F.col("payload_id") + 10**11)
    payloads.write.parquet(f"{folder}/survey_payloads.parquet")
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    streamed = rows(jobs.stream_survey_landing(spark, folder))
    assert streamed and streamed == rows(jobs.land_survey_feed(spark, folder))


def test_job_resumes_where_it_stopped(spark, run_dir, sf0001):
    folder = f"{run_dir}/arrivals-{uuid.uuid4().hex[:6]}"
    raw = RawTables(spark, sf0001).tickets
    for loads in ([1, 2], [3, 4, 5]):
        raw.where(F.col("batch_id").isin(loads)).write.mode("append").parquet(f"{folder}/raw_tickets.parquet")
        got = jobs.stream_ticket_state(spark, folder)
        so_far = keep_last(raw.where(F.col("batch_id") <= loads[-1]), ["ticket_id"]).select(*got.columns)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, so_far.collect()), key=str)
    store = TableStore.for_source(spark, folder, suffix="ticket_state")
    commits = spark.read.text(f"{store.path('checkpoint', 'ticket_state')}/commits").select("_metadata.file_name").distinct()
    assert commits.count() == 2
