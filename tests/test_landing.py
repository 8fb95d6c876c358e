"""Landing parsers against straightforward Python decoders over the same
input: the csv module for ticket CSV lines, json for survey responses."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

from supportlake import schemas
from supportlake.sources.survey_feed import decode_survey_payloads
from supportlake.sources.tables import scan_table

NULL_TOKENS = {"", "NA", "null", "N/A", "None", "NaN", "#N/A"}
STRICT = re.compile(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$")


def parse_ts(text):
    if text is None or not STRICT.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("T", " ") if " " not in text else text)
    except ValueError:
        return None
    return value


def expected_csv_rows(lines):
    by_file = {}
    for file_name, line_no, line in lines:
        by_file.setdefault(file_name, []).append((line_no, line))
    accepted, rejected = [], []
    for file_name, items in by_file.items():
        items.sort()
        header = items[0][1].rstrip("\r").lstrip("﻿")
        for line_no, line in items[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text.strip() == "" or text == header:
                continue
            fields = next(csv.reader([text], quotechar='"', doublequote=True))
            if len(fields) != 11:
                rejected.append((file_name, line_no))
                continue
            values = [None if f in NULL_TOKENS else f for f in fields]
            for i in (4, 5, 6):
                values[i] = parse_ts(values[i])
            accepted.append((file_name, line_no, *values))
    return sorted(accepted, key=str), sorted(rejected)


def expected_survey_rows(payloads):
    rows, quarantined = [], []
    for payload_id, _endpoint, _fetched, status, body in payloads:
        try:
            items = json.loads(body) if status == 200 else None
        except ValueError:
            items = None
        if not isinstance(items, list):
            quarantined.append(payload_id)
            continue
        for pos, item in enumerate(items):
            item = item if isinstance(item, dict) else {}
            rating = item.get("customer_rating")
            if isinstance(rating, bool):
                value = None
            elif isinstance(rating, (int, float)):
                value = int(rating)
            elif isinstance(rating, str) and re.match(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$", rating):
                value = int(float(rating))
            else:
                value = None
            text = lambda k: None if item.get(k) is None else str(item.get(k))
            rows.append((text("survey_id"), text("ticket_id"), value, text("feedback_sentiment"),
                         parse_ts(item.get("submitted_at")) if isinstance(item.get("submitted_at"), str) else None,
                         payload_id * 2**31 + pos))
    return sorted(rows, key=str), sorted(quarantined)


def test_survey_feed_matches_json_module(spark, data_root):
    # Made-up responses for the test: an error, a truncated body, a bare
    # object, numbers as text and words, extra fields, an empty page.
    made_up = spark.createDataFrame([
        (1, "e", dt.datetime(2025, 11, 1, 2), 503, "Service Unavailable"),
        (2, "e", dt.datetime(2025, 11, 1, 2), 200, '[{"survey_id": "S1", "customer_rating": 4'),
        (3, "e", dt.datetime(2025, 11, 1, 2), 200, '{"survey_id": "S2"}'),
        (4, "e", dt.datetime(2025, 11, 1, 2), 200,
         '[{"survey_id": "S3", "ticket_id": "T1", "customer_rating": "4.0", "feedback_sentiment": "Caf\\u00e9",'
         ' "submitted_at": "2025-10-30T08:49:41", "extra": 1}, {"survey_id": "S4", "customer_rating": "four",'
         ' "submitted_at": "30/10/2025 14:36"}, {"survey_id": "S5", "customer_rating": 3.9,'
         ' "submitted_at": "2025-10-31"}, {"survey_id": "S6", "customer_rating": true,'
         ' "submitted_at": "2025-02-30 10:00:00"}]'),
        (5, "e", dt.datetime(2025, 11, 1, 2), 200, "[]"),
        (6, "e", dt.datetime(2025, 11, 1, 2), 200, '\n[{"survey_id": "S7"}, "x"]'),
        (7, "e", dt.datetime(2025, 11, 1, 2), 200, "[{'survey_id': 'S8'}]"),
        (8, "e", dt.datetime(2025, 11, 1, 2), 200, '[{"survey_id": "S9"}] and more'),
    ], schemas.SURVEY_PAYLOADS)
    for payloads in (made_up, scan_table(spark, f"{data_root}/sf0.01", "survey_payloads"),
                     scan_table(spark, f"{data_root}/odd", "survey_payloads"),
                     scan_table(spark, f"{data_root}/sf0.1", "survey_payloads")):
        decoded = decode_survey_payloads(payloads, 6, "2025-11-01 03:00:00")
        got = sorted((tuple(r) for r in decoded.rows.select(
            "survey_id", "ticket_id", "customer_rating", "feedback_sentiment", "submitted_at", "row_seq").collect()),
            key=str)
        want, want_quarantine = expected_survey_rows([tuple(r) for r in payloads.collect()])
        assert got == want
        assert sorted(r.payload_id for r in decoded.quarantine.collect()) == want_quarantine


def test_survey_rows_are_ordered_for_any_response_number(spark):
    # Made-up responses for the test, with numbers around each power of two.
    numbers = sorted({sign * ((1 << power) + near) for power in range(1, 54) for near in (-1, 0, 1) for sign in (1, -1)} | {99 * 10**12})
    made_up = spark.createDataFrame([(n, "e", dt.datetime(2025, 11, 1, 2), 200, '[{"survey_id": "%d"}, {"survey_id": "%d"}]' % (n, n))
                                     for n in numbers], schemas.SURVEY_PAYLOADS)
    rows = decode_survey_payloads(made_up, 6, "2025-11-01 03:00:00").rows.select("row_seq", "survey_id").collect()
    assert len({r.row_seq for r in rows}) == 2 * len(numbers)
    assert [int(r.survey_id) for r in sorted(rows)] == [n for n in numbers for _ in range(2)]


def test_fetch_then_decode_round_trip(spark, run_dir):
    import os
    import uuid
    from supportlake.sources.survey_feed import fetch_responses
    folder = os.path.join(run_dir, f"feed-{uuid.uuid4().hex[:6]}")
    os.makedirs(folder)
    # Made-up survey pages for the test, served as local files.
    pages = {1: '[{"survey_id": "S1", "ticket_id": "T1", "customer_rating": 5, "submitted_at": "2025-10-30"}]',
             2: '[{"survey_id": "S2", "customer_rating": "3"}'}
    for pid, body in pages.items():
        with open(os.path.join(folder, f"page{pid}.json"), "w") as fh:
            fh.write(body)
    urls = spark.createDataFrame([(1, f"file://{folder}/page1.json"), (2, f"file://{folder}/page2.json"),
                                  (3, f"file://{folder}/missing.json")], "payload_id long, endpoint string")
    responses = fetch_responses(urls).collect()
    assert [r.payload_id for r in sorted(responses, key=lambda r: r.payload_id)] == [1, 2, 3]
    decoded = decode_survey_payloads(spark.createDataFrame(responses, schemas.SURVEY_PAYLOADS), 6,
                                     "2025-11-01 03:00:00")
    assert [(r.survey_id, r.customer_rating) for r in decoded.rows.collect()] == [("S1", 5)]
    assert sorted(r.payload_id for r in decoded.quarantine.collect()) == [2, 3]


def test_upsert_of_landed_csv_equals_latest_over_both(spark, sf001):
    from supportlake import jobs
    from supportlake.operators.dedup import keep_last
    from supportlake.sources.tables import RawTables
    merged = jobs.upsert_ticket_batch(spark, sf001)
    first = sorted(map(tuple, merged.collect()), key=str)
    landed = jobs.land_ticket_csv(spark, sf001)
    both = RawTables(spark, sf001).tickets.unionByName(landed)
    want = keep_last(both, ["ticket_id"]).select(*merged.columns)
    assert first == sorted(map(tuple, want.collect()), key=str)
    again = jobs.upsert_ticket_batch(spark, sf001)
    assert sorted(map(tuple, again.collect()), key=str) == first


def test_streamed_survey_landing_equals_batch_landing(spark, sf001):
    from supportlake import jobs
    cols = ["survey_id", "ticket_id", "customer_rating", "feedback_sentiment", "submitted_at", "ingestion_ts",
            "source_file", "batch_id"]
    streamed = jobs.stream_survey_landing(spark, sf001)
    batch = jobs.land_survey_feed(spark, sf001)
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=str) == \
        sorted(map(tuple, batch.select(*cols).collect()), key=str)
    assert streamed.select("row_seq").distinct().count() == streamed.count()


def test_workbook_reader_decodes_cells(spark, run_dir):
    import os
    import uuid
    import zipfile
    from supportlake.sources.workbooks import read_workbooks
    folder = os.path.join(run_dir, f"xlsx-{uuid.uuid4().hex[:6]}")
    os.makedirs(folder)
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    # Made-up roster for the test: shared and inline strings, a boolean, a serial date, a skipped cell.
    sheet = (f'<worksheet xmlns="{main}"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
             '<c r="C1" t="inlineStr"><is><t>active_flag</t></is></c><c r="D1" t="inlineStr"><is><t>hire_date</t></is>'
             '</c></row><row r="2"><c r="A2" t="inlineStr"><is><t>AG-01</t></is></c>'
             '<c r="B2" t="inlineStr"><is><t> Tier 1 </t></is></c><c r="C2" t="b"><v>1</v></c><c r="D2"><v>45658</v></c>'
             '</row><row r="3"><c r="A3" t="inlineStr"><is><t>AG-02</t></is></c><c r="C3" t="b"><v>0</v></c></row>'
             '</sheetData></worksheet>')
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="s" sheetId="1" r:id="rId1"/>'
                           '</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" Type="{rel}/worksheet" '
                                      'Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>agent_id</t></si><si><t>team_name</t></si></sst>',
        "xl/worksheets/sheet1.xml": sheet,
    }
    with zipfile.ZipFile(os.path.join(folder, "roster.xlsx"), "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    rows = read_workbooks(spark, folder, schemas.struct(*schemas.AGENT_DATA)).orderBy("row_seq").collect()
    assert [(r.agent_id, r.team_name, r.active_flag, r.hire_date, r.source_file, r.row_seq) for r in rows] == [
        ("AG-01", " Tier 1 ", True, dt.date(2025, 1, 1), "roster.xlsx", 1),
        ("AG-02", None, False, None, "roster.xlsx", 2)]
