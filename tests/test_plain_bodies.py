"""Plain request bodies skip VARIANT parsing and produce the same records as the VARIANT path."""

from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.sources import requests

# Synthetic records and request bodies; the edge cases are deliberately malformed.
RECORD = '"ts": "2024-03-04T06:30:00", "total_active_power": 44.2'
PLAIN_FIELDS = (
    '"code": 7',
    '"temp": -0.0',
    '"temp": 1e999',
    '"temp": 1, "temp": 2',
    '"other": [{"Temp": 1}]',
    '"ts": 5',
)
EDGE_CASE_FIELDS = (
    '"temp": null',
    '"t\\u0065mp": null',
    '"temp": "3"',
    '"temp": ""',
    '"temp": "NaN"',
    '"temp": NaN',
    '"temp": [1]',
)
EDGE_CASE_FIELDS += (
    '"code": 7.0',
    '"code": 3000000000',
    '"total_active_power": true',
    '"other": {"temp": 1}',
)
VALID_BODY = f'{{"data": [{{{RECORD}}}]}}'
MALFORMED_BODIES = (
    None,
    "",
    "null",
    "[]",
    '{"data": {}}',
    '{"data": [3]}',
    '{"data": [[]]}',
    '{"data": [""]}',
    f"[{VALID_BODY}]",
)
MALFORMED_BODIES += (
    VALID_BODY[:-2],
    f"{VALID_BODY} x",
    f"{VALID_BODY}, {VALID_BODY}",
    f'{VALID_BODY}], "parts": [{{}}, {VALID_BODY}',
    f"{VALID_BODY}]}}",
)


def test_only_edge_case_bodies_fall_back_to_variant_parsing(spark, monkeypatch):
    bodies = [
        *(
            f'{{"data": [{{{RECORD}, {fields}}}, null, {{{RECORD}}}]}}'
            for fields in (*PLAIN_FIELDS, *EDGE_CASE_FIELDS)
        ),
        *MALFORMED_BODIES,
    ]
    df = spark.createDataFrame(
        enumerate(bodies), "request_id long, body string"
    ).withColumn(STATION, F.lit("a"))
    parsed_rows = requests._with_plain_records(
        df.withColumn("marker", F.xxhash64("body"))
    ).collect()
    assert [row.request_id for row in parsed_rows if row.plain is not None] == list(
        range(len(PLAIN_FIELDS))
    )
    actual = sorted(map(repr, requests.parse_requests(df).collect()))
    null_records = F.lit(None).cast(f"array<struct<{requests._PLAIN_RECORD}>>")
    monkeypatch.setattr(
        requests,
        "_with_plain_records",
        lambda marked_df: marked_df.withColumn("plain", null_records),
    )
    assert actual == sorted(map(repr, requests.parse_requests(df).collect()))
