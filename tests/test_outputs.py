"""Tables, messages and lines that jobs write beside the rows they return, read back."""

import datetime as dt
import json

import pytest
from pollwright.plans import polling, records

DESCRIPTOR = "id string, metaref string, metastat string, logtype string, appname string, apptype string, ip string, url string, method string, " \
    "schedule bigint, output string, headers string, params string, metrics string, metrics2 string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables; the header value stands in for a credential."""
    path = str(tmp_path_factory.mktemp("outputs"))
    body = '{"data": [{"device": "d", "metric": "m", "ts": 1, "date": "2026-03-01", "pday": "x", "value": 2}, {"device": "e", "date": null}, 7]}'
    rows = [(1, "a", "GET", "u", None, 200, body, dt.datetime(2026, 3, 1)), (2, "a", "GET", "u", None, 404, "gone", dt.datetime(2026, 3, 1))]
    spark.createDataFrame([(*r, r[-1]) for r in rows + rows], "exchange_id bigint, endpoint_id string, method string, url string, form string, "
                          "status int, body string, fetched_at timestamp, stored_at timestamp").write.parquet(f"{path}/responses.parquet")
    good = ("a", "-", None, "REST", "app", "ES", "1", "http://h/{syncValue::ID::5::10}", "GET", 0, "tag", '{"K": "hidden"}', None, "key_records:$.data", None)
    bad = ("b", "-", None, None, None, None, None, None, "GET", 0, None, '{"K": "hidden"}', None, None, None)
    spark.createDataFrame([good, bad], DESCRIPTOR).write.parquet(f"{path}/endpoints.parquet")
    spark.createDataFrame([(1, dt.datetime(2026, 3, 2), "delete", "b", *[None] * 14)],
                          f"change_id bigint, changed_at timestamp, op string, {DESCRIPTOR}").write.parquet(f"{path}/endpoint_changes.parquet")
    spark.createDataFrame([("a", 7, "20"), ("a", 5, "90")], "id string, executeTime bigint, syncValue string").write.parquet(f"{path}/poll_state.parquet")
    return path


def test_records_by_day_and_numeric_cursors(spark, folder, tmp_path):
    found = records.records_by_pday(spark, folder, f"{tmp_path}/a").collect()
    assert sorted((r.output, str(r.pday), r.records, r.with_both, r.devices) for r in found) == [("tag", "2026-03-01", 1, 1, 1), ("tag", "None", 1, 0, 1)]
    assert (tmp_path / "a" / "pday=2026-03-01").is_dir()
    assert [(r.id, r.stored, r.next_value, r.ok) for r in polling.number_cursor_advance(spark, folder).collect()] == [("a", "20", "25", True)]
