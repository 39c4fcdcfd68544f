"""Sensor readings joined to lists of sites and devices, on small tables made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from pollwright.plans import records


def test_readings_follow_the_latest_lists(spark, tmp_path):
    url = "http://h.invalid/v2"

    def reading(device, value, ts):
        return {"device": device, "metric": "m", "ts": ts, "value": value, "date": "d"}

    replies = [
        ("sites", "/sites", [{"id": "A b", "name": "old"}, {"id": 5, "name": "no text"}]), ("sites", "/sites", [{"id": "A b", "name": "first"}, {"id": "A b", "name": "last"}]),
        ("list", "/sites/Z/devices", [{"id": "d1"}, {"id": "d2"}]), ("list", "/sites/A%20b/devices", [{"id": "d1"}]),
        ("other", "/sites/A%20b/devices", [{"id": "d3"}]),
        ("read", "/r", {"data": [reading("d1", 1, 1), reading("d1", 4, 2), reading("d2", None, 1), reading("d3", 7, 1)]}),
        ("read", "/r", {"data": [reading("d1", 2, 1)]})]
    rows = [(i, e, url + u, 200, json.dumps(b), dt.datetime(2026, 3, 1, i)) for i, (e, u, b) in enumerate(replies)]
    spark.createDataFrame(rows + rows[:5], "exchange_id bigint, endpoint_id string, url string, status int, body string, fetched_at timestamp").withColumn(
        "stored_at", F.col("fetched_at")).write.parquet(f"{tmp_path}/responses.parquet")
    spark.createDataFrame([(e, "api" if e != "other" else "else", "o", "key_records:$.data" if e == "read" else None) for e in ("sites", "list", "other", "read")],
                          "id string, appname string, output string, metrics string").write.parquet(f"{tmp_path}/endpoints.parquet")
    found = sorted(map(tuple, records.site_readings_daily(spark, str(tmp_path)).collect()), key=str)
    assert found == [("api", "A b", "last", "m", "d", 1, 2, 3.0), ("api", "Z", None, "m", "d", 1, 1, None), ("api", None, None, "m", "d", 1, 1, 7.0)]
