"""Monitoring jobs on small archives made up for the tests, with results worked out by hand."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from pollwright.plans import archive, monitoring


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows, endpoints=(("e", "ES"),)):
        spark.createDataFrame(
            [(i, e, f"http://h.invalid{url}", status, body if isinstance(body, str) else json.dumps(body),
              datetime.datetime(2026, 3, 1, hour))
             for i, e, url, status, body, hour in rows],
            "exchange_id bigint, endpoint_id string, url string, status int, body string, fetched_at timestamp",
        ).withColumns({"method": F.lit("GET"), "form": F.lit(None).cast("string"), "stored_at": F.col("fetched_at")}) \
            .write.parquet(str(tmp_path / "responses.parquet"))
        spark.createDataFrame(list(endpoints), "id string, apptype string").write.parquet(str(tmp_path / "endpoints.parquet"))
        return str(tmp_path)

    return write


def test_rollup_levels(spark, folder):
    rows = archive.status_rollup(spark, folder([(1, "e", "/", 200, "", 0), (2, "e", "/", 500, "", 0)])).collect()
    assert sorted((r.level, r.exchanges) for r in rows) == [(0, 1), (0, 1), (1, 2), (2, 2)]


def test_unassigned_shards_count_once_per_exchange(spark, folder):
    body = [{"ip": "1", "node": "a", "shards": "5", "disk.percent": "50"}, {"ip": None, "node": "UNASSIGNED", "shards": "4"}]
    (row,) = monitoring.shard_balance(spark, folder([(1, "e", "/_cat/allocation", 200, body, 0)] * 2)).collect()
    assert (row.nodes, row.unassigned) == (1, 4)


def test_empty_node_lists_are_polls(spark, folder):
    polls = [[{"ip": "1"}], [], [{"ip": "1"}, {"ip": "2"}]]
    rows = monitoring.node_churn(spark, folder([(i, "e", "/_cat/nodes", 200, p, i) for i, p in enumerate(polls)])).collect()
    assert sorted((r.exchange_id, r.ip, r.change) for r in rows) == [(1, "1", "left"), (2, "1", "joined"), (2, "2", "joined")]


def test_a_nearly_flat_disk_trend_has_no_date(spark, folder):
    body = [[{"ip": "1", "disk.percent": str(p)}] for p in (50, 51, 51, 50.0000001)]
    (row,) = monitoring.disk_full_forecast(
        spark, folder([(i, "e", "/_cat/allocation", 200, b, i) for i, b in enumerate(body)])).collect()
    assert row.n == 4 and row.full_at is None


def test_load_far_from_a_nodes_own_mean_is_flagged(spark, folder):
    loads = [[1.0] * 12 + [9.0], [1.0] * 8 + [9.0], [2.0] * 13]
    rows = [(i, "e", "/_cat/nodes", 200, [{"ip": str(n), "load": str(x[i])} for n, x in enumerate(loads) if i < len(x)], i) for i in range(13)]
    (row,) = monitoring.node_load_anomalies(spark, folder(rows)).collect()
    assert (row.exchange_id, row.ip, row.load, round(row.z, 3)) == (12, "0", 9.0, 3.464)


def test_counters_that_fall_start_again(spark, folder):
    polls = [{"bulk.rejected": "5", "index.rejected": "1"}, {"bulk.rejected": "9", "index.rejected": None}, {"bulk.rejected": "2", "index.rejected": "4"}]
    rows = [(i, "e", "/_cat/thread_pool", 200, [{"ip": "1", **p}], i) for i, p in enumerate(polls)]
    found = monitoring.counter_delta(spark, folder(rows + rows[1:2])).collect()
    assert sorted((r.counter, r.exchange_id, r.delta, r.reset) for r in found) == [
        ("bulk.rejected", 1, 4, False), ("bulk.rejected", 2, 2, True), ("index.rejected", 2, 3, False)]


def test_index_rate_is_documents_per_second(spark, folder):
    rows = [(i, "e", "/_cat/count", 200, [{"count": str(n)}], i) for i, n in enumerate((100, 7300, 3700))]
    assert sorted((r.exchange_id, r.delta, r.rate) for r in monitoring.index_rate(spark, folder(rows)).collect()) == [(1, 7200, 2.0), (2, -3600, -1.0)]
