"""The live transport with an injected session (no network)."""

from pyspark.sql import functions as F


REPLY = "array<struct<status:int,body:string>>"


def _service(spark, rows):
    """A made-up service: (request_id, method, url, form, statuses and bodies of successive calls)."""
    return spark.createDataFrame(rows, f"request_id bigint, method string, url string, form string, replies {REPLY}")


def test_live_crawl_inherits_keys_and_lists_waiting_children(spark, tmp_path):
    from pollwright.functions.specs import compiled_spec_array
    from pollwright.operators import crawl as cr

    # A made-up family: rooms need the site key that devices were bound with.
    d = spark.createDataFrame([
        ("sites", "-", None, "GET", "h/sites", "key_site:$..['id']", None),
        ("devices", "sites", None, "GET", "h/:key_site/devices", "key_device:$.d,key_none:$.none", None),
        ("rooms", "devices", None, "POST", "h/:key_site/:key_device/rooms", None, '{"a": "1"}'),
        ("unbound", "devices", None, "GET", "h/:key_none", None, None), ("broken", "sites", None, "POST", "h/b", None, "{broken"),
        ("deep", "rooms", None, "GET", "h/deep", None, None), ("off", "sites", "invalid", "GET", "h/off", None, None),
        ("lone", "gone", None, "GET", "h/lone", None, None), ("blank", "sites", None, "GET", None, None, None),
    ], "id string, metaref string, metastat string, method string, url string, metrics string, params string").withColumn(
        "headers", F.lit('{"X": "made up"}'))
    service = _service(spark, [
        (1, "GET", "h/sites", None, [(None, None), (200, '[{"id": "s 1"}, {"id": "s 1"}, {"id": "2"}]')]),
        (9, "GET", "h/s%201/devices", None, [(404, "")]), (2, "GET", "h/s%201/devices", None, [(200, '{"d": ["x", "y"]}')]),
        (3, "GET", "h/2/devices", None, [(500, "")]), (4, "POST", "h/s%201/x/rooms", "a=1", [(200, "{}")])])
    specs = d.select("id", compiled_spec_array(d).alias("specs"))
    rows = cr.crawl(d, cr.live_answers(d, cr.replayed(service)), 2, specs)
    assert "made up" not in str(rows.collect())
    found = sorted(((r.level, r.id, r.url, r.sent, r.status) for r in rows.collect()), key=str)
    twice = [(1, "devices", "h/s%201/devices", True, 200), (2, "rooms", "h/s%201/x/rooms", True, 200),
             (2, "rooms", "h/s%201/y/rooms", True, 404), (2, "unbound", None, False, None)] * 2
    assert found == sorted(twice + [
        (0, "sites", "h/sites", True, 200), (1, "devices", "h/2/devices", True, None), (1, "broken", "h/b", False, None),
        (1, "blank", None, False, None), (None, "deep", None, False, None), (None, "lone", None, False, None)], key=str)
    assert {r.id: r.vals for r in rows.collect() if r.status == 200} == {
        "sites": {"key_site": '["s 1","s 1","2"]'}, "devices": {"key_device": '["x","y"]', "key_none": None}, "rooms": {}}
