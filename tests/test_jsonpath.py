"""JSONPath evaluation checked against a small brute-force evaluator.

The brute force walks parsed Python objects; it shares no code with the
column expressions under test.  Bodies and paths are built here and include
odd cases: repeated member names, nulls, nested matches, bad JSON.
"""

import json

import pytest
from pyspark.sql import functions as F

from pollwright.functions.specs import compiled_spec_array
from pollwright.operators.extract import evaluate_specs


def _pairs(pairs):
    # Repeated names keep their first position and their last value.
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def brute(body, steps):
    """Evaluate (op, arg, deep) steps on a parsed document.

    Nodes carry their position path; the result is sorted by it, which is
    document (pre-order) order.
    """
    def kids(pos, node):
        if isinstance(node, dict):
            return [(pos + (i,), k, v) for i, (k, v) in enumerate(node.items())]
        if isinstance(node, list):
            return [(pos + (i,), i, v) for i, v in enumerate(node)]
        return []

    def desc_or_self(pos, node):
        yield pos, node
        for p, _, v in kids(pos, node):
            yield from desc_or_self(p, v)

    cur = [((), body)]
    for op, arg, deep in steps:
        base = [d for p, n in cur for d in desc_or_self(p, n)] if deep else cur
        nxt = []
        for pos, n in base:
            for p, k, v in kids(pos, n):
                if op == "wild":
                    nxt.append((p, v))
                elif op == "key" and isinstance(n, dict) and k == arg:
                    nxt.append((p, v))
                elif op == "index" and isinstance(n, list) and k == (arg if arg >= 0 else len(n) + arg):
                    nxt.append((p, v))
        cur = nxt
    return [v for _, v in sorted(cur, key=lambda t: t[0])]


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


BODIES = [
    '[{"ip":"10.0.0.1","bulk.rejected":"3","x":{"ip":"9"}},{"ip":"10.0.0.2","bulk.rejected":null},{"ip":"10.0.0.3"}]',
    '[{"count":"13019497"}]',
    '{"apps":{"running":4,"app":[{"id":"a1","user":"u"},{"id":"a2"}]}}',
    '{"data":[{"device":"d","ts":1,"value":2.5}],"next":null}',
    '[{"a":"1","a":"2","b":3}]',
    '{"a,b":5,"x:y":[1,2],"s":"{not an object}"}',
    "[]",
    "<html>not json</html>",
    '[{"ip":"1"',
]

PATHS = {
    "k_ip": ("$..['ip']", [("key", "ip", True)]),
    "k_rej": ("$..['bulk.rejected']", [("key", "bulk.rejected", True)]),
    "k_count": ("$.[0].['count']", [("index", 0, False), ("key", "count", False)]),
    "k_run": ("$.apps.running", [("key", "apps", False), ("key", "running", False)]),
    "k_ids": ("$.apps.app[*].id", [("key", "apps", False), ("key", "app", False), ("wild", None, False),
                                   ("key", "id", False)]),
    "k_data": ("$.data", [("key", "data", False)]),
    "k_next": ("$.next", [("key", "next", False)]),
    "k_comma": ("$['a,b']", [("key", "a,b", False)]),
    "k_colon": ("$['x:y']", [("key", "x:y", False)]),
    "k_dup": ("$[0].a", [("index", 0, False), ("key", "a", False)]),
    "k_last": ("$[-1].ip", [("index", -1, False), ("key", "ip", False)]),
    "k_str": ("$.s", [("key", "s", False)]),
    "k_all": ("$..*", [("wild", None, True)]),
}


@pytest.fixture(scope="module")
def evaluated(spark):
    metrics = ",".join(f"{n}:{p}" for n, (p, _) in PATHS.items())
    desc = spark.createDataFrame([("e1", metrics)], ["id", "metrics"])
    d = desc.select("id", compiled_spec_array(desc).alias("specs"))
    ex = spark.createDataFrame(list(enumerate(BODIES)), ["exchange_id", "body"]).crossJoin(d)
    rows = evaluate_specs(ex).select("exchange_id", F.inline("results")).collect()
    return {(r.exchange_id, r.name): r for r in rows}


@pytest.mark.parametrize("i", range(len(BODIES)))
@pytest.mark.parametrize("name", list(PATHS))
def test_path_matches_brute_force(evaluated, i, name):
    r = evaluated[(i, name)]
    try:
        body = json.loads(BODIES[i], object_pairs_hook=_pairs)
    except json.JSONDecodeError:
        body = None
    _, steps = PATHS[name]
    definite = all(op in ("key", "index") and not deep for op, _, deep in steps)
    assert r.definite == definite
    if body is None:
        assert not r.parsed
        assert r.value is None
        return
    found = brute(body, steps)
    if definite:
        assert r.found == bool(found)
        assert same(r.value, found[0] if found else None)
    else:
        assert r.n == len(found)
        assert all(same(a, b) for a, b in zip(r.matches, found))


def same(got_text, value):
    """A value given as text equals a parsed value: strings compare as text,
    containers and numbers as parsed JSON (a container keeps its body text,
    so repeated member names are compared after merging)."""
    if value is None or got_text is None:
        return got_text is None and value is None
    if isinstance(value, str):
        return got_text == value
    return json.loads(got_text, object_pairs_hook=_pairs) == value and got_text == got_text.strip()


def test_unsupported_path_gives_null(spark):
    desc = spark.createDataFrame([("e1", "k:$.a[?(@.b ~ 1)]", "j:nodollar")], ["id", "metrics", "metrics2"])
    d = desc.select("id", compiled_spec_array(desc).alias("specs"))
    ex = spark.createDataFrame([(1, '{"a":[{"b":1}]}')], ["exchange_id", "body"]).crossJoin(d)
    rows = evaluate_specs(ex).select(F.inline("results")).collect()
    assert [r.supported for r in rows] == [False, False]
    assert [r.value for r in rows] == [None, None]


def test_filter_and_slice(spark):
    body = '[{"ip":"1","s":"green"},{"ip":"2","s":"red"},{"ip":"3","s":"red","n":5}]'
    desc = spark.createDataFrame([("e1", "f:$[?(@.s == 'red')].ip,g:$[?(@.n > 4)].ip,h:$[0:2].ip,u:$[0,2].ip")],
                                 ["id", "metrics"])
    d = desc.select("id", compiled_spec_array(desc).alias("specs"))
    ex = spark.createDataFrame([(1, body)], ["exchange_id", "body"]).crossJoin(d)
    got = {r.name: r.matches for r in evaluate_specs(ex).select(F.inline("results")).collect()}
    assert got == {"f": ["2", "3"], "g": ["3"], "h": ["1", "2"], "u": ["1", "3"]}
