"""Extraction of metric values from response bodies.

Each exchange row carries its descriptor's compiled specs (see
``pollwright.functions.specs.compiled_spec_array``).  ``evaluate_specs``
parses the body once, expands it into nodes once when some spec needs a
deep scan, wildcard or filter, and evaluates every spec in the same
projection: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.functions import jsonpath as jp
from pollwright.functions.specs import compiled_spec_array
from pollwright.sources.tables import once_per_exchange, successful

RESULT_FIELDS = (
    "position", "name", "path", "definite", "supported", "parsed", "found",
    "value", "matches", "n", "kind", "text", "match_kinds", "match_texts",
)


def evaluate_specs(df: DataFrame, specs: str = "specs", body: str = "body",
                   out: str = "results") -> DataFrame:
    """Add ``out``: one result struct per spec, in spec order.

    Fields: position, name, path; definite (one result expected); supported
    (the path parsed); parsed (the body is JSON); found (a definite path
    exists, even with a null value; an indefinite one has a match); value
    (definite: the text, strings unquoted, others compact JSON, NULL for
    null or missing; indefinite: the compact JSON array of matches);
    matches (indefinite: each match as text, NULL elements for JSON null);
    n (number of matches); kind and text of the definite node, and
    match_kinds / match_texts of the matches, for callers that need the
    JSON kind (records, bindings).
    """
    b = f"`{body}`"
    indefinite = f"exists(`{specs}`, ns -> ns.steps IS NOT NULL AND NOT ns.definite)"
    needs_all = (f"exists(`{specs}`, ns -> ns.steps IS NOT NULL AND NOT ns.definite AND "
                 f"(flat IS NULL OR NOT {jp.scans_one_key('ns.steps')}))")
    per_spec = (
        "named_struct('position', spc.position, 'name', spc.name, 'path', spc.path, "
        "'definite', spc.definite, 'supported', spc.steps IS NOT NULL, 'parsed', rootn IS NOT NULL, "
        "'node', IF(spc.steps IS NOT NULL AND spc.definite, " + jp.eval_definite("spc.steps", "rootn")
        + ", NULL), "
        "'ms', CASE WHEN spc.steps IS NULL OR spc.definite THEN NULL "
        f"WHEN flat IS NOT NULL AND {jp.scans_one_key('spc.steps')} THEN {jp.scan_flat('spc.steps[0].keys[0]', 'flat')} "
        f"ELSE {jp.eval_indefinite('spc.steps', 'nodesall')} END)"
    )
    finish = (
        "named_struct('position', res.position, 'name', res.name, 'path', res.path, "
        "'definite', res.definite, 'supported', res.supported, 'parsed', res.parsed, "
        "'found', IF(res.definite, res.node IS NOT NULL, coalesce(size(res.ms) > 0, false)), "
        f"'value', IF(res.definite, {jp.value_text('res.node')}, "
        f"IF(res.ms IS NULL, NULL, {jp.matches_json('res.ms')})), "
        f"'matches', transform(res.ms, mnode -> {jp.value_text('mnode')}), 'n', size(res.ms), "
        "'kind', res.node.k, 'text', res.node.v, "
        "'match_kinds', transform(res.ms, mk -> mk.k), 'match_texts', transform(res.ms, mt -> mt.v))"
    )
    expr = (
        f"element_at(transform(array({jp.root_node(b)}), rootn -> "
        f"element_at(transform(array(IF({indefinite}, {jp.flat_objects('rootn', b)}, NULL)), flat -> "
        f"element_at(transform(array(IF({needs_all}, {jp.all_nodes('rootn', b)}, NULL)), nodesall -> "
        f"transform(transform(`{specs}`, spc -> {per_spec}), res -> {finish})), 1)), 1)), 1)"
    )
    return df.withColumn(out, F.expr(expr))


def descriptor_specs(endpoints: DataFrame) -> DataFrame:
    """(id, specs) with paths parsed once per descriptor."""
    return endpoints.select(F.col("id"), compiled_spec_array(endpoints).alias("specs"))


def successful_exchanges(responses: DataFrame, *columns: str) -> DataFrame:
    """Status-200 exchanges once per exchange_id, with the given columns.

    The deduplication shuffle is hashed on exchange_id into the session's
    shuffle partition count and kept at that width: body parsing after it
    is CPU-bound, so partitions must not be merged by size.
    """
    cols = ["exchange_id", *[c for c in columns if c != "exchange_id"]]
    n = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ex = successful(responses).select(*cols).repartition(n, "exchange_id")
    return once_per_exchange(ex)


def exchanges_with_specs(endpoints: DataFrame, responses: DataFrame,
                         descriptor_cols: tuple[str, ...] = (),
                         exchange_cols: tuple[str, ...] = ("url",),
                         keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """Successful exchanges joined to their descriptor's compiled specs, or
    to those for which ``keep`` holds.

    The join is on endpoint_id = id.  Spark chooses broadcast or sort-merge
    from the measured size of the descriptor side (adaptive execution), and
    its skew handling splits a hot endpoint on the response side.
    """
    specs = compiled_spec_array(endpoints)
    d = endpoints.select(
        F.col("id"), (F.filter(specs, keep) if keep else specs).alias("specs"), *descriptor_cols
    )
    ex = successful_exchanges(responses, "endpoint_id", "body", *exchange_cols)
    return ex.join(d, ex.endpoint_id == d.id, "inner").drop("endpoint_id")


def latest_by_name(results: str = "results") -> str:
    """SQL: results with only the highest position of each repeated name."""
    return (
        f"filter(`{results}`, lr -> NOT exists(`{results}`, lq -> lq.name = lr.name "
        "AND lq.position > lr.position))"
    )


def wide_values(df: DataFrame, results: str = "results", out: str = "vals") -> DataFrame:
    """Add ``out``: MAP name -> value text, the last spec of a name winning."""
    expr = (
        f"map_from_entries(transform({latest_by_name(results)}, wr -> struct(wr.name, wr.value)))"
    )
    return df.withColumn(out, F.expr(expr))


def long_values(df: DataFrame, keep: list[str | Column], results: str = "results") -> DataFrame:
    """One row per (exchange, spec): ``keep`` columns plus the spec's result.

    A generator that drops rows would have Spark evaluate all results once more to filter by their number.
    """
    return df.select(*keep, F.inline_outer(results)).where("position IS NOT NULL")
