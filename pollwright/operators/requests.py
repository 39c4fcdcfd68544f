"""Requests built from descriptors.

A request is (http_method, url, header_map, form).  POST is chosen only
when ``method`` is exactly 'POST'; POST sends ``params`` as a UTF-8 form in
document order.  Headers are sent with both methods; GET ignores params.
Headers can hold credentials: they are never copied into outputs other
than the request itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.text import percent_encode
from pollwright.operators.descriptors import absent


def _json_object(c: str):
    return F.expr(f"from_json(`{c}`, 'map<string,string>')")


def request_columns(df: DataFrame, url: str = "url") -> dict:
    post = F.col("method").eqNullSafe("POST")
    headers = F.when(absent("headers"), F.create_map().cast("map<string,string>")) \
        .otherwise(F.coalesce(_json_object("headers"), F.create_map().cast("map<string,string>")))
    params = _json_object("params")
    pairs = F.transform(F.map_entries(params), lambda e: F.concat(
        percent_encode(e["key"]), F.lit("="), percent_encode(F.coalesce(e["value"], F.lit("null")))))
    form = F.when(~post, F.lit(None).cast("string")) \
        .when(absent("params"), F.lit("")) \
        .when(params.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.array_join(pairs, "&"))
    valid = ~(post & ~absent("params") & params.isNull())
    return {
        "http_method": F.when(post, "POST").otherwise("GET"),
        "url": F.col(url),
        "header_map": headers,
        "form": form,
        "valid": valid,
    }


def build_requests(df: DataFrame, url: str = "url") -> DataFrame:
    """One request per descriptor: id, http_method, url, header_map, form, valid."""
    cols = request_columns(df, url)
    return df.select("id", *[v.alias(k) for k, v in cols.items()])
