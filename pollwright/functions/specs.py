"""Metric specifications: ``name:JSONPath`` lists stored in descriptor columns.

Every column whose name starts with ``metrics`` holds a comma list of
``name:path`` pairs.  A comma only separates pairs when it is followed by
optional spaces, a name of letters, digits and underscores and ``:$``, so
paths such as ``$['a,b']`` keep their commas.  Each piece is cut at its
first colon; neither side is trimmed.  NULL, ``''`` and ``'-'`` hold no specs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.functions.jsonpath import _q, is_definite, path_steps

SPEC_SPLIT_RE = r",(?=\s*[A-Za-z0-9_]+:\$)"


def metric_columns(df: DataFrame, prefix: str = "metrics") -> list[str]:
    """Names of the spec columns, in column order."""
    return [c for c in df.columns if c.startswith(prefix)]


def pieces_sql(col: str) -> str:
    """SQL: the spec pieces of one column, in order."""
    return (
        f"IF({col} IS NULL OR {col} IN ('', '-'), CAST(array() AS array<string>), "
        f"split({col}, {_q(SPEC_SPLIT_RE)}))"
    )


def specs_sql(cols: list[str]) -> str:
    """SQL: array<struct<position, name, path>> over the given columns."""
    if not cols:
        return "CAST(array() AS array<struct<position:int,name:string,path:string>>)"
    allp = f"flatten(array({', '.join(pieces_sql(f'`{c}`') for c in cols)}))"
    return (
        f"transform({allp}, (pc, pi) -> named_struct('position', pi + 1, "
        "'name', IF(instr(pc, ':') > 0, substring(pc, 1, instr(pc, ':') - 1), pc), "
        "'path', IF(instr(pc, ':') > 0, substring(pc, instr(pc, ':') + 1), CAST(NULL AS STRING))))"
    )


def spec_array(df: DataFrame, prefix: str = "metrics") -> Column:
    """Column of the ordered (position, name, path) specs of each row."""
    return F.expr(specs_sql(metric_columns(df, prefix)))


def compiled_spec_array(df: DataFrame, prefix: str = "metrics") -> Column:
    """Specs with their parsed steps and definiteness, ready for evaluation.

    Paths are parsed once per descriptor, before any join to responses.
    """
    base = specs_sql(metric_columns(df, prefix))
    steps = path_steps("cs.path")
    return F.expr(
        f"transform({base}, cs -> element_at(transform(array({steps}), cst -> named_struct("
        "'position', cs.position, 'name', cs.name, 'path', cs.path, 'steps', cst, "
        f"'definite', coalesce({is_definite('cst')}, false))), 1))"
    )


def explode_specs(df: DataFrame, prefix: str = "metrics") -> DataFrame:
    """One row per spec: the input columns plus position, name and path."""
    return df.withColumn("__specs", spec_array(df, prefix)).select(
        "*", F.inline("__specs")
    ).drop("__specs")
