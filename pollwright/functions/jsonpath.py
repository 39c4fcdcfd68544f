"""JSONPath evaluation as Spark column expressions.

A response body is read as a tree of *nodes*.  A node is a struct

    o    ARRAY<INT>  position path from the root (member or element indexes);
                     sorting nodes by ``o`` gives document (pre-order) order
    p    ARRAY<INT>  position path of the parent, NULL for the root
    key  STRING      member name, NULL for array elements and the root
    idx  INT         member or element index within the parent
    k    STRING      kind: object, array, string, number, boolean or null
    v    STRING      text: strings unquoted, containers and numbers as
                     compact JSON, NULL for JSON null

Children are found by parsing a container's text twice with ``from_json``:
as ``map<string,string>`` / ``array<string>`` for the member text in body
order, and as ``map<string,variant>`` / ``array<variant>`` for the member
kinds.  A member name that repeats keeps its first position and last value,
as common JSON libraries do.  Everything runs inside the JVM; no Python
code touches a body.

Paths are tokenised into steps by :func:`path_steps`.  Supported: root
``$``, ``.name``, ``['name']`` / ``["name"]``, ``[n]`` (negative counts from
the end), ``[*]`` / ``.*``, deep scan ``..``, unions ``['a','b']`` and
``[0,1]``, slices ``[a:b]`` and single-comparison filters
``[?(@.name op literal)]`` or ``[?(@.name)]``.  ``.[`` is read as ``[``.
A path using anything else is marked unsupported and yields NULL.

Definite paths (only names and indexes) are evaluated by walking down from
the root.  A deep scan for one name in a list of plain objects, the common
case, looks the name up in each object.  Other indefinite paths filter one
flattened, per-row list of all nodes, so all specs of an exchange share a
single expansion of its body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NODE_TYPE = (
    "struct<o:array<int>,p:array<int>,key:string,idx:int,k:string,v:string>"
)
STEP_TYPE = "struct<op:string,deep:boolean,keys:array<string>,idxs:array<int>," \
    "lo:int,hi:int,fkey:string,fop:string,fval:string,fkind:string>"

# Java regex for one path token after the leading '$' (with '.[' already
# turned into '[').  Alternatives: deep-scan marker, bracket expression,
# '.*', '.name', and a bare name or '*' directly after '..'.
TOKEN_RE = r"\.\.|\[(?:'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|[^\]'\"])*\]|\.\*|\.[^.\[\]]+|\*|[^.\[\]]+"


def _q(s: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def kind_of_variant(v: str) -> str:
    """SQL: kind name of a variant value."""
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN is_variant_null({v}) THEN 'null' "
        f"ELSE CASE substring_index(schema_of_variant({v}), '<', 1) "
        "WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' "
        "WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
        "ELSE 'number' END END"
    )


def kind_of_member(v: str, text: str) -> str:
    """SQL: kind name of a variant whose text is known.

    The type of a scalar is cheap to name, that of a container takes a walk through all of it;
    where the text looks like a container, one shallow cast tells it from a string.
    """
    return (
        f"CASE left({text}, 1) "
        f"WHEN '{{' THEN IF(try_variant_get({v}, '$', 'map<string,variant>') IS NULL, 'string', 'object') "
        f"WHEN '[' THEN IF(try_variant_get({v}, '$', 'array<variant>') IS NULL, 'string', 'array') "
        f"ELSE {kind_of_variant(v)} END"
    )


def _object_children(x: str) -> str:
    """SQL: children of object node ``x`` in body order, repeats merged."""
    ms = f"from_json({x}.v, 'map<string,string>')"
    mv = f"from_json({x}.v, 'map<string,variant>')"
    node = (
        f"named_struct('o', concat({x}.o, array(oe2.i)), 'p', {x}.o, 'key', oe2.key, "
        f"'idx', oe2.i, 'k', {kind_of_member('oe2.var', 'oe2.val')}, 'v', oe2.val)"
    )
    # oc.ks / oc.vs / oc.ws: keys, texts and variants in body order.
    entries = (
        "transform(oc.ks, (okey, oi) -> named_struct('key', okey, 'val', oc.vs[oi], "
        "'var', oc.ws[oi], 'i', oi))"
    )
    # A repeated name keeps its first position and its last value.
    dedup = (
        "IF(size(array_distinct(oc.ks)) = size(oc.ks), oents, "
        "transform(filter(oents, oe -> NOT exists(slice(oc.ks, 1, oe.i), okk -> okk = oe.key)), "
        "(oe1, oj) -> element_at(transform(filter(oents, oz -> oz.key = oe1.key), "
        "oe3 -> named_struct('key', oe3.key, 'val', oe3.val, 'var', oe3.var, 'i', oj)), -1)))"
    )
    return (
        f"element_at(transform(array(named_struct('m', {ms}, 'w', {mv})), om0 -> "
        "element_at(transform(array(named_struct('ks', map_keys(om0.m), 'vs', map_values(om0.m), "
        "'ws', map_values(om0.w))), oc -> "
        f"element_at(transform(array({entries}), oents -> transform({dedup}, oe2 -> {node})), 1)), 1)), 1)"
    )


def _array_children(x: str) -> str:
    """SQL: elements of array node ``x`` in index order."""
    a_s = f"from_json({x}.v, 'array<string>')"
    a_v = f"from_json({x}.v, 'array<variant>')"
    return (
        f"element_at(transform(array(named_struct('vs', {a_s}, 'ws', {a_v})), ac -> "
        f"transform(ac.vs, (asv, ai) -> named_struct('o', concat({x}.o, array(ai)), 'p', {x}.o, "
        f"'key', CAST(NULL AS STRING), 'idx', ai, 'k', {kind_of_member('ac.ws[ai]', 'asv')}, 'v', asv))), 1)"
    )


def children(x: str) -> str:
    """SQL: all children of node ``x`` (empty for scalars or bad text)."""
    empty = f"CAST(array() AS array<{NODE_TYPE}>)"
    return (
        f"coalesce(CASE {x}.k WHEN 'object' THEN {_object_children(x)} "
        f"WHEN 'array' THEN {_array_children(x)} END, {empty})"
    )


def root_node(body: str) -> str:
    """SQL: root node of a body, NULL when the body is not JSON."""
    first = rf"left(ltrim(' \\n\\r\\t', {body}), 1)"
    kind = f"CASE {first} WHEN '{{' THEN 'object' WHEN '[' THEN 'array' ELSE {kind_of_variant('rv')} END"
    return (
        f"element_at(transform(array(try_parse_json({body})), rv -> IF(rv IS NULL, NULL, "
        f"named_struct('o', CAST(array() AS array<int>), 'p', CAST(NULL AS array<int>), "
        f"'key', CAST(NULL AS STRING), 'idx', CAST(NULL AS INT), 'k', {kind}, "
        f"'v', IF(is_variant_null(rv), NULL, {body})))), 1)"
    )


def all_nodes(root: str, body: str) -> str:
    """SQL: every node of the tree under ``root``, level by level.

    The loop runs at most once per '{' or '[' in the body, which bounds the
    nesting depth, and stops doing work once a level has no containers.
    """
    bound = f"greatest(1, length({body}) - length(translate({body}, '{{[', '')))"
    step = (
        "IF(size(lv.f) = 0, lv, element_at(transform(array(flatten(transform(lv.f, fx -> "
        f"{children('fx')}))), kids -> named_struct('f', filter(kids, ky -> ky.k IN ('object', 'array')), "
        "'acc', concat(lv.acc, kids))), 1))"
    )
    return (
        f"IF({root} IS NULL, NULL, aggregate(sequence(1, {bound}), "
        f"named_struct('f', array({root}), 'acc', array({root})), (lv, li) -> {step}, lv -> lv.acc))"
    )


def compact(v: str) -> str:
    """SQL: compact JSON text of a container given as JSON text."""
    return f"element_at(from_json(concat('[', {v}, ']'), 'array<string>'), 1)"


def value_text(x: str) -> str:
    """SQL: a node's value as text: strings unquoted, others compact JSON."""
    return (
        f"CASE WHEN {x} IS NULL OR {x}.k = 'null' THEN NULL "
        f"WHEN size({x}.o) = 0 AND {x}.k IN ('object', 'array') THEN {compact(x + '.v')} "
        f"ELSE {x}.v END"
    )


def json_text(x: str) -> str:
    """SQL: a node as a JSON value (strings quoted), for match arrays."""
    return (
        f"CASE WHEN {x}.k = 'null' THEN 'null' "
        f"WHEN {x}.k = 'string' THEN regexp_extract(to_json(array({x}.v)), '^\\\\[(.*)\\\\]$', 1) "
        f"ELSE {value_text(x)} END"
    )


def matches_json(s: str) -> str:
    """SQL: compact JSON array text of a list of nodes."""
    mixed = f"concat('[', array_join(transform({s}, mx -> {json_text('mx')}), ','), ']')"
    return f"IF(forall({s}, ms -> ms.k = 'string'), to_json(transform({s}, ms -> ms.v)), {mixed})"


# ---------------------------------------------------------------- path parsing

_SQ = r"'(?:[^'\\]|\\.)*'"
_DQ = r'"(?:[^"\\]|\\.)*"'
_QUOTED = f"(?:{_SQ}|{_DQ})"


def _unquote(tok: str) -> str:
    """SQL: strip the quotes and backslash escapes of a quoted name."""
    return f"regexp_replace(substring({tok}, 2, length({tok}) - 2), {_q(r'\\(.)')}, '$1')"


def _step_from_token(t: str, deep: str) -> str:
    """SQL: step struct for token ``t``; ``deep`` is true after a '..'."""
    inner = f"trim(substring({t}, 2, length({t}) - 2))"
    keys_from_list = (
        f"transform(regexp_extract_all({inner}, {_q('(' + _QUOTED + ')')}, 1), qk -> {_unquote('qk')})"
    )
    int_list = f"transform(split({inner}, {_q(r'\s*,\s*')}), qn -> CAST(qn AS INT))"
    filt_re = r"^\?\(\s*@\.([A-Za-z0-9_]+|\['[^']*'\])\s*(?:(==|!=|<=|>=|<|>)\s*(.*?))?\s*\)$"

    def fg(g):
        return f"regexp_extract({inner}, {_q(filt_re)}, {g})"

    fkey_raw = fg(1)
    fkey = f"IF(startswith({fkey_raw}, '['), substring({fkey_raw}, 3, length({fkey_raw}) - 4), {fkey_raw})"
    fop = fg(2)
    fval_raw = fg(3)
    is_q = f"{fval_raw} RLIKE {_q('^' + _QUOTED + '$')}"
    fkind = (
        f"CASE WHEN {fop} = '' THEN 'exists' WHEN {is_q} THEN 'string' "
        f"WHEN {fval_raw} IN ('true', 'false') THEN 'boolean' WHEN {fval_raw} = 'null' THEN 'null' "
        f"WHEN try_cast({fval_raw} AS DOUBLE) IS NOT NULL THEN 'number' ELSE 'bad' END"
    )
    fval = f"IF({is_q}, {_unquote(fval_raw)}, {fval_raw})"
    null_s, null_i = "CAST(NULL AS STRING)", "CAST(NULL AS INT)"
    null_ks, null_is = "CAST(NULL AS array<string>)", "CAST(NULL AS array<int>)"

    def mk(op, keys=null_ks, idxs=null_is, lo=null_i, hi=null_i, fk=null_s, fo=null_s, fv=null_s, fkd=null_s):
        return (
            f"named_struct('op', '{op}', 'deep', {deep}, 'keys', {keys}, 'idxs', {idxs}, 'lo', {lo}, "
            f"'hi', {hi}, 'fkey', {fk}, 'fop', {fo}, 'fval', {fv}, 'fkind', {fkd})"
        )

    lo = f"try_cast(trim(split_part({inner}, ':', 1)) AS INT)"
    hi = f"try_cast(trim(split_part({inner}, ':', 2)) AS INT)"
    return (
        "CASE "
        f"WHEN {t} IN ('*', '.*') OR {t} RLIKE {_q(r'^\[\s*\*\s*\]$')} THEN {mk('wild')} "
        f"WHEN {t} RLIKE {_q(r'^\[\s*' + _QUOTED + r'(\s*,\s*' + _QUOTED + r')*\s*\]$')} "
        f"THEN {mk('key', keys=keys_from_list)} "
        f"WHEN {t} RLIKE {_q(r'^\[\s*-?[0-9]+(\s*,\s*-?[0-9]+)*\s*\]$')} THEN {mk('index', idxs=int_list)} "
        f"WHEN {t} RLIKE {_q(r'^\[\s*-?[0-9]*\s*:\s*-?[0-9]*\s*\]$')} THEN {mk('slice', lo=lo, hi=hi)} "
        f"WHEN {t} RLIKE {_q(r'^\[\s*\?\(.*\)\s*\]$')} AND {fkey_raw} != '' THEN "
        f"{mk('filter', fk=fkey, fo=fop, fv=fval, fkd=fkind)} "
        f"WHEN startswith({t}, '.') AND NOT startswith({t}, '..') "
        f"THEN {mk('key', keys=f'array(substring({t}, 2))')} "
        f"WHEN NOT startswith({t}, '[') AND NOT startswith({t}, '.') THEN {mk('key', keys=f'array({t})')} "
        f"ELSE {mk('bad')} END"
    )


def path_steps(path: str) -> str:
    """SQL: tokenise the JSONPath in column ``path`` into an array of steps.

    NULL when the path does not start with ``$`` or holds a construct
    outside the supported set.  Each step has ``op`` (key, index, wild,
    slice or filter) and ``deep`` (a '..' came before it).
    """
    p = f"regexp_replace(pth, {_q(r'(?<!\.)\.\[')}, '[')"
    toks = f"regexp_extract_all(substring({p}, 2), {_q(TOKEN_RE)}, 0)"
    deep = "coalesce(ti > 0 AND ptoks[ti - 1] = '..', false)"
    steps = (
        f"filter(transform(ptoks, (ptok, ti) -> IF(ptok = '..', NULL, {_step_from_token('ptok', deep)})), "
        "psx -> psx IS NOT NULL)"
    )
    ok = (
        f"startswith(pth, '$') AND array_join(ptoks, '') = substring({p}, 2) "
        "AND NOT exists(psteps, psy -> psy.op = 'bad' OR (psy.op = 'filter' AND psy.fkind = 'bad')) "
        "AND (size(ptoks) = 0 OR element_at(ptoks, -1) != '..')"
    )
    return (
        f"element_at(transform(array({path}), pth -> element_at(transform(array({toks}), ptoks -> "
        f"element_at(transform(array({steps}), psteps -> IF({ok}, psteps, NULL)), 1)), 1)), 1)"
    )


def is_definite(steps: str) -> str:
    """SQL: true when every step names one key or one index, with no '..'."""
    return (
        f"forall({steps}, dst -> NOT dst.deep AND ((dst.op = 'key' AND size(dst.keys) = 1) "
        "OR (dst.op = 'index' AND size(dst.idxs) = 1)))"
    )


# ---------------------------------------------------------------- evaluation

def _child_by_key(x: str, key: str) -> str:
    """SQL: the member ``key`` of object node ``x`` (last value of a repeat)."""
    ms = f"from_json({x}.v, 'map<string,string>')"
    mv = f"from_json({x}.v, 'map<string,variant>')"
    kind = kind_of_variant("element_at(filter(map_entries(ck.w), cke -> cke.key = ck.kn), -1).value")
    pos = "(array_position(map_keys(ck.m), ck.kn) - 1)"
    return (
        f"IF({x}.k = 'object', element_at(transform(array(named_struct('m', {ms}, 'w', {mv}, 'kn', {key})), ck -> "
        f"IF(NOT coalesce(array_contains(map_keys(ck.m), ck.kn), false), NULL, "
        f"named_struct('o', concat({x}.o, array(CAST({pos} AS INT))), 'p', {x}.o, 'key', ck.kn, "
        f"'idx', CAST({pos} AS INT), 'k', {kind}, "
        f"'v', element_at(filter(map_entries(ck.m), cke2 -> cke2.key = ck.kn), -1).value))), 1), NULL)"
    )


def _child_by_index(x: str, i: str) -> str:
    """SQL: element ``i`` of array node ``x``; negative counts from the end."""
    a_s = f"from_json({x}.v, 'array<string>')"
    a_v = f"from_json({x}.v, 'array<variant>')"
    j = f"IF({i} < 0, size(ci.s) + {i}, {i})"
    return (
        f"IF({x}.k = 'array', element_at(transform(array(named_struct('s', {a_s}, 'w', {a_v})), ci -> "
        f"IF(ci.s IS NULL OR {j} < 0 OR {j} >= size(ci.s), NULL, "
        f"named_struct('o', concat({x}.o, array({j})), 'p', {x}.o, 'key', CAST(NULL AS STRING), "
        f"'idx', {j}, 'k', {kind_of_variant(f'ci.w[{j}]')}, 'v', ci.s[{j}]))), 1), NULL)"
    )


def eval_definite(steps: str, root: str) -> str:
    """SQL: the single node a definite path reaches from ``root``, or NULL."""
    return (
        f"aggregate({steps}, {root}, (wn, ws) -> IF(wn IS NULL, NULL, "
        f"IF(ws.op = 'key', {_child_by_key('wn', 'ws.keys[0]')}, {_child_by_index('wn', 'ws.idxs[0]')})))"
    )


def _filter_cond(n: str, s: str, nodes: str) -> str:
    """SQL: does node ``n`` pass the filter of step ``s``?"""
    members = f"filter({nodes}, fmb -> fmb.p = {n}.o AND fmb.key = {s}.fkey)"
    cmp = (
        f"CASE {s}.fop WHEN '==' THEN cv.a = cv.b WHEN '!=' THEN cv.a != cv.b WHEN '<' THEN cv.a < cv.b "
        f"WHEN '<=' THEN cv.a <= cv.b WHEN '>' THEN cv.a > cv.b WHEN '>=' THEN cv.a >= cv.b END"
    )
    num = f"element_at(transform(array(named_struct('a', CAST(fm.v AS DOUBLE), 'b', CAST({s}.fval AS DOUBLE))), cv -> {cmp}), 1)"
    txt = f"element_at(transform(array(named_struct('a', fm.v, 'b', {s}.fval)), cv -> {cmp}), 1)"
    per_member = (
        f"CASE WHEN {s}.fkind = 'exists' THEN true "
        f"WHEN {s}.fkind = 'null' THEN (fm.k = 'null') = ({s}.fop = '==') "
        f"WHEN {s}.fkind = 'number' THEN IF(fm.k = 'number', {num}, {s}.fop = '!=') "
        f"WHEN fm.k = {s}.fkind THEN {txt} "
        f"ELSE {s}.fop = '!=' END"
    )
    return f"{n}.k = 'object' AND exists({members}, fm -> coalesce({per_member}, false))"


def flat_objects(root: str, body: str) -> str:
    """SQL: the objects of a body that is a list of objects without containers in them, as maps of texts and of
    variants; NULL for any other body.

    Such a list has one bracket and one brace per object.  Brackets inside strings or a repeated name give NULL too.
    """
    opening = f"length({body}) - length(translate({body}, '{{[', ''))"
    return (
        f"IF({root}.k = 'array', element_at(transform(array(named_struct('m', from_json({body}, 'array<map<string,string>>'), "
        f"'w', from_json({body}, 'array<map<string,variant>>'))), fb -> IF({opening} = 1 + size(fb.m) AND "
        "NOT exists(fb.m, fm -> fm IS NULL OR size(array_distinct(map_keys(fm))) != size(fm)), fb, NULL)), 1), NULL)"
    )


def scans_one_key(steps: str) -> str:
    """SQL: is the path a deep scan for one name, such as ``$..['ip']``?"""
    return f"(size({steps}) = 1 AND {steps}[0].deep AND {steps}[0].op = 'key' AND size({steps}[0].keys) = 1)"


def scan_flat(key: str, flat: str) -> str:
    """SQL: the nodes that a deep scan for ``key`` finds in ``flat`` objects, in their order."""
    node = (
        f"named_struct('o', array(fi, 0), 'p', array(fi), 'key', {key}, 'idx', 0, 'k', {kind_of_variant(f'{flat}.w[fi][{key}]')}, "
        f"'v', fm[{key}])"
    )
    return f"filter(transform({flat}.m, (fm, fi) -> IF(map_contains_key(fm, {key}), {node}, NULL)), fn -> fn IS NOT NULL)"


def eval_indefinite(steps: str, nodes: str) -> str:
    """SQL: nodes matched by a path, in document order, using the flattened
    node list ``nodes`` (first element the root).  NULL when ``nodes`` is."""
    siblings = "size(filter(allns, sib -> sib.p = nd.p))"
    sel = (
        "CASE stp.op "
        "WHEN 'key' THEN array_contains(stp.keys, nd.key) "
        f"WHEN 'index' THEN nd.key IS NULL AND exists(stp.idxs, iq -> nd.idx = IF(iq < 0, {siblings} + iq, iq)) "
        "WHEN 'wild' THEN true "
        f"WHEN 'slice' THEN nd.key IS NULL AND element_at(transform(array({siblings}), ln -> "
        "nd.idx >= IF(stp.lo IS NULL, 0, IF(stp.lo < 0, greatest(ln + stp.lo, 0), stp.lo)) AND "
        "nd.idx < IF(stp.hi IS NULL, ln, IF(stp.hi < 0, ln + stp.hi, stp.hi))), 1) "
        f"WHEN 'filter' THEN {_filter_cond('nd', 'stp', 'allns')} "
        "END"
    )
    parent_ok = (
        "IF(stp.deep, exists(pars, pq -> slice(nd.p, 1, size(pq)) = pq), array_contains(pars, nd.p))"
    )
    # After a deep scan from a set holding the root, every node qualifies by
    # position; the per-node ancestor test is skipped then.
    step = (
        "element_at(transform(array(transform(cur, cn -> cn.o)), pars -> "
        "IF(stp.deep AND exists(pars, pr -> size(pr) = 0), "
        f"filter(allns, nd -> nd.p IS NOT NULL AND coalesce({sel}, false)), "
        f"filter(allns, nd -> nd.p IS NOT NULL AND {parent_ok} AND coalesce({sel}, false)))), 1)"
    )
    return (
        f"element_at(transform(array({nodes}), allns -> IF(allns IS NULL, NULL, "
        f"array_sort(aggregate({steps}, slice(allns, 1, 1), (cur, stp) -> {step})))), 1)"
    )
