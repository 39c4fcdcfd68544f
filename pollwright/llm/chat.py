"""Chat formatting with a small, sandboxed template language.

A template is parsed into a syntax tree, constant parts are folded, and the rest becomes nested Python
closures.  Nothing in a template can reach Python: there are no attribute look-ups, calls or imports,
only the fields of a message, comparisons and the filters below.

    {% for message %}...{% endfor %}   once for each message, in order
    {% if expression %}...{% elif expression %}...{% else %}...{% endif %}
    {% generation %}...{% endgeneration %}   marks text that a model learns to generate
    {{ expression }}   a value: role, text, turn (0, 1, ...), first, 'literal', joined by +
    ==, !=, and, or, not, ( )   |escape |upper |lower |trim   filters
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict
Render = Callable[[Message], Iterator[tuple[str, bool]]]

# One turn per message.  What an assistant says is learned; the marks around it are not.
TURNS = ("{% for message %}### {{ role|escape }}: {% if role == 'assistant' %}{% generation %}{{ text|escape }}"
         "{% endgeneration %}{% else %}{{ text|escape }}{% endif %}</turn>\n{% endfor %}")
# Strings with a meaning in TURNS; inside roles and texts a backslash stands before them.
CONTROL = ["\\", "### ", ": ", "</turn>"]
_CONTROL = "|".join(map(re.escape, CONTROL))
_ESCAPE, _UNESCAPE = re.compile(f"({_CONTROL})"), re.compile(rf"\\({_CONTROL})")
_TURN = re.compile(rf"### ((?:[^\\:]++|\\(?:{_CONTROL})|:(?! ))*): ((?:[^\\<]++|\\(?:{_CONTROL})|<(?!/turn>))*)</turn>\n")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


FILTERS = {"escape": escape, "upper": str.upper, "lower": str.lower, "trim": str.strip}
FIELDS = {"role", "text", "turn", "first"}
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(\w+)|(==|!=|[()+|]))")


class TemplateError(ValueError):
    """The template is not in the language."""


class _Expression:
    """Recursive descent from tokens to a tree of ('const', value), ('field', name) and (operator, parts)."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(m[0].strip())
            at = m.end()
        self.at = 0

    def peek(self) -> str | None:
        return self.tokens[self.at] if self.at < len(self.tokens) else None

    def take(self, *allowed: str) -> str | None:
        token = self.peek()
        if token is not None and (not allowed or token in allowed):
            self.at += 1
            return token
        return None

    def whole(self) -> tuple:
        tree = self.either()
        if self.peek() is not None:
            raise TemplateError(f"unexpected {self.peek()!r}")
        return tree

    def chain(self, word: str, part: Callable[[], tuple]) -> tuple:
        parts = [part()]
        while self.take(word):
            parts.append(part())
        return parts[0] if len(parts) == 1 else fold((word, *parts))

    def either(self) -> tuple:
        return self.chain("or", lambda: self.chain("and", self.negated))

    def negated(self) -> tuple:
        return fold(("not", self.negated())) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        left = self.chain("+", self.filtered)
        sign = self.take("==", "!=")
        return fold((sign, left, self.chain("+", self.filtered))) if sign else left

    def filtered(self) -> tuple:
        tree = self.value()
        while self.take("|"):
            name = self.take()
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = fold((f"|{name}", tree))
        return tree

    def value(self) -> tuple:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return tree
        token = self.take()
        if token and token[0] == "'":
            return "const", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1], flags=re.S)
        if token and token.isdecimal():
            return "const", int(token)
        if token in FIELDS:
            return "field", token
        raise TemplateError(f"no value {token!r}")


OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a,
    "and": lambda *x: all(x), "or": lambda *x: any(x), "+": lambda *x: "".join(map(str, x)),
    **{f"|{name}": (lambda f: lambda a: f(str(a)))(f) for name, f in FILTERS.items()},
}


def fold(tree: tuple) -> tuple:
    """Work out an operation on constants now."""
    name, *parts = tree
    if name in OPERATIONS and all(p[0] == "const" for p in parts):
        return "const", OPERATIONS[name](*[p[1] for p in parts])
    return tree


def _evaluator(tree: tuple) -> Callable[[Message], object]:
    name, *parts = tree
    if name == "const":
        return lambda message, value=parts[0]: value
    if name == "field":
        return lambda message, field=parts[0]: message[field]
    operation, inner = OPERATIONS[name], [_evaluator(p) for p in parts]
    return lambda message: operation(*[f(message) for f in inner])


class Template:
    """A compiled template; ``render`` yields (text, learned) parts while it reads the messages."""

    def __init__(self, source: str):
        self.pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)
        self.at = 0
        self.before, stop = self._block(False)
        if stop == "for message":
            self.each, stop = self._block(False)
            if stop != "endfor":
                raise TemplateError("for has no endfor")
            self.after, stop = self._block(False)
        else:
            self.each, self.after = _sequence([]), _sequence([])
        if stop:
            raise TemplateError(f"unexpected {stop!r}")

    def _block(self, learned: bool) -> tuple[Render, str]:
        """Compile up to a tag that ends the block; returns that tag too."""
        nodes: list[tuple[str, object]] = []
        while self.at < len(self.pieces):
            piece = self.pieces[self.at]
            self.at += 1
            if piece.startswith("{{"):
                tree = _Expression(piece[2:-2]).whole()
                nodes.append(("text", str(tree[1])) if tree[0] == "const" else ("value", _evaluator(tree)))
            elif not piece.startswith("{%"):
                nodes.append(("text", piece))
            elif (tag := " ".join(piece[2:-2].split())).startswith("if "):
                nodes.append(self._choice(tag[3:], learned))
            elif tag == "generation":
                inner, stop = self._block(True)
                if stop != "endgeneration":
                    raise TemplateError("generation has no endgeneration")
                nodes.append(("inner", inner))
            else:
                return _sequence(_joined(nodes), learned), tag
        return _sequence(_joined(nodes), learned), ""

    def _choice(self, condition: str, learned: bool) -> tuple[str, object]:
        branches: list[tuple[tuple, Render]] = []
        while True:
            tree = _Expression(condition).whole()
            body, stop = self._block(learned)
            branches.append((tree, body))
            if stop.startswith("elif "):
                condition = stop[5:]
                continue
            if stop == "else":
                body, stop = self._block(learned)
                branches.append((("const", True), body))
            if stop != "endif":
                raise TemplateError("if has no endif")
            break
        branches = [(t, b) for t, b in branches if t[0] != "const" or t[1]]  # never taken
        if branches and branches[0][0][0] == "const":
            return "inner", branches[0][1]  # always taken
        tests = [(_evaluator(t), b) for t, b in branches]

        def choose(message: Message) -> Iterator[tuple[str, bool]]:
            for test, body in tests:
                if test(message):
                    yield from body(message)
                    return

        return "inner", choose

    def render(self, messages: Iterable[Message]) -> Iterator[tuple[str, bool]]:
        outside = {"role": "", "text": "", "turn": 0, "first": False}
        yield from self.before(outside)
        for message in messages:
            yield from self.each(message)
        yield from self.after(outside)


def _joined(nodes: list[tuple[str, object]]) -> list[tuple[str, object]]:
    """Neighbouring constant texts become one."""
    out: list[tuple[str, object]] = []
    for kind, group in groupby(nodes, key=lambda n: n[0] == "text"):
        group = list(group)
        out += [("text", "".join(str(x) for _, x in group))] if kind else group
    return [n for n in out if n != ("text", "")]


def _sequence(nodes: list[tuple[str, object]], learned: bool = False) -> Render:
    def run(message: Message) -> Iterator[tuple[str, bool]]:
        for kind, x in nodes:
            if kind == "text":
                yield x, learned
            elif kind == "value":
                yield str(x(message)), learned
            else:
                yield from x(message)

    return run


# A conversation's text is handed on in parts of about this many characters.
PART_CHARS = 1_000_000


def _messages(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, str, str]]:
    for batch in batches:
        for key, role, text in zip(batch["key"].astype(object), batch["role"], batch["text"]):
            yield key, role if isinstance(role, str) else "", text if isinstance(text, str) else ""


def format_conversations(
    turns: DataFrame, template: str = TURNS, key: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render every conversation.

    Returns ``key`` (BIGINT), part (0, 1, ...), formatted (the text) and learned, an array of the
    [start, end) places in ``formatted`` that a model learns to generate.  A conversation has one part
    unless it is very long; parts end between messages and lie in order in one partition, so memory
    does not grow with the conversation.  Messages are taken by ``turn``, NULL last, ties by role and
    text.  NULL roles and texts count as empty; rows with a NULL key form one conversation.
    """
    compiled = Template(template)  # fails here rather than in a task
    del compiled

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = Template(template)
        rows, size = [], 0
        for conversation, group in groupby(_messages(batches), key=lambda x: None if pd.isna(x[0]) else x[0]):
            done = [False]

            def numbered(group=group, done=done):
                for i, (_, who, body) in enumerate(group):
                    done[0] = True
                    yield {"role": who, "text": body, "turn": i, "first": i == 0}

            pieces, spans, length, part = [], [], 0, 0
            for piece, learned in made.render(numbered()):
                if done[0] and length >= PART_CHARS:
                    rows.append((conversation, part, "".join(pieces), spans))
                    size += length
                    pieces, spans, length, part = [], [], 0, part + 1
                done[0] = False
                if learned and piece:
                    if spans and spans[-1]["end"] == length:
                        spans[-1]["end"] += len(piece)
                    else:
                        spans.append({"start": length, "end": length + len(piece)})
                pieces.append(piece)
                length += len(piece)
                if size >= PART_CHARS:
                    yield _frame(rows)
                    rows, size = [], 0
            rows.append((conversation, part, "".join(pieces), spans))
            size += length
        if rows:
            yield _frame(rows)

    ordered = turns.select(
        F.col(key).cast("long").alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"),
    ).repartition("key").sortWithinPartitions("key", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("key", "role", "text").mapInPandas(
        run, "key long, part int, formatted string, learned array<struct<start:long,end:long>>").withColumnRenamed("key", key)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    columns = list(zip(*rows))
    return pd.DataFrame({name: pd.Series(list(values), dtype=object)
                         for name, values in zip(["key", "part", "formatted", "learned"], columns)})


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read conversations back from the output of ``format_conversations`` with TURNS.

    Returns ``key``, n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (of all learned text, unescaped) and formatted_chars.  A digest is sequential by nature,
    so each conversation is read part by part in one task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = ((None if pd.isna(k) else k, *rest) for batch in batches for k, *rest in zip(
            batch[key].astype(object), batch["formatted"], batch["learned"]))
        rows = []
        for conversation, group in groupby(parts, key=lambda x: x[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = chars = 0
            for _, body, learned in group:
                chars += len(body)
                for who, said in read_turns(body):
                    n += 1
                    turns.update(f"{who}\n{said}\n".encode())
                for span in learned:
                    said = unescape(body[span["start"]:span["end"]])
                    loss_chars += len(said)
                    loss.update(said.encode())
            rows.append((conversation, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.select(key, "formatted", "learned").mapInPandas(
        run, f"`{key}` long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that TURNS made ``formatted`` from."""
    at = 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no turn at {at}")
        yield unescape(m[1]), unescape(m[2])
        at = m.end()
