"""Replacement of personal data by keyed surrogates of the same kind, gender, script and format.

An entity gets the same surrogate wherever it occurs, so texts stay coherent, and different entities
get different ones.  The surrogate follows from a secret key and the entity alone.  A check over all
entities of the corpus finds surrogates that two entities share or that are themselves real entities;
these are drawn again until none is left.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.llm.common import settle
from pollwright.llm.names import AMBIGUOUS, COMMON, GIVEN_NAMES, PARTICLES, TITLES

# Most documents with colliding entities that are sent to every task.
FEW_DOCUMENTS = 200_000
# Syllables that surnames are made of, by script.
SYLLABLES = {
    "latin": ["ba", "den", "fer", "gal", "hol", "ker", "lin", "mar", "nor", "pel", "ros", "sel", "tam", "vor", "wen", "zal"],
    "cyrillic": ["ба", "вел", "гор", "дан", "зар", "кол", "лев", "мир", "нов", "пет", "рос", "сав", "тар", "фед", "чер", "шал"],
    "greek": ["βα", "γαλ", "δημ", "καρ", "λαμ", "μαν", "νικ", "παπ", "ραλ", "σαρ", "ταμ", "φιλ", "χρι", "ψαλ", "ζερ", "θεο"],
}
_GROUP_OF = {name: group for group, names in GIVEN_NAMES.items() for name in names}
# Letters that initials are replaced by, by script.
INITIALS = {"latin": "ABCDEFGHIJKLMNOPRSTUVWXYZ", "cyrillic": "АБВГДЕЖЗИКЛМНОПРСТФЭЮЯ", "greek": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΦΧ"}
_UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper() and c.isalpha())
_CAPITAL = re.compile(rf"[{_UPPER}](?<![^\W_].)[^\W\d_]*+(?![^\W_])", re.DOTALL)
_SURNAME = re.compile(rf"(?<![^\W_])(?:[ODL]['’])?[{_UPPER}][^\W\d_]*+(?![^\W_])")
# Words that a name can begin with.
_LEADS = TITLES | _GROUP_OF.keys() | {name.upper() for name in _GROUP_OF.keys() - AMBIGUOUS}
_PART = rf"(?:(?:{PARTICLES})[ \t\xa0]+|al-|el-)*((?:[ODL]['’])?[{_UPPER}][^\W\d_]*+)(?![^\W_])"
_NEXT = re.compile(rf"(?:[ \t\xa0]+|-){_PART}")
_NEXT_AFTER_SHORT = re.compile(rf"(?:\.[ \t\xa0]*|[ \t\xa0]+|-){_PART}")

_AT = re.compile(r"@[\w-]+(?:\.[\w-]*\w)+")
# What follows = or : as a quoted value of any name, and as a value that only some names make a secret.
_QUOTED = re.compile(r"[=:][ \t]*[\"']([A-Za-z0-9+/_.~-]{16,}={0,2})[\"']")
_ASSIGNED = re.compile(r"[=:](?=>?[ \t]*(?:(?:Bearer|Basic)[ \t]+)?(?:\"([^\"\s]{6,})\"|'([^'\s]{6,})'|"
                       r"([^\s\"'`,;&|<>(){}\[\]=:]{6,}={0,2})(?![(\[=:])))")
_SECRET_NAME = re.compile(r"(key|token|secret|passw(?:or)?d|passwort|passphrase|pwd|authorization)s?[\"'\]]*[ \t]*$", re.I)
_DIGITS = re.compile(r"[+(]?[0-9][0-9 ().+-]{5,}[0-9]")
_IP = re.compile(r"(?<![\w.+])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)")
_ID = re.compile(r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\d-])")
_LOCAL_PHONE = re.compile(r"(?<![\w.])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)")
_PHONE = re.compile(r"\+\d(?:[ ().-]{0,2}\d){5,}")
_CARD = re.compile(r"(?<![\w.+])[3-6](?:[ -]?\d){12,18}")
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}")
# Digits after the country code, for countries where nearly all numbers have the same length.
PHONE_DIGITS = {"1": 10, "7": 10, "27": 9, "30": 10, "31": 9, "33": 9, "34": 9, "41": 9, "44": 10, "45": 8, "47": 8,
                "48": 9, "52": 10, "61": 9, "90": 10, "91": 10, "351": 9, "380": 9, "420": 9}


def _luhn(digits: str) -> int:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _is_card(text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    return digits[0] in "3456" and _luhn(digits[:-1]) == int(digits[-1])


def _group_ends(text: str, start: int, end: int) -> Iterator[tuple[int, str]]:
    """Each place before ``end`` where a group of digits ends, with all digits from ``start`` to there."""
    digits = ""
    for m in re.finditer(r"\d+", text[start:end]):
        digits += m[0]
        if not text[start + m.end():start + m.end() + 1].isdecimal():
            yield start + m.end(), digits


def _ips(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _IP.finditer(text, start, end) if all(int(x) < 256 for x in m[0].split(".")))


def _phones(text: str, start: int, end: int, known: bool) -> Iterator[tuple[int, int]]:
    """Numbers with a country code: of their country's length if ``known``, or of up to 15 digits."""
    while m := _PHONE.search(text, start, end):
        start = m.start() + 1
        stops = [(at, digits) for at, digits in _group_ends(text, start, m.end()) if 6 <= len(digits) <= 16]
        trunk = "(0)" in m[0][:8]
        if known:
            code = _COUNTRY.match(text, start)[0]
            stops = [x for x in stops if len(x[1]) == len(code) + PHONE_DIGITS.get(code, 99) + trunk]
        else:
            stops = [x for x in stops if len(x[1]) <= 15 + trunk]
        if stops:
            yield start - 1, stops[-1][0]
            start = stops[-1][0]


def _cards(text: str, start: int, end: int, usual: bool) -> Iterator[tuple[int, int]]:
    """Numbers with a right check digit: of their issuer's ``usual`` length, or of any from 13 to 19 digits.

    Unusual lengths need groups of four digits or more before the last, as rows of small numbers
    would often pass for one of them.
    """
    while m := _CARD.search(text, start, end):
        start = m.start() + 1
        stops = []
        for at, digits in _group_ends(text, m.start(), m.end()):
            length = 15 if digits[:2] in ("34", "37") else 14 if digits[:2] in ("30", "36", "38", "39") else 16
            if len(digits) >= 13 and _is_card(digits) and (
                    len(digits) == length if usual else not re.search(r"(?<!\d)\d{1,3}[ -]", text[m.start():at])):
                stops.append(at)
        if stops:
            yield m.start(), stops[-1]
            start = stops[-1]


# Formats from the surest to the loosest; each is searched only in what those before it leave.
_FORMATS = [
    ("ip", _ips),
    ("id", lambda *run: (m.span() for m in _ID.finditer(*run))),
    ("phone", lambda *run: _phones(*run, known=True)),
    ("phone", lambda *run: (m.span() for m in _LOCAL_PHONE.finditer(*run))),
    ("card", lambda *run: _cards(*run, usual=True)),
    ("card", lambda *run: _cards(*run, usual=False)),
    ("phone", lambda *run: _phones(*run, known=False)),
]


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the entities in one run of digits and the marks between them."""
    gaps = [(start, end)]
    for kind, search in _FORMATS:
        rest = []
        for at, stop in gaps:
            for a, b in search(text, at, stop):
                yield a, b, kind
                rest.append((at, a))
                at = b
            rest.append((at, stop))
        gaps = [(a, b) for a, b in rest if b - a > 6]


def _given(word: str) -> str | None:
    """The listed given name that ``word`` spells, also in capitals."""
    if word in _GROUP_OF:
        return word
    name = word.capitalize()
    return name if word.isupper() and name in _GROUP_OF and name not in AMBIGUOUS else None


def _names(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of names: those led by a title or given name, and their surnames elsewhere in the text."""
    if _LEADS.isdisjoint(_CAPITAL.findall(text)):
        return
    surnames, done = set(), 0
    for m in _CAPITAL.finditer(text):
        word = m[0]
        if word not in _LEADS or m.start() < done:
            continue
        titled = word in TITLES
        parts, end = [], m.end()
        while n := (_NEXT_AFTER_SHORT if word in TITLES or len(word) == 1 else _NEXT).match(text, end):
            word, end = n[1], n.end()
            plain = word.capitalize() if word.isupper() and len(word) > 1 else word
            if plain in TITLES or plain in COMMON and text[end:end + 1] != ".":
                break
            given = len(word) == 1 or _given(word)
            parts.append((*n.span(1), "given" if given else "surname"))
        if not titled and (parts or m[0] not in AMBIGUOUS):
            yield *m.span(), "given"
        yield from parts
        surnames.update(text[a:b] for a, b, kind in parts if kind == "surname")
        done = parts[-1][1] if parts else m.end()
    if surnames:
        yield from ((*m.span(), "surname") for m in _SURNAME.finditer(text) if m[0] in surnames)


def _secrets(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of keys, tokens and passwords; a value needs a digit unless it is long and quoted."""
    for m in _QUOTED.finditer(text):
        if "." not in m[1] or re.search(r"\d", m[1]) and re.search(r"[^.]{16}", m[1]):
            yield *m.span(1), "secret"
    for m in _ASSIGNED.finditer(text):
        if name := _SECRET_NAME.search(text, max(0, m.start() - 24), m.start()):
            start, end = m.span(m.lastindex)
            if m.lastindex == 3:
                end = start + len(text[start:end].rstrip(".!?"))
            value = text[start:end]
            # Short values of a plain "key" are mostly names of columns or entries.
            least = 12 if name[1].lower() == "key" else 6
            random = re.search(r"\d", value) or len(value) >= 16 and re.search(r"[a-z][A-Z]+[a-z]", value) and "." not in value
            if len(value) >= least and random and re.search(r"[^\W\d_]|\d{6}", value):
                yield start, end, "secret"


def find_entities(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every entity in the whole text, in order and without overlap.

    Kinds: email, ip, phone, card (only with a right check digit), id, secret, given and surname.
    """
    text = text or ""
    found = []
    if "@" in text:
        done = 0
        for m in _AT.finditer(text):
            start = m.start()
            while start > done and (text[start - 1].isalnum() or text[start - 1] in "_.+%-"):
                start -= 1
            while text[start] in ".-%+":
                start += 1
            if start < m.start():
                found.append((start, m.end(), "email"))
            done = m.end()
    found += _secrets(text)
    for run in _DIGITS.finditer(text):
        found += _numbers(text, *run.span())
    found += _names(text)
    found.sort(key=lambda x: (x[0], -x[1]))
    out: list[tuple[int, int, str]] = []
    for span in found:
        if span[0] < span[1] and (not out or span[0] >= out[-1][1]):
            out.append(span)
    return out


def entity_of(kind: str, text: str) -> str:
    """The form that all spellings of one entity share, led by its kind."""
    if kind in ("phone", "card", "id"):
        text = re.sub(r"\D", "", text)
    return f"{kind}:{text.lower() if kind in ('email', 'surname') else text}"


def _draws(key: bytes, entity: str, attempt: int) -> Iterator[int]:
    """An endless stream of bytes that only the key's holder can repeat."""
    block = 0
    while True:
        yield from hashlib.blake2b(f"{attempt}:{block}:{entity}".encode("utf-8", "replace"), key=key).digest()
        block += 1


def _alike(text: str, draws: Iterator[int]) -> str:
    """Digits for digits, letters for letters of the same case, hexadecimal for hexadecimal."""
    hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text) and len(text) >= 16
    out = []
    for c in text:
        if hexadecimal:
            x = "0123456789abcdef"[next(draws) % 16]
            out.append(x.upper() if text.isupper() else x)
        elif c.isdecimal():
            out.append(str(next(draws) % 10))
        elif c.isalpha():
            x = chr(97 + next(draws) % 26)
            out.append(x.upper() if c.isupper() else x)
        else:
            out.append(c)
    return "".join(out)


def _script(text: str) -> str:
    return "cyrillic" if "Ѐ" <= text[0] <= "ӿ" else "greek" if "Ͱ" <= text[0] <= "Ͽ" else "latin"


@lru_cache(maxsize=64)
def _successors(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    """Each name with the next one in a keyed order, so no two become the same."""
    order = sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())
    return dict(zip(order, order[1:] + order[:1]))


def surrogate(kind: str, text: str, key: bytes, attempt: int = 0) -> str:
    """What replaces ``text``: the same for equal entities, in the format of this spelling."""
    entity = entity_of(kind, text)
    draws = _draws(key, entity, attempt)
    if kind == "given":
        if len(text) == 1:
            return _successors(tuple(INITIALS[_script(text)]), key).get(text, INITIALS[_script(text)][0])
        name = _given(text)
        new = _successors(tuple(GIVEN_NAMES[_GROUP_OF[name]]), key)[name]
        return new if text == name else new.upper()
    if kind == "surname":
        script = _script(text)
        parts = SYLLABLES[script]
        name = "".join(parts[next(draws) % len(parts)] for _ in range(4 + attempt))
        if script == "cyrillic":
            name += "ова" if text[-1] in "ая" else "ов"
        return name.upper() if text.isupper() else name.capitalize()
    if kind == "ip":
        first = text.split(".")[0]
        head = [first] if first in ("10", "127", "192") else [str(11 + next(draws) % 110)]
        return ".".join(head + [str(1 + next(draws) % 254) for _ in range(3)])
    if kind == "email":
        name, domain = text.split("@")
        labels = domain.split(".")
        return f"{_alike(name.lower(), draws)}@{'.'.join(_alike(x.lower(), draws) for x in labels[:-1])}.example"
    if kind in ("phone", "card", "id"):
        digits = entity.partition(":")[2]
        lead = len(_COUNTRY.match(digits)[0]) if kind == "phone" and text[0] == "+" else int(kind == "card")
        new = digits[:lead] + "".join(str(next(draws) % 10) for _ in digits[lead:])
        if kind == "card":
            new = new[:-1] + str(_luhn(new[:-1]))
        fresh = iter(new)
        return "".join(next(fresh) if c.isdecimal() else c for c in text)
    return _alike(text, draws)


def replace_entities(text: str | None, key: bytes, attempts: dict[str, int]) -> tuple[str | None, int]:
    """The text with all its entities replaced, and how many there were."""
    spans = find_entities(text)
    if not spans:
        return text, 0
    out, at = [], 0
    for start, end, kind in spans:
        body = text[start:end]
        out += [text[at:start], surrogate(kind, body, key, attempts.get(entity_of(kind, body), 0))]
        at = end
    return "".join([*out, text[at:]]), len(spans)


def _entities(docs: DataFrame, text: str, key: str | None = None) -> DataFrame:
    """Distinct (entity, sample spelling) of the corpus, or (key, entity) with a ``key`` column."""
    def each(batches):
        for batch in batches:
            rows = {}
            for at, body in zip(batch["at"].astype(object), batch["body"]):
                for start, end, kind in find_entities(body if isinstance(body, str) else None):
                    rows[at, entity_of(kind, body[start:end])] = (kind, body[start:end])
            yield pd.DataFrame([(at, e, *x) for (at, e), x in rows.items()], columns=["at", "entity", "kind", "spelling"])

    at = F.xxhash64(F.col(key)) if key else F.lit(0).cast("long")
    return docs.select(at.alias("at"), F.col(text).alias("body")).mapInPandas(
        each, "at long, entity string, kind string, spelling string")


def colliding_entities(docs: DataFrame, text: str, secret: bytes) -> DataFrame | None:
    """Entities whose first surrogate is taken, with the number of the attempt that is free.

    A surrogate is taken if it is a real entity of the corpus or if a lesser entity has it.  None
    means that there is no such entity.
    """
    @F.pandas_udf("string")
    def proposed(kind: pd.Series, spelling: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([entity_of(k, surrogate(k, s, secret, int(a))) for k, s, a in zip(kind, spelling, attempt)],
                         dtype=object)

    found = settle(_entities(docs, text).where("kind <> 'given'").groupBy("entity").agg(
        F.min("kind").alias("kind"), F.min("spelling").alias("spelling"))).withColumn("attempt", F.lit(0))
    real = found.select(F.col("entity").alias("new"), F.lit(True).alias("real"))
    moved = False
    while True:
        now = settle(found.withColumn("new", proposed("kind", "spelling", "attempt")))
        first = now.groupBy("new").agg(F.min(F.struct("attempt", "entity")).alias("first"), F.count("*").alias("n"))
        taken = first.join(real, "new", "left").where("n > 1 OR real")
        clash = now.join(taken, "new", "left").withColumn(
            "again", F.coalesce(F.col("real") | (F.col("first.entity") != F.col("entity")), F.lit(False))
            | F.coalesce(F.col("first.entity") != F.col("entity"), F.lit(False)))
        if clash.where("again").isEmpty():
            return now.where("attempt > 0").select("entity", "attempt") if moved else None
        moved = True
        found = clash.select("entity", "kind", "spelling", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(
    docs: DataFrame, secret: bytes, text: str = "text", key: str = "doc_id", count: str = "n_replaced",
) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``count``; other columns stay.

    NULL and empty texts stay as they are, with count 0.  ``key`` only serves to send the few
    entities with colliding surrogates to their documents; it may repeat or be NULL.  ``secret``
    (1 to 64 bytes) decides all surrogates, so runs with the same secret agree wherever no
    collision is involved.
    """
    @F.pandas_udf("struct<text:string,n:int>")
    def replaced(texts: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        rows = [replace_entities(t if isinstance(t, str) else None, secret,
                                 {x["entity"]: x["attempt"] for x in a} if a is not None else {})
                for t, a in zip(texts, attempts)]
        return pd.DataFrame({"text": pd.Series([t for t, _ in rows], dtype=object), "n": [n for _, n in rows]})

    columns = [c for c in docs.columns if c != count]
    again = colliding_entities(docs, text, secret)
    if again is None:
        sent = docs.withColumn("_again", F.lit(None).cast("array<struct<entity:string,attempt:int>>"))
    else:
        per_document = settle(_entities(docs, text, key).join(again, "entity").groupBy(F.col("at").alias("_at")).agg(
            F.collect_set(F.struct("entity", "attempt")).alias("_again")))
        # Few such documents go to the texts; the texts are shuffled only if there are many.
        if per_document.count() <= FEW_DOCUMENTS:
            per_document = F.broadcast(per_document)
        sent = docs.join(per_document, F.xxhash64(F.col(key)) == F.col("_at"), "left")
    sent = sent.withColumn("_new", replaced(F.col(text), F.col("_again")))
    return sent.select(*[F.col("_new.text").alias(c) if c == text else F.col(f"`{c}`") for c in columns],
                       F.col("_new.n").alias(count))
