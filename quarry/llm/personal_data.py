"""Finding personal data and secrets in texts by anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, a digit beside a digit or a
dot, a plus before a digit, url schemes, and words like "token" or "iban" that announce an
identifier.  From each anchor a small parser expands to the full extent of the item and
checks it.  Text without anchors costs nothing more.

Kinds that every text is searched for, each from left to right without overlaps:

* ``email``  – ``name@host.domain``
* ``ip``     – four numbers up to 255 joined by dots
* ``card``   – 16 to 19 digits, single spaces or hyphens between them, passing the Luhn check
* ``phone``  – a plus and 8 to 15 digits with spaces, dots, hyphens and brackets

and, found by their cues:

* ``login``  – user and password inside a url
* ``secret`` – the value after a cue such as ``api_key =``, at least 12 characters with a digit
* ``iban``   – an account number after the cue, with its check digits right

A failed check drops the item; its characters are not searched again for the same kind.
Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "iban")
SPAN = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")

DIGITS = "0123456789"
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "api-key", "apikey", "access_key", "private_key")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
_SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_\-./+=]{12,})")
_IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")


@lru_cache(1)
def anchors() -> ahocorasick.Automaton:
    """The automaton; each anchor carries its parser's kind and its length."""
    words = {"@": "email", "://": "login"}
    for d in DIGITS:
        words |= {f"{d}.": "ip", f"+{d}": "phone"}
        words |= {f"{d}{gap}{e}": "card" for e in DIGITS for gap in ("", " ", "-")}
    for cue in SECRET_CUES:
        words |= {w: "secret" for w in (cue, cue.upper(), cue.capitalize())}
    words |= {w: "iban" for w in ("IBAN", "iban", "Iban")}
    found = ahocorasick.Automaton()
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban_checks(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _run_start(text: str, at: int, least: int, allowed) -> int:
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def _expand(kind: str, text: str, start: int, end: int, least: int) -> tuple[int, int, bool] | None:
    """Extent of the item at an anchor and whether it passes its check; ``least`` bounds it on the left."""
    if kind == "email":
        begin, host = _run_start(text, start, least, LOCAL_PART), _DOMAIN.match(text, end)
        return (begin, host.end(), True) if host and begin < start else None
    if kind == "ip":
        found = _ADDRESS.match(text, _run_start(text, start, least, DIGITS))
        return (*found.span(), all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in found[0].split("."))) if found else None
    if kind == "card":
        found = _CARD.match(text, start)
        digits = re.sub("[ -]", "", found[0])
        return (*found.span(), 16 <= len(digits) <= 19 and luhn(digits))
    if kind == "phone":
        found = _PHONE.match(text, start)
        return (*found.span(), 8 <= sum(map(found[0].count, DIGITS)) <= 15) if found else None
    if kind == "login":
        found = _LOGIN.match(text, end)
        return (*found.span(), True) if found else None
    if kind == "secret":
        found = _SECRET.match(text, end)
        return (*found.span(1), any(map(found[1].__contains__, DIGITS))) if found else None
    found = _IBAN.match(text, end)
    return (*found.span(1), iban_checks(found[1])) if found else None


def find(text: str) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of every item, by kind and then by start."""
    done = dict.fromkeys(KINDS, 0)
    spans: dict[str, list] = {k: [] for k in KINDS}
    for last, (kind, length) in anchors().iter(text):
        start = last + 1 - length
        if start < done[kind]:
            continue
        item = _expand(kind, text, start, last + 1, done[kind])
        if item:
            done[kind] = item[1]
            if item[2]:
                spans[kind].append((kind, item[0], item[1]))
    return (span for kind in KINDS for span in spans[kind])


@F.arrow_udf(T.ArrayType(SPAN))
def personal_spans(texts: pa.Array) -> pa.Array:
    """Column function: the items of each text, positions in characters, end exclusive."""
    names = ("kind", "start", "end")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(names, s)) for s in find(t.as_py() or "")] for t in texts], kind)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def masked(text: Column, spans: Column) -> Column:
    """The text with every item replaced by its kind in angle brackets."""
    return _mask(text, spans)


@F.arrow_udf(T.StringType())
def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for s in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= at:
                parts += [text[at:s["start"]], f"<{s['kind']}>"]
            at = max(at, s["end"])
        out.append(None if text is None else "".join([*parts, text[at:]]))
    return pa.array(out, pa.string())
