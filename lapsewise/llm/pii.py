"""Personal data found by anchors: one automaton pass marks them, local parsers expand each one.

An Aho-Corasick automaton finds at-signs, plus signs, digits, URL schemes and the
words that announce an account or a secret.  Each anchor has a parser that reads
outwards from it, finds the boundaries and validates what lies between.  Text
without anchors is never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "account", "secret", "login")
SPAN = "struct<kind: string, start: int, end: int>"

SCHEMES = ("http://", "https://", "ftp://", "HTTP://", "HTTPS://", "FTP://")
#: Words before an account number or a credential, in lower case; matched in any of three spellings.
ACCOUNT_CUES = ("iban", "account")
SECRET_CUES = ("token", "secret", "api_key", "apikey", "api-key", "access_key")
PASSWORD_CUES = ("password", "passwd")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_GROUP = re.compile(r"[0-9]+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[^A-Za-z0-9]{0,3}(?:[A-Za-z]{2,8}[^A-Za-z0-9]{1,3})?([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
#: Between a cue, which may be a quoted key, and its value.
_ASSIGN = r"[\"']?[\x20\t]?[:=][\x20\t]?[\"']?"
_LONG = r"([A-Za-z0-9_+/=.-]{16,})"
_SECRET = re.compile(_ASSIGN + _LONG)
#: People choose shorter passwords, told from plain words by a digit or sign among the letters; a full stop or bracket at the end is the sentence's.
_PASSWORD = re.compile(_ASSIGN + r"(?:(?=[^\s\"'<>,;]{0,63}[A-Za-z])(?=[^\s\"'<>,;]{0,63}[^\sA-Za-z\"'<>,;.:)])([^\s\"'<>,;]{7,}[^\s\"'<>,;.:)])|" + _LONG + ")")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def card_valid(digits: str) -> bool:
    """Whether the digits have the length and check digit of a payment card."""
    return 14 <= len(digits) <= 19 and luhn(digits)


def iban_valid(code: str) -> bool:
    """Whether the two check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def build_automaton() -> ahocorasick.Automaton:
    """The automaton of all anchors; each yields its parser's name and its length."""
    found = ahocorasick.Automaton()
    for anchor in "0123456789":
        found.add_word(anchor, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for kind, cues in (("scheme", SCHEMES), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES), ("password", PASSWORD_CUES)):
        for cue in cues:
            for spelling in {cue, cue.upper(), cue.capitalize()} if kind != "scheme" else {cue}:
                found.add_word(spelling, (kind, len(spelling)))
    found.make_automaton()
    return found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans of personal data in a text as (kind, start, end), in order.

    Spans of one kind never overlap; those of different kinds may.  Each parser
    remembers how far it has read, so a text is parsed in linear time.
    """
    spans = []
    read = dict.fromkeys(KINDS, 0)
    for last, (anchor, size) in automaton.iter(text):
        at = last + 1 - size
        if anchor == "digit":
            if at >= read["ip"]:
                m = _IP.match(text, at)
                if m:
                    read["ip"] = m.end()
                    if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                        spans.append(("ip", at, m.end()))
                else:
                    read["ip"] = _run_end(text, at)
            if at >= read["card"]:
                m = _CARD.match(text, at)
                read["card"] = m.end() if m else at + 1
                if m:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if card_valid(digits):
                        spans.append(("card", at, m.end()))
                    elif len(digits) > 19:  # several numbers side by side
                        spans += [("account", at + g.start(), at + g.end()) for g in _GROUP.finditer(m[0]) if card_valid(g[0])]
        elif anchor == "at":
            m = _DOMAIN.match(text, at)
            start = at
            while start > read["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if m and start < at:
                spans.append(("email", start, m.end()))
                read["email"] = m.end()
            else:
                read["email"] = max(read["email"], at + 1)
        elif anchor == "plus":
            if at >= read["phone"]:
                m = _PHONE.match(text, at)
                if m:
                    read["phone"] = m.end()
                    if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                        spans.append(("phone", at, m.end()))
        else:
            kind, pattern = {"scheme": ("login", _LOGIN), "account": ("account", _IBAN), "secret": ("secret", _SECRET), "password": ("secret", _PASSWORD)}[anchor]
            m = pattern.match(text, last + 1) if last + 1 >= read[kind] else None
            if m:
                start, end = m.span(m.lastindex or 0)
                if kind != "account" or iban_valid(m[1].replace(" ", "")):
                    spans.append((kind, start, end))
                    read[kind] = end
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _run_end(text: str, at: int) -> int:
    """Where the run of digits that starts at ``at`` ends."""
    end = at + 1
    while end < len(text) and text[end] in "0123456789":
        end += 1
    return end


def with_spans(docs: DataFrame, text_col: str = "text", out_col: str = "pii_spans") -> DataFrame:
    """Adds the array of spans (kind, start, end) of each text, in code points, end exclusive.

    A NULL or empty text has no spans.  All rows and columns stay; ``out_col``
    must be a new name.
    """
    if out_col in docs.columns:
        raise ValueError(f"the documents already have a column {out_col}")

    @F.pandas_udf(f"array<{SPAN}>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = build_automaton()
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t or "", automaton)] for t in batch], dtype=object)

    return docs.withColumn(out_col, spans(docs[text_col]))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets.

    Spans that overlap are replaced once, by the kind of the first.  A column
    ``n_chars`` is brought in line.  NULL texts stay NULL.
    """

    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = build_automaton()
        for batch in texts:
            yield pd.Series([t if t is None else _mask(t, find_spans(t, automaton)) for t in batch], dtype=object)

    out = docs.withColumn(text_col, masked(docs[text_col]))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text_col).cast(dict(docs.dtypes)["n_chars"]))
    return out.select(docs.columns)


def _mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def span_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of the four basic kinds for each document, a hash of their spans, and all spans as text."""
    found = with_spans(docs.select(docs[id_col].alias(id_col), docs[text_col].alias("_text")), "_text", "_spans")
    basic = F.filter("_spans", lambda s: s["kind"].isin(*KINDS[:4]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(id_col, *map(count, KINDS[:4]), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"))
