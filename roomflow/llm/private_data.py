"""Finds personal data in texts, also where it is disguised, and masks it.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they
stand. Then transducers undo disguises (look-alike letters, invisible characters,
spelled digits, "at" and "dot"), the same detectors run on the result, and what
they find is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.words import read_table

KINDS = ("email", "ip", "card", "phone")
#: Texts that are masked at a time.
MASKED_TEXTS = 256

_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
#: A match that fails at the first digit of a run fails at the others too, so runs are tried once.
_ip = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}").finditer
_card = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_LOCAL_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Letters of other alphabets that look like Latin ones, and those Latin ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανι", "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXoavi", strict=True))
#: The full-width forms of the ASCII characters from ! to ~, and digits of mathematical alphabets.
LOOKALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)} | {chr(0x1D7CE + i): str(i % 10) for i in range(50)}
#: Characters that are not seen at all.
INVISIBLE = "­​‌‍⁠﻿"
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "plus": "+"}
_SPELLED = "|".join(SPELLED)

_look = re.compile(f"[{re.escape(''.join(LOOKALIKES))}{INVISIBLE}]")
#: A number word with the gap to a number word or lone digit after it (after "plus": to any digit), or the gap between a lone digit and a number word.
#: A word that begins a sentence does not go on with the number before it.
_number_word = re.compile(rf"(?<![.!?]\s)\b(?:(plus)\b(?:[\s-]+(?=[0-9]|(?:{_SPELLED})\b))?|({_SPELLED})\b(?:[\s-]+(?=(?:[0-9]|{_SPELLED})\b))?)|(?<=\b[0-9])[\s-]+(?=(?:{_SPELLED})\b)", re.I)
_at_sign = re.compile(r"[\[({<]\s*(?:at|@|\.)\s*[\])}>]|\s@\s").search
#: What a domain ends with where spaces stand around its dots; other words after "dot" are taken for prose.
_ENDING = "(?:com|net|org|edu|gov|info|biz|io|ai|dev|app|eu|uk|us|ca|au|de|fr|es|nl|ch|pl|br|cn|jp|ru)\\b"
_at_or_dot = re.compile(r"(?:(?<!\s)\s+)?[\[({<]\s*(?:(at|@)|(?:dot|\.))\s*[\])}>]\s*|(?<!\s)\s+(?:(at|@)(?=\s+(?!(?:the|a|an|this|that|your|our|my)\b)(?:[a-z0-9-]+(?:\s+dot\s+|\s*\.\s*))+" + _ENDING + r")|dot(?=\s+(?:[a-z]{2,}\b|[0-9]))|\.(?=\s+" + _ENDING + r"))\s+", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of undisguised personal data; per kind leftmost and without overlap."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_LETTERS:
            start -= 1
        if start < at and (domain := _domain(text, at + 1)):
            done = domain.end()
            out.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    for m in _ip(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append((1, *m.span()))
    for m in _card(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    for m in _phone(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append((3, *m.span()))
    return out


class Rewritten:
    """A text after some of its characters were replaced, with the way back to the source."""

    def __init__(self, text: str) -> None:
        self.text, self.layers = text, []

    def replace(self, found: re.Pattern, by) -> None:
        """Replace each match by what `by` makes of it."""
        parts, at, here, starts, sources = [], 0, 0, [0], [(0, True)]
        for m in found.finditer(self.text):
            new = by(m)
            parts += [self.text[at : m.start()], new]
            here += m.start() - at
            starts += [here, here + len(new)]
            sources += [(m.start(), False), (m.end(), True)]
            here, at = here + len(new), m.end()
        if parts:
            self.text = "".join(parts) + self.text[at:]
            self.layers.append((starts, sources))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the source that a span of the rewritten text came from."""
        for starts, sources in reversed(self.layers):
            i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
            after = sources[j + 1][0] if j + 1 < len(sources) else None
            start = sources[i][0] + (start - starts[i] if sources[i][1] else 0)
            end = sources[j][0] + end - starts[j] if sources[j][1] else after
        return start, end


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end in `text` of what the detectors find once disguises are undone."""
    plain = Rewritten(text)
    if not text.isascii():
        plain.replace(_look, lambda m: LOOKALIKES.get(m[0], ""))
    lower = plain.text.lower()
    if "dot" in lower or _at_sign(lower):
        plain.replace(_at_or_dot, lambda m: "@" if m[1] or m[2] else ".")
    if any(w in lower for w in SPELLED):
        plain.replace(_number_word, lambda m: SPELLED[(m[1] or m[2]).lower()] if m[1] or m[2] else "")
    if not plain.layers:
        return []
    return [(kind, *plain.source(start, end)) for kind, start, end in plain_spans(plain.text)]


def find_spans(text: str | None) -> list[tuple[int, int, int, bool]]:
    """All personal data of a text in order of place: kind, start, end, and whether undisguised.

    A disguised span may reach further than an undisguised one inside it; both stay.
    """
    if not text:
        return []
    plain = plain_spans(text)
    out = [(k, a, b, True) for k, a, b in plain]
    for kind, start, end in disguised_spans(text):
        if not any(k == kind and a <= start and end <= b for k, a, b in plain):
            out.append((kind, start, end, False))
    return sorted(out, key=lambda s: (s[1], s[0], s[2]))


def private_spans(text: Column) -> Column:
    """Array of (kind, start, end, plain) for each text, in code points, the end exclusive.

    Null and empty texts have none. Spans of different kinds may overlap.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,plain:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in find_spans(t)])

    return spans(text)


def masked(text: Column) -> Column:
    """The text with personal data replaced by its kind in brackets, such as [EMAIL]; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        def one(text: str | None) -> str | None:
            parts, at = [], 0
            for kind, start, end, _ in find_spans(text):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text

        # Few texts at a time, as strings of a whole batch take several times its memory.
        parts = [pa.array([one(t) for t in texts[i : i + MASKED_TEXTS].to_pylist()], pa.string()) for i in range(0, len(texts), MASKED_TEXTS)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return mask(text)


def document_private_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the undisguised ones."""
    found = read_table(spark, base, "documents").select("doc_id", private_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.filter("found", lambda s: s.plain)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
