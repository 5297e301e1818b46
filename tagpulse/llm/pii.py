"""Personal data in texts, also where the writer disguised it.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
as they stand. Then a text with signs of disguise is normalised: look-alike
characters become the ASCII ones, ``(at)`` and `` dot `` become ``@`` and ``.``,
and spelled digits become digits. The same detectors run on the normalised
text, and a record of every replacement maps what they find back to positions
in the text as written.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.texts import per_text, read_table, with_text

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    disguised: bool = False


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Starting from each @ keeps the search linear in long runs of letters.
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, (done := m.end())


def _luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(found: str) -> list[int]:
    return [int(c) for c in found if "0" <= c <= "9"]


def plain_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap within it, by kind and start."""
    spans = [Span("email", *at) for at in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            spans.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            spans.append(Span("phone", *m.span()))
    return spans


# Cyrillic and Greek letters that look like the Latin ones below them.
_LOOK_ALIKE = "авеорсухіјѕԁһАВЕКМНОРСТХІЈЅαονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
_LATIN_FORM = "abeopcyxijsdhABEKMHOPCTXIJSaovpABEZHIKMNOPTYX"


class _Homoglyphs(dict):
    """Maps wide, styled and look-alike characters to ASCII ones; fills itself as characters appear."""

    def __missing__(self, code: int) -> int:
        c = chr(code)
        if unicodedata.decimal(c, None) is not None:
            plain = str(unicodedata.decimal(c))
        elif unicodedata.decomposition(c).startswith(("<wide>", "<font>")):
            plain = unicodedata.normalize("NFKC", c)
        else:
            plain = c
        self[code] = ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


_HOMOGLYPHS = _Homoglyphs(zip(map(ord, _LOOK_ALIKE), map(ord, _LATIN_FORM)))

# The digits 0 to 9 in English, German, French and Spanish.
_SPELLED = """
zero one two three four five six seven eight nine
null eins zwei drei vier fünf sechs sieben acht neun
zéro un deux trois quatre cinq six sept huit neuf
cero uno dos tres cuatro cinco seis siete ocho nueve
"""
_DIGIT_OF = {word: str(i) for line in _SPELLED.split("\n") for i, word in enumerate(line.split())}
_DIGIT = rf"(?:{'|'.join(sorted(_DIGIT_OF, key=len, reverse=True))})\b"
# Space before a bracket is taken from its start only, which keeps the search linear in long runs of it.
_OPEN = r"(?:(?<!\s)\s++)?[\[({]\s*"
_DOT = rf"(?:{_OPEN}(?:dot|punkt|point|punto|\.)\s*[\])}}]\s*|(?<=\w)\s+dot\s+(?=\w))"
_AT = rf"(?:{_OPEN}(?:at|arroba|@)\s*[\])}}]\s*|(?<=\w)\s+(?:at|arroba)\s+(?=[a-z0-9-]+{_DOT}))"
# Spelled digits and figures run on over spaces, commas and spelled dots; runs of fewer digits are ordinary words.
_LEAST_DIGITS = 4
_FIGURES = r"[0-9]++(?:\.[0-9]++)*+\b"
# A run starts with whole figures: starting again at each of 1.1.1.1 would take quadratic time.
_DIGIT_RUN = re.compile(rf"(?:\bplus\s+|\+\s*)?\b(?:{_DIGIT}|(?<![0-9]\.){_FIGURES})(?:(?:[\s,;-]{{1,3}}|\s+dot\s+)(?:{_DIGIT}|{_FIGURES}))+")
_RUN_PART = re.compile(rf"{_DIGIT}|{_FIGURES}|plus\s+|\+\s*|\s+dot\s+|[\s,;-]+")
_MARKS = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})")
# Every form of a mark holds one of these or is followed by one.
_MARK_SIGNS = ("dot", "(", "[", "{")


def _replacements(text: str) -> list[tuple[int, int, str]]:
    """Source start, source end and new text of each disguise in a lower-case text."""
    found = []
    for run in _DIGIT_RUN.finditer(text):
        parts = list(_RUN_PART.finditer(text, *run.span()))
        spelled = [part[0] in _DIGIT_OF for part in parts]
        if not any(spelled) or sum(spelled) + len(_digits(run[0])) < _LEAST_DIGITS:
            continue
        for i, part in enumerate(parts):
            word = part[0].strip()
            new = _DIGIT_OF.get(word) or {"plus": "+", "+": "+", "dot": "."}.get(word, "")
            # Figures stay as written, and so does what separates them from each other.
            if new or not (word[:1].isdigit() or not (spelled[i - 1] or spelled[i + 1])):
                found.append((*part.span(), new))
    taken = [start for start, _, _ in found]
    for m in _MARKS.finditer(text) if any(sign in text for sign in _MARK_SIGNS) else ():
        i = bisect_left(taken, m.start())
        free = (i == 0 or found[i - 1][1] <= m.start()) and (i == len(taken) or taken[i] >= m.end())
        if free:
            found.append((*m.span(), "@" if m["at"] else "."))
    return sorted(found)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """What the detectors find only after normalisation, at its place in ``text``."""
    ascii_text = text if text.isascii() else text.translate(_HOMOGLYPHS)
    # The capital dotted I is the one letter whose lower-case form is longer.
    replaced = _replacements(ascii_text.replace("İ", "i").lower())
    if ascii_text == text and not replaced:
        return []
    parts, starts, shifts, length, at = [], [0], [0], 0, 0
    edges = []  # normalised start and end, source start and end of each replacement
    for start, end, new in replaced:
        parts += [ascii_text[at:start], new]
        length += start - at
        edges.append((length, length + len(new), start, end))
        length += len(new)
        starts.append(length)
        shifts.append(end - length)
        at = end
    normal = "".join([*parts, ascii_text[at:]])
    begins, ends = [e[0] for e in edges], [e[1] for e in edges]

    def source(position: int, closing: bool) -> int:
        # A boundary inside or at a replacement takes in the whole replacement on the span's own side.
        if closing:
            i = bisect_left(ends, position)
            if i < len(edges) and begins[i] < position:
                return edges[i][3]
            return position + shifts[bisect_left(starts, position, 1) - 1]
        i = bisect_right(ends, position)
        if i < len(edges) and begins[i] <= position:
            return edges[i][2]
        return position + shifts[bisect_right(starts, position) - 1]

    added = []
    for span in plain_spans(normal):
        start, end = source(span.start, False), source(span.end, True)
        if text[start:end] == normal[span.start:span.end]:
            continue
        # What goes beyond a plain span is more of the same address.
        if not any(p.kind == span.kind and p.start <= start and end <= p.end for p in plain):
            added.append(Span(span.kind, start, end, True))
    return added


def spans_of(text: str | None) -> list[Span]:
    """All personal data of a text, by kind and start; none in a null text."""
    plain = plain_spans(text or "")
    return sorted(plain + disguised_spans(text or "", plain), key=lambda s: (KINDS.index(s.kind), s.start))


def redacted(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    if text is None:
        return None
    parts, at = [], 0
    for span in sorted(spans_of(text), key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def personal_data(text: Column | str) -> Column:
    """``array<struct<kind, start, end, disguised>>`` of each text."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
    returns = "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    return per_text(lambda: lambda t: [s._asdict() for s in spans_of(t)], returns, pa.list_(kind))(text)


def redact(text: Column | str) -> Column:
    return per_text(lambda: redacted, "string", pa.string())(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document.

    ``n_email`` to ``n_phone`` and the digest ``base_sha256`` describe what
    stands there plainly. ``spans`` lists everything as ``kind:start:end``, and
    ``n_disguised`` counts what only normalisation brought out.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with personal data replaced by its kind in every text."""
    return with_text(docs, redact("text"))
