"""Personal data in texts, also when it is disguised.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. A chain of small rewriting steps then undoes disguises (look-alike letters,
"name (at) host (dot) com", digits written as words) while keeping, for every
character of the rewritten text, the span it came from. The same patterns run on the
rewritten text, and their matches are mapped back to the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from supplywatch.llm.spans import SpanIndex
from supplywatch.llm.texts import document_table, map_slices, text_bytes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters drawn like Latin ones, and the Latin letters they pass for.
LOOKALIKE = dict(zip("аеорсухіјѕԁһνοαερικАВЕКМНОРСТХІЈ", "aeopcyxijsdhvoaepikABEKMHOPCTXIJ", strict=True))
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_WORD = rf"\b(?:{'|'.join(DIGIT_WORDS)})\b"
#: Digits and digit words in a row, two at least.
MIXED_NUMBER = re.compile(
    rf"(?:\bplus\s+)?(?:{_WORD}|(?<![0-9])[0-9]++)(?:[\s,.()-]{{1,3}}(?:{_WORD}|[0-9]++))+", re.IGNORECASE | re.ASCII
)
NUMBER_PART = re.compile(r"[a-z]+|[0-9]+|[^a-z0-9]+", re.IGNORECASE | re.ASCII)
#: So many digit words in a row are a phone number also without a plus.
SPOKEN_DIGITS = 9
DISGUISED_ADDRESS = re.compile(
    r"[A-Za-z0-9_%+-]{1,64}(?:(?:\.|\s?(?:[\[({]\s?dot\s?[\])}]|\sdot\s)\s?)[A-Za-z0-9_%+-]{1,64}){0,4}"
    r"\s?(?:@|[\[({]\s?(?:at|@)\s?[\])}]|\sat\s)\s?"
    r"[A-Za-z0-9-]{1,63}(?:\s?(?:[\[({]\s?(?:dot|\.)\s?[\])}]|\sdot\s)\s?[A-Za-z0-9-]{1,63}|\.[A-Za-z0-9-]{1,63}){1,4}",
    re.IGNORECASE | re.ASCII,
)
AT = re.compile(r"\s?(?:@|[\[({]\s?(?:at|@)\s?[\])}]|\sat\s)\s?", re.IGNORECASE | re.ASCII)
#: "jane.doe at example.com": a plain "at" after a name that is no ordinary word.
NAMED_AT = re.compile(r"[a-z][a-z0-9%+-]*[._0-9][a-z0-9._%+-]*\sat\s[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2}", re.IGNORECASE | re.ASCII)
PLAIN_AT = re.compile(r"\sat\s[a-z0-9-]+\.[a-z0-9]", re.IGNORECASE | re.ASCII)
BRACKETED_AT = re.compile(r"[\[({]\s?(?:at|@)\s?[\])}]")
DOT = re.compile(r"\s?(?:[\[({]\s?(?:dot|\.)\s?[\])}]|\sdot\s)\s?", re.IGNORECASE | re.ASCII)


def _is_octet(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) < 256


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if k % 2 == 0 else v * 2 - 9 * (v > 4) for k, v in enumerate(values)) % 10 == 0


def _emails(text: str) -> Iterable[Span]:
    """Each ``@`` with a local part before it and a dotted host after it, left to right without overlap."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield "email", start, host.end()
            free = host.end()
        at = text.find("@", max(at + 1, free))


def plain_identifiers(text: str) -> list[Span]:
    """Undisguised identifiers: kind, start and exclusive end in code points."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


class Rewritten:
    """A text after rewriting steps, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern, replacement: Callable[[re.Match], str]) -> None:
        """Replace every match that changes."""
        self.replace((*m.span(), replacement(m)) for m in pattern.finditer(self.text))

    def replace(self, edits: Iterable[tuple[int, int, str]]) -> None:
        """Put new text for spans, given in order; each new character stands for the whole source span."""
        parts, starts, ends, done = [], [], [], 0
        for start, end, new in edits:
            if new == self.text[start:end]:
                continue
            parts += [self.text[done:start], new]
            starts += [self.starts[done:start], np.full(len(new), self.starts[start])]
            ends += [self.ends[done:start], np.full(len(new), self.ends[end - 1])]
            done = end
        if parts:
            self.text = "".join([*parts, self.text[done:]])
            self.starts = np.concatenate([*starts, self.starts[done:]])
            self.ends = np.concatenate([*ends, self.ends[done:]])

    def source(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


#: Characters outside Latin scripts, and blanks, hyphens, digits and letters that only look unlike ASCII.
#: A dash is a hyphen between digits; elsewhere it is punctuation.
FOREIGN = re.compile(
    r"[^\x00-\u024f\u2000-\u2bff\u3001-\u3003]"
    r"|[\xa0\xad\xb2\xb3\xb9\u2000-\u2011\u2024\u202f\u205f-\u2064\u2070-\u209c\u2100-\u214f\u2460-\u24ff\u2776-\u2793]"
    r"|(?<=[\d)])[\u2012-\u2015\u2212](?=[\d(])"
)
INVISIBLE = frozenset("\xad\u200b\u200c\u200d\u2060\ufeff")
HYPHENS = frozenset("\u2010\u2011\u2012\u2013\u2014\u2015\u2212")


def _latin(match: re.Match) -> str:
    """The ASCII character that a look-alike or compatibility form stands for, else the character itself."""
    character = match[0]
    if character in INVISIBLE:
        return ""
    if character in HYPHENS:
        return "-"
    digit = unicodedata.digit(character, None)
    plain = LOOKALIKE.get(character) or (unicodedata.normalize("NFKC", character) if digit is None else str(digit))
    return plain if len(plain) == 1 and plain.isascii() else character


def _spoken(text: str) -> Iterable[tuple[int, int, str]]:
    """Edits that write digit words next to digits or other digit words as digits."""
    for m in MIXED_NUMBER.finditer(text):
        parts = [(m.start() + p.start(), m.start() + p.end(), p[0].lower()) for p in NUMBER_PART.finditer(m[0])]
        if not any(p in DIGIT_WORDS for _, _, p in parts):
            continue
        plus = parts[0][2] == "plus" or text[max(0, m.start() - 2) : m.start()].endswith(("+", "+ ", "+("))
        if parts[0][2] == "plus":
            yield parts[0][0], parts[1][1], "+"
            parts = parts[2:]
        # numbers and what stands between them take turns
        spoken = [p in DIGIT_WORDS for _, _, p in parts[::2]]
        rows = [0]  # from each number on, how many digit words follow each other
        for is_word in reversed(spoken):
            rows.append((rows[-1] + 1) * is_word)
        rows.reverse()
        row = 0
        for k, (start, end, part) in enumerate(parts):
            if k % 2:
                if spoken[k // 2] or spoken[k // 2 + 1]:
                    yield start, end, "" if row >= SPOKEN_DIGITS and spoken[k // 2 + 1] else part if part in (".", "-", " ") else " "
            elif spoken[k // 2]:
                begins = k == 0 or not spoken[k // 2 - 1]
                if begins:
                    row = rows[k // 2]
                yield start, end, "+" * (begins and row >= SPOKEN_DIGITS and not plus) + str(DIGIT_WORDS.index(part))


def _address(match: re.Match) -> str:
    """The plain address; "look at example.com", where nothing is disguised or like a name, is ordinary prose and stays."""
    name, host = AT.split(match[0], maxsplit=1)
    if AT.search(match[0])[0].strip().lower() == "at" and not DOT.search(host) and not NAMED_AT.match(f"{DOT.sub('.', name)} at {host}"):
        return match[0]
    return f"{DOT.sub('.', name)}@{DOT.sub('.', host)}"


def _disguises(text: str) -> tuple[bool, bool]:
    """Whether a text has digits and digit words enough for an identifier, and a word or sign that may disguise an address."""
    low = text.lower()
    words = sum(low.count(w) for w in DIGIT_WORDS)
    spoken = words > 0 and words + sum(map(low.count, "0123456789")) >= 4
    return spoken, "dot" in low or BRACKETED_AT.search(low) is not None or PLAIN_AT.search(low) is not None


def disguised_identifiers(text: str) -> list[Span]:
    """Identifiers that appear only after undoing disguises, as source spans.

    A number written out in words counts as a phone number with 9 to 15 digits.
    """
    if text.isascii() and not any(_disguises(text)):
        return []
    plain = Rewritten(text)
    if not text.isascii():
        plain.rewrite(FOREIGN, _latin)
    spoken, addressed = _disguises(plain.text)
    changed = plain.text != text
    if spoken:
        plain.replace(_spoken(plain.text))
    if addressed:
        plain.rewrite(DISGUISED_ADDRESS, _address)
    if not changed and plain.text == text:
        return []
    return [(kind, *plain.source(start, end)) for kind, start, end in plain_identifiers(plain.text)]


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_identifiers(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and disguised ones that do not lie within one of them; both by kind, then start."""
    base = plain_identifiers(text)
    known = SpanIndex((s, e) for _, s, e in base)
    hidden = [x for x in disguised_identifiers(text) if not known.covers(x[1], x[2])]
    return _ordered(base), _ordered(hidden)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _candidates(batch: pa.RecordBatch) -> np.ndarray:
    """Texts that may hold an identifier without disguising words: a digit, an @ or a letter beyond Latin."""
    texts = text_bytes(batch.column("text"))
    telling = np.zeros(256, dtype=bool)
    telling[[*b"0123456789@", *range(0xC9, 0x100)]] = True
    hits = np.concatenate([[0], np.cumsum(telling[texts.data])])
    return np.diff(hits[texts.offsets]) > 0


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data spans of every document, in code points with exclusive ends.

    A null text reads as empty and has no spans. Repeated rows each get their own
    result; other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text, likely in zip(
            batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), _candidates(batch), strict=True
        ):
            base, hidden = find_identifiers(text) if text and (likely or any(_disguises(text))) else ([], [])
            kinds = [k for k, _, _ in base]
            everything = _ordered(base + hidden)
            rows.append(
                {
                    "doc_id": doc_id,
                    **{f"n_{k}": kinds.count(k) for k in KINDS},
                    "n_disguised": len(hidden),
                    "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(),
                    "spans": _joined(everything),
                }
            )
        return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    longs = ["doc_id", *(f"n_{k}" for k in KINDS), "n_disguised"]
    arrow_schema = pa.schema([*((c, pa.int64()) for c in longs), ("base_sha256", pa.string()), ("spans", pa.string())])
    schema = ", ".join([*(f"{c} long" for c in longs), "base_sha256 string", "spans string"])
    return map_slices(document_table(docs), work, schema)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with all personal data in ``text`` replaced by its kind.

    A null text stays null. ``n_chars``, if there is such a column, follows the new text.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        for i, likely in enumerate(_candidates(batch)):
            if texts[i] and (likely or any(_disguises(texts[i]))):
                base, hidden = find_identifiers(texts[i])
                if base or hidden:
                    texts[i] = redact(texts[i], base + hidden)
        columns = {name: batch.column(name) for name in batch.schema.names} | {"text": pa.array(texts, pa.string())}
        if "n_chars" in columns:
            lengths = [None if t is None else len(t) for t in texts]
            columns["n_chars"] = pa.array(lengths, pa.int64()).cast(batch.schema.field("n_chars").type)
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return map_slices(docs, work, docs.schema)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of ``folder``."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
