"""Personal data in texts, plain or disguised.

Plain identifiers are found in the text as it is. Where a text shows signs of a
disguise, a transducer rewrites it (look-alike letters, spelled digits, "(at)"
and "dot") while keeping the source position of every piece; identifiers found
in the rewritten text are mapped back to the characters they came from.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import map_texts, read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts finds the same addresses in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Letters and signs that look like ASCII ones, each line a script.
LOOK_ALIKES = str.maketrans(
    "аесорхуіјѕԁһАВЕКМНОРСТХІЈЅ" "αορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "﹫﹒․。",
    "aecopxyijsdhABEKMHOPCTXIJS" "aopvABEZHIKMNOPTYX" "@...",
) | {0xFEE0 + c: c for c in range(0x21, 0x7F)} | {
    zero + d: 48 + d for zero in (0x0660, 0x06F0, 0x0966) for d in range(10)}
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
           "six": "6", "seven": "7", "eight": "8", "nine": "9"}

# Endings that make "name at host dot ending" an address rather than a sentence.
TOP_DOMAINS = "com|org|net|edu|gov|info|biz|io|co|ai|app|dev|eu|uk|de|fr|es|it|nl|ch|at|ru|in|us|ca|au|jp|cn|br"

_INVISIBLE = "​-‏⁠﻿­"
_FOREIGN = re.compile("[Ͱ-ϿЀ-ԯ٠-٩۰-۹०-९․。﹒﹫"
                      f"！-～{_INVISIBLE}]")
# Within ASCII: case would otherwise also make the long s an "s".
_NUMBER_WORD = f"(?a:{'|'.join(SPELLED)})"
# Each rewriting of ASCII letters and signs holds one of these, in lower case.
_BRACKETED = re.compile(r"[\[({<]\s?(?:at|@|dot|\.)\s?[\])}>]")
_DOT = re.compile(r"\sdot\s")
_BEFORE_NUMBER = {word: re.compile(rf"{word}[ -]+{_NUMBER_WORD}") for word in ("plus", *SPELLED)}
_REWRITE = re.compile(
    rf"(?P<gone>[{_INVISIBLE}]+)"
    rf"|(?P<at>\s?[\[({{<]\s?(?:at|@)\s?[\])}}>]\s?|(?<=[\w%+-])\sat\s(?=[a-z0-9-]+(?:\sdot\s[a-z0-9-]+)*?\sdot\s(?:{TOP_DOMAINS})\b))"
    r"|(?P<dot>\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|(?<=[a-z0-9-])\sdot\s(?=[a-z0-9-]))"
    rf"|(?P<plus>\bplus[ -]+(?=(?:{_NUMBER_WORD})\b))"
    rf"|(?P<digits>\b(?:{_NUMBER_WORD})(?:[ -]+(?:{_NUMBER_WORD}))+\b)", re.I)
_WORD = re.compile("[a-z]+", re.I)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind as in KINDS and then by position."""
    found = list(_emails(text)) if "@" in text else []
    if not any(map(text.__contains__, "0123456789")):
        return found
    if "." in text:
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 2 * 19 - 1:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def disguised(text: str) -> bool:
    """Whether the text may have anything to rewrite; true for every text that ``rewritten`` changes."""
    if not text.isascii() and _FOREIGN.search(text):
        return True
    low = text.lower()
    return bool(_BRACKETED.search(low) or ("dot" in low and _DOT.search(low))
                or any(word in low and pattern.search(low) for word, pattern in _BEFORE_NUMBER.items()))


def rewritten(text: str) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """The text without disguises, and for each of its pieces the start there and ``(start, end, copied)`` here."""
    plain = text.translate(LOOK_ALIKES)
    parts: list[str] = []
    starts: list[int] = []
    origin: list[tuple[int, int, bool]] = []
    length = done = 0

    def add(piece: str, start: int, end: int, copied: bool) -> None:
        nonlocal length
        if piece:
            parts.append(piece)
            starts.append(length)
            origin.append((start, end, copied))
            length += len(piece)

    for m in _REWRITE.finditer(plain):
        add(plain[done:m.start()], done, m.start(), True)
        if m.lastgroup == "digits":
            for word in _WORD.finditer(m[0]):
                add(SPELLED[word[0].lower()], m.start() + word.start(), m.start() + word.end(), False)
        else:
            add({"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup, ""), m.start(), m.end(), False)
        done = m.end()
    add(plain[done:], done, len(plain), True)
    return "".join(parts), starts, origin


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and all of them with the disguised ones, as ``(kind, start, end)`` in characters."""
    base = plain_spans(text or "")
    if not text or not disguised(text):
        return base, base
    clear, starts, origin = rewritten(text)
    found = set(base)
    # Plain identifiers of one kind do not overlap: only the last that starts before a place can cover it.
    covered = {k: ([s for kind, s, _ in base if kind == k], [e for kind, _, e in base if kind == k]) for k in KINDS}
    for kind, start, end in plain_spans(clear):
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        a, _, copied = origin[first]
        a += start - starts[first] if copied else 0
        b, stop, copied = origin[last]
        b = b + end - starts[last] if copied else stop
        before_a, ends = covered[kind]
        at = bisect_right(before_a, a) - 1
        if at < 0 or ends[at] < b:
            found.add((kind, a, b))
    return base, sorted(found, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def redacted(text: str | None) -> str | None:
    """The text with each identifier, plain or disguised, replaced by its kind in angle brackets."""
    spans = find_spans(text)[1]
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All documents and columns, with the personal data in ``text`` replaced; null texts stay null."""
    others = [F.col(c) for c in docs.columns if c != "text"]
    return map_texts(docs, F.col("text"), others, lambda texts: {"text": [redacted(t) for t in texts]},
                     "text string").select(*docs.columns)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Positions and counts of personal data in every document of the corpus.

    ``spans`` lists all identifiers and ``n_...`` counts them; ``base_sha256``
    is a digest of the plainly written ones.
    """
    def compute(texts: list) -> dict:
        found = [find_spans(t) for t in texts]
        return {f"n_{kind}": [sum(s[0] == kind for s in spans) for _, spans in found] for kind in KINDS} | {
            "base_sha256": [hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found],
            "spans": [_joined(spans) for _, spans in found]}

    return map_texts(read_table(spark, folder, "documents"), F.col("text"), [F.col("doc_id")], compute,
                     "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
