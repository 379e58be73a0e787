"""Secrets in texts, those wrapped in layers of encoding included.

A text is scanned as it is. Then a worklist unwraps it: URL and Unicode escapes
are written out, and runs of base64 that hold text, or gzip or zlib data, become
layers of their own. Every layer is scanned and unwrapped in turn until nothing
new turns up. Each keeps the way back, so a secret found four layers deep is
reported at the characters of the source text that hold it.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import map_texts, read_table

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MARKS = ("pass", "secret", "token", "key")

_HEX_PAIR = "[0-9A-Fa-f]{2}"
# Escapes of single characters; those side by side are read together, as a character may take several.
_ESCAPED = re.compile(rf"(?P<url>(?:%{_HEX_PAIR})+)|(?P<unicode>(?:\\(?:u(?:{_HEX_PAIR}){{2}}|U(?:{_HEX_PAIR}){{4}}|x{_HEX_PAIR}))+)")
# The shortest secret has 16 characters, which take 22 in base64.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{22,}")
_PATH_PART = re.compile(r"[A-Za-z0-9+_-]{22,}")
_NO_TEXT = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
_PACKED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")

# Packed data is read in pieces of this many bytes, each with the end of the one before, so that a
# small text that unpacks to a huge one takes little memory.
PIECE_BYTES = 8 << 20
OVERLAP_BYTES = 64 << 10

Span = tuple[str, int, int]
Place = Callable[[int, int], tuple[int, int]]


@dataclass(frozen=True)
class Layer:
    """A text found inside another, the names of its encodings, and where its parts lie in the source text."""

    text: str
    encodings: tuple[str, ...]
    place: Place


def plain_secrets(text: str) -> list[Span]:
    """Secrets written plainly, as ``(kind, start, end)``."""
    low = text.lower()
    found = []
    if any(mark in low for mark in _MARKS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _written_out(name: str, escapes: str) -> str | None:
    """The characters that a run of escapes stands for, or nothing if it stands for none."""
    try:
        if name == "url":
            return bytes.fromhex(escapes.replace("%", "")).decode("utf-8")
        # Two escapes may be the halves of one character.
        return escapes.encode("ascii").decode("unicode_escape").encode("utf-16", "surrogatepass").decode("utf-16")
    except UnicodeDecodeError:
        return None


def _without_escapes(layer: Layer) -> Iterator[Layer]:
    """The layer with its URL and Unicode escapes written out, if it has any."""
    text, parts, starts, origin, names = layer.text, [], [], [], set()
    length = done = 0

    def add(piece: str, start: int, end: int) -> None:
        nonlocal length
        parts.append(piece)
        starts.append(length)
        origin.append((start, end))
        length += len(piece)

    for m in _ESCAPED.finditer(text):
        clear = _written_out(m.lastgroup, m[0])
        if clear is None:
            continue
        add(text[done:m.start()], done, m.start())
        add(clear, m.start(), m.end())
        names.add(m.lastgroup)
        done = m.end()
    if not names:
        return
    add(text[done:], done, len(text))

    def place(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        # Pieces alternate: copied text, then what a run of escapes stands for.
        a = origin[first][0] + (start - starts[first] if first % 2 == 0 else 0)
        b = origin[last][0] + end - starts[last] if last % 2 == 0 else origin[last][1]
        return layer.place(a, b)

    yield Layer("".join(parts), (*layer.encodings, "+".join(sorted(names))), place)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What gzip or zlib data holds, piece by piece; data that breaks off gives what comes before."""
    reader, tail = zlib.decompressobj(wbits=47), b""
    try:
        while data and not reader.eof:
            piece = reader.decompress(data, PIECE_BYTES)
            data = reader.unconsumed_tail
            if not piece:
                return
            yield tail + piece
            tail = piece[-OVERLAP_BYTES:]
    except zlib.error:
        return


def _from_base64(layer: Layer) -> Iterator[Layer]:
    """The texts that runs of base64 in the layer hold, packed ones unpacked."""
    for run in _BASE64.finditer(layer.text):
        inner = list(_decoded(layer, run[0], run.start()))
        if not inner and "/" in run[0]:
            # The slashes may stand between the parts of a path instead.
            for part in _PATH_PART.finditer(run[0]):
                inner += _decoded(layer, part[0], run.start() + part.start())
        yield from inner


def _decoded(layer: Layer, code: str, at: int) -> Iterator[Layer]:
    if len(code) % 4 == 1:
        return
    data = base64.b64decode(code.translate({45: "+", 95: "/"}) + "=" * (-len(code) % 4))
    if data.startswith(_PACKED):
        whole = layer.place(at, at + len(code))
        for piece in _unpacked(data):
            yield Layer(piece.decode("utf-8", "replace"), (*layer.encodings, "base64", "packed"), lambda a, b: whole)
        return
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return
    if _NO_TEXT.search(text):
        return
    ascii_only = len(text) == len(data)

    def place(start: int, end: int) -> tuple[int, int]:
        a, b = (start, end) if ascii_only else (len(text[:start].encode()), len(text[:end].encode()))
        # Three bytes take four characters.
        return layer.place(at + a * 4 // 3, at + min(len(code), -(-b * 4 // 3)))

    yield Layer(text, (*layer.encodings, "base64"), place)


def find_secrets(text: str | None) -> list[tuple[str, int, int, str]]:
    """Secrets as ``(kind, start, end, encodings)`` in characters of ``text``, by start and then as in KINDS.

    Those written plainly have no encodings and are always there. A wrapped one
    is left out where a plain one of its kind covers it.
    """
    text = text or ""
    found = {span: "" for span in plain_secrets(text)}
    covered = {kind: ([s for k, s, _ in found if k == kind], [e for k, _, e in found if k == kind]) for kind in KINDS}
    todo = [Layer(text, (), lambda start, end: (start, end))]
    seen = set()
    while todo:
        layer = todo.pop()
        for inner in (*_without_escapes(layer), *_from_base64(layer)):
            # Packed data can unpack to itself: the same text from the same place is not read twice.
            mark = (inner.place(0, len(inner.text)), hash(inner.text)) if inner.text else None
            if mark is None or mark in seen:
                continue
            seen.add(mark)
            todo.append(inner)
            for kind, start, end in plain_secrets(inner.text):
                a, b = inner.place(start, end)
                starts, ends = covered[kind]
                before = bisect_right(starts, a) - 1
                if before < 0 or ends[before] < b:
                    found.setdefault((kind, a, b), ">".join(inner.encodings))
    return [(*span, found[span]) for span in sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))]


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``: kind, start, end and encodings of each secret in the document's text.

    Every row gives one row, repeated ones and those without an id included; a
    null or empty text has no secrets.
    """
    names = ("kind", "start", "end", "encodings")
    return map_texts(docs, F.col("text"), [F.col("doc_id")],
                     lambda texts: {"secrets": [[dict(zip(names, s)) for s in find_secrets(t)] for t in texts]},
                     "secrets array<struct<kind:string,start:int,end:int,encodings:string>>")


def _number_of(secrets: Column, kind: str) -> Column:
    return F.size(F.filter(secrets, lambda s: s["kind"] == kind))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Positions and counts of secrets in every document of the corpus.

    ``spans`` lists all secrets and ``n_...`` counts them; ``base_sha256`` is a
    digest of the plainly written ones.
    """
    secrets = F.col("secrets")
    counts = [_number_of(secrets, kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    plain = F.filter(secrets, lambda s: s["encodings"] == "")
    return secret_spans(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(secrets).alias("spans"))
