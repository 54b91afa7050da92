"""Secrets in text: credential patterns, and encoded keys and signed tokens confirmed by their structure.

Three kinds come from patterns alone: ``assign`` (a value given to a password, secret, token or API key), ``access``
(access key ids) and ``hex`` (long lower-case hexadecimal runs). Two kinds need proof. A run of base64 or hexadecimal
is decoded and its structure read before anything is reported:

* ``key``: a private key. DER keys must nest exactly: the outer length, the version number and every inner length have
  to agree. OpenSSH keys must hold their length-prefixed fields. Their base64 may go over several lines, also indented
  ones, and over line breaks written as a backslash and a letter, as inside JSON strings.
* ``jwt``: a signed token. Its header must be a JSON object that names an algorithm, and its payload a JSON object.

Every text is searched whole. A NULL or empty text holds no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "jwt")
PATTERN_KINDS = KINDS[:3]

SECRETS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# An encoding's fixed first bytes give a literal start, so prose is skipped at the speed of a substring search.
_DER_BASE64 = re.compile(r"M[A-P][A-Za-z0-9+/]{14,}")
_DER_HEX = re.compile(r"30[0-9A-Fa-f]{30,}")
_OPENSSH = re.compile(r"b3BlbnNzaC1rZXktdjE[A-Za-z0-9+/]{20,}")
# A line break between base64 lines: real or escaped, with blanks around it.
_BREAK = re.compile(r"[ \t]*+(?:\r?\n|(?:\\++r)?\\++n)[ \t]*+")
_BASE64_LINES = re.compile(rf"[A-Za-z0-9+/]++(?:{_BREAK.pattern}[A-Za-z0-9+/]++)*+={{0,2}}")
# A token begins at the first "ey" or "ew" of its run. Looking ahead for the dots first reads each run once or twice only.
_IN_TOKEN = "[A-Za-z0-9_-]"
_JWT = re.compile(
    rf"(?<!{_IN_TOKEN})(?={_IN_TOKEN}{{10,}}+\.{_IN_TOKEN}{{2,}}+\.){_IN_TOKEN}*?(e[yw]{_IN_TOKEN}{{8,}}+)\.({_IN_TOKEN}{{2,}}+)\.{_IN_TOKEN}*+"
)

_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _field(data: bytes | memoryview, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, first content byte and end of the DER value at a position, if it lies within ``end``."""
    if at + 2 > end:
        return None
    tag, length, begin = data[at], data[at + 1], at + 2
    if length & 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4 or begin + width > end:
            return None
        length, begin = int.from_bytes(data[begin : begin + width], "big"), begin + width
    return (tag, begin, begin + length) if begin + length <= end else None


def _fields(data: bytes | memoryview, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The values that fill a range exactly, or None if lengths disagree."""
    found = []
    while at < end:
        if (field := _field(data, at, end)) is None:
            return None
        found.append(field)
        at = field[2]
    return found


def der_key_length(data: bytes | memoryview) -> int | None:
    """Bytes taken by the private key that the data starts with; None if there is none."""
    outer = _field(data, 0, len(data))
    if outer is None or outer[0] != _SEQUENCE:
        return None
    inner = _fields(data, outer[1], outer[2])
    if not inner or len(inner) < 2:
        return None
    tags = [tag for tag, _, _ in inner]
    algorithm = next((_fields(data, a, b) for tag, a, b in inner[:2] if tag == _SEQUENCE), None)
    named = bool(algorithm) and algorithm[0][0] == _OBJECT_ID
    versioned = tags[0] == _INTEGER and data[inner[0][1] : inner[0][2]] in (b"\0", b"\1")
    plain = versioned and (
        (len(tags) >= 9 and set(tags[:9]) == {_INTEGER})  # RSA: version and eight numbers
        or tags[1] == _OCTETS  # elliptic curve
        or (named and tags[1:3] == [_SEQUENCE, _OCTETS])  # any algorithm, named first
        or (len(tags) == 6 and set(tags) == {_INTEGER})  # DSA
    )
    encrypted = named and tags == [_SEQUENCE, _OCTETS]
    return outer[2] if plain or encrypted else None


def openssh_key_length(data: bytes | memoryview) -> int | None:
    """Bytes taken by the OpenSSH private key that the data starts with; None if its fields don't fit."""
    magic = b"openssh-key-v1\0"
    if data[: len(magic)] != magic:
        return None
    at = len(magic)
    for field in ("cipher", "derivation", "options", "count", "public key", "private keys"):
        if at + 4 > len(data):
            return None
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4
        if field == "count":
            if size < 1:
                return None
            continue
        if at + size > len(data) or (field == "cipher" and not bytes(data[at : at + size]).isascii()):
            return None
        at += size
    return at


def _decode(text: str) -> bytes:
    """Decode base64 of either alphabet as far as whole groups go; b'' if it isn't base64."""
    text = text.rstrip("=")
    text = text[: len(text) - (len(text) % 4 == 1)]
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if "-" in text or "_" in text else None)
    except (binascii.Error, ValueError):
        return b""


def _json_object(text: str) -> dict | None:
    try:
        value = json.loads(_decode(text))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _base64_end(text: str, start: int, end: int, size: int) -> int:
    """Where the characters that encode ``size`` bytes end, line breaks between them included."""
    left = -(-size // 3) * 4
    for gap in _BREAK.finditer(text, start, end):
        if gap.start() - start >= left:
            break
        left -= gap.start() - start
        start = gap.end()
    return min(start + left, end)


def _begins_run(text: str, at: int) -> bool:
    """Whether no base64 character precedes a position; the letter of an escaped line break or tab isn't one."""
    return not at or not re.match(r"[A-Za-z0-9+/]", text[at - 1]) or text[max(at - 2, 0) : at] in (r"\n", r"\r", r"\t")


def _may_be_der_key(head: str) -> bool:
    """Whether the first value inside the outermost one is a number or a sequence, as in every private key."""
    data = _decode(head[:16])
    begin = 2 + (data[1] & 0x7F if data[1] & 0x80 else 0)
    return begin < len(data) and data[begin] in (_INTEGER, _SEQUENCE)


class _Lines:
    """Base64 lines that follow each other, decoded once for each of the four ways to group their characters.

    Any of the lines may be a key's first, so decoding anew from each one would take time by the square of their number.
    """

    def __init__(self, text: str, start: int):
        self.end = _BASE64_LINES.match(text, start).end()
        gaps = [gap.span() for gap in _BREAK.finditer(text, start, self.end)]
        self._starts = [start, *(b for _, b in gaps)]
        lines = [text[a:b] for a, b in zip(self._starts, [*(a for a, _ in gaps), self.end], strict=True)]
        self._before = [0, *accumulate(map(len, lines))]
        self._text, self._decoded = "".join(lines), {}

    def data_from(self, at: int) -> memoryview:
        """The bytes that the lines encode from a character of the text on."""
        line = bisect_right(self._starts, at) - 1
        place = self._before[line] + at - self._starts[line]
        if place % 4 not in self._decoded:
            self._decoded[place % 4] = memoryview(_decode(self._text[place % 4 :]))
        return self._decoded[place % 4][place // 4 * 3 :]


def _encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    for pattern, measure in ((_DER_BASE64, der_key_length), (_OPENSSH, openssh_key_length)):
        done, lines = 0, None
        for head in pattern.finditer(text):
            start = head.start()
            if start < done or not _begins_run(text, start) or (measure is der_key_length and not _may_be_der_key(head[0])):
                continue
            if lines is None or start >= lines.end:
                lines = _Lines(text, start)
            size = measure(lines.data_from(start))
            if size:
                done = _base64_end(text, start, lines.end, size)
                yield "key", start, done
    for match in _DER_HEX.finditer(text):
        size = der_key_length(bytes.fromhex(match[0][: len(match[0]) // 2 * 2]))
        if size:
            yield "key", match.start(), match.start() + 2 * size


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of every secret, in characters, by start and then by kind."""
    if not text:
        return []
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += _encoded_keys(text)
    for match in _JWT.finditer(text):
        header = _json_object(match[1])
        if header and isinstance(header.get("alg"), str) and _json_object(match[2]) is not None:
            spans.append(("jwt", match.start(1), match.end()))
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask(text: str | None, cover: str) -> str | None:
    """The text with every stretch that secrets cover replaced once."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], cover]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``secrets``, an array of (kind, start, end) in characters.

    Repeated rows each give a row, an empty table gives none, and a NULL text an empty array.
    """
    keyed = docs.select(key, text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in secret_spans(t)] for t in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], [key, "secrets"])

    return keyed.mapInArrow(search, T.StructType([keyed.schema[key], T.StructField("secrets", SECRETS)]))


def mask_secrets(docs: DataFrame, text: str = "text", cover: str = "<secret>") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``cover``; other texts stay as they are."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            masked = pa.array([mask(t, cover) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), masked)

    return docs.mapInArrow(replace, docs.schema)
