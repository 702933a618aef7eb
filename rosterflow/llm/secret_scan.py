"""Secrets in texts: keyword automaton first, anchored patterns near hits, then checksums.

One Aho-Corasick pass finds every keyword.  Patterns then run only where a
keyword stands, anchored there.  Credentials that carry a checksum (tokens of
code hosts and package registries, private key blocks) are kept only if it
holds.  Hexadecimal runs have no keyword; an unanchored pattern finds them.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.samples import read_table
from rosterflow.llm.workers import map_batches

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
#: Older encrypted keys begin with header lines such as ``DEK-Info: AES-128-CBC,...`` and an empty line.
KEY_BLOCK = re.compile(r"-----BEGIN ((?:[A-Z]+ )*PRIVATE KEY)-----((?:\s*[A-Za-z-]+: [^\n]*\n)*)([A-Za-z0-9+/=\s]+)-----END \1-----")
OPENSSH_MAGIC = b"openssh-key-v1\0"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked", "key_block")
BASE_KINDS = KINDS[:3]

#: Keywords by the kind whose pattern they start.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "key_block": ("-----begin ",),
}
_ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


class Span(NamedTuple):
    """A secret's place; ``kind`` is its position in ``KINDS``."""

    start: int
    kind: int
    end: int


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, found in KEYWORDS.items():
        for word in found:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


AUTOMATON = _automaton()


def _checksum_holds(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of the thirty before them, in base 62."""
    value = 0
    for digit in match[2]:
        value = value * 62 + _DIGITS.index(digit)
    return value == zlib.crc32(match[1].encode())


def _key_length_holds(match: re.Match) -> bool:
    """The block decodes to as many bytes as its own format says.

    That is one DER sequence with a length, fields with lengths in an OpenSSH key,
    and whole cipher blocks, which tell nothing else, under encryption headers.
    """
    try:
        content = base64.b64decode("".join(match[3].split()), validate=True)
    except binascii.Error:
        return False
    if match[2].strip():
        return len(content) > 0 and len(content) % 8 == 0
    if content.startswith(OPENSSH_MAGIC):
        return _openssh_length_holds(content[len(OPENSSH_MAGIC):])
    if len(content) < 2 or content[0] != 0x30:
        return False
    extra = content[1] & 0x7F if content[1] & 0x80 else 0
    length = int.from_bytes(content[2:2 + extra], "big") if extra else content[1]
    return len(content) == 2 + extra + length


def _openssh_length_holds(fields: bytes) -> bool:
    """Three settings, the number of keys, their public parts and the private part fill the block.

    A tag of 16 bytes may follow, which some ciphers add.
    """
    def number(at: int) -> int:
        return int.from_bytes(fields[at:at + 4], "big")

    at = 0
    for _ in range(3):
        at += 4 + number(at)
    keys = number(at)
    at += 4
    for _ in range(min(keys, len(fields)) + 1):
        at += 4 + number(at)
    return keys > 0 and at in (len(fields), len(fields) - 16)


#: Pattern of each keyword kind and the condition that a match must meet to be kept.
RULES = {
    "assign": (ASSIGNED, lambda m: len(m[1]) >= 8),
    "access": (ACCESS, lambda m: len(m[0]) >= 16),
    "checked": (CHECKED, _checksum_holds),
    "key_block": (KEY_BLOCK, _key_length_holds),
}


def find_secrets(text: str) -> list[Span]:
    """Spans of all secrets in a text, by start and kind; those of one kind never overlap."""
    lower = text.lower()
    if len(lower) != len(text):  # some capitals have longer small forms
        lower = text.translate(_ASCII_LOWER)
    past = dict.fromkeys(KINDS, 0)
    hits = sorted((last - size + 1, kind) for last, (kind, size) in AUTOMATON.iter(lower))
    spans = [Span(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    for start, kind in hits:
        pattern, holds = RULES[kind]
        if start >= past[kind] and (match := pattern.match(text, start)):
            past[kind] = match.end()
            if holds(match):
                spans.append(Span(start, KINDS.index(kind), match.end()))
    return sorted(spans)


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """The text with every stretch covered by spans replaced by ``mark``."""
    parts, past = [], 0
    for start, _, end in spans:
        if start >= past:
            parts += [text[past:start], mark]
        past = max(past, end)
    return "".join([*parts, text[past:]]) if spans else text


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, secrets`` of every row of ``documents``.

    ``secrets`` lists kind, start and end (characters, end exclusive); null and
    empty texts have none.  Other columns are ignored; repeated rows are scanned
    each.
    """
    id_type = documents.schema["doc_id"].dataType
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(x) if x else [] for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([[(KINDS[s.kind], s.start, s.end) for s in x] for x in found], span_type)],
                ["doc_id", "secrets"])

    return map_batches(documents.select("doc_id", "text"), scan,
                       f"doc_id {id_type.simpleString()}, secrets array<struct<kind:string,start:long,end:long>>")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, and a mark in place of every secret."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redact(x, find_secrets(x)) if x else x for x in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return map_batches(documents, mark, documents.schema)


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of every document: counts by base kind, a digest of the base spans, and all spans."""
    def named(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return scan_secrets(read_table(spark, location, "documents")).select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(F.array_join(F.transform(base, named), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", named), ",").alias("spans"))
