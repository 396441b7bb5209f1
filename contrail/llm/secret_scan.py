"""Credentials and random strings in whole documents.

Fixed patterns find assigned passwords, access key ids and long hexadecimal
strings.  A token-efficiency test finds the rest: a vocabulary learnt from
ordinary text needs many tokens for a random string, so few characters per token
give it away.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
MAX_CHARS_PER_TOKEN = 2.2
MIN_RANDOM_CHARS = 20

_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM_CHARS},}}")
_JOINTS = re.compile(r"[/_+=-]+")
_NAME_PART = re.compile(r"[a-z0-9]*|[A-Z0-9]*|[A-Z][a-z0-9]*")
# Strings that look random but name content or things: digests (MD5, SHA-1, SHA-2) and UUIDs.
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}"
                    r"|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(4)
def _encoding(ranks: str) -> tiktoken.Encoding:
    """The vocabulary of a ``.tiktoken`` rank file, loaded once per process."""
    with open(ranks, "rb") as f:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})


def is_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string is random by its characters per token, digests and identifiers aside.

    A string is an identifier when words of the vocabulary make up much of its letters.
    In names joined by signs, where no part mixes capitals into small letters, short words
    count too.
    """
    letters = sum(map(str.isalpha, string))
    if _KNOWN.fullmatch(string) or letters < 5:
        return False
    # The vocabulary knows few words in capitals.
    tokens = encoding.encode_ordinary(string.lower() if string.isupper() else string)
    if len(string) >= MAX_CHARS_PER_TOKEN * len(tokens):
        return False
    parts = _JOINTS.split(string)
    shortest, share = (3, 0.25) if len(parts) > 1 and all(map(_NAME_PART.fullmatch, parts)) else (4, 0.3)
    words = (t for t in map(encoding.decode_single_token_bytes, tokens) if len(t) >= shortest and t.isalpha())
    return sum(map(len, words)) < share * letters


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Spans of one text as (start, number of the kind in ``KINDS``, end), sorted."""
    fixed = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        fixed += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        fixed += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    fixed.sort()
    found, passed, reach = [], 0, 0
    for m in _LONG.finditer(text):
        start, end = m.span()
        while passed < len(fixed) and fixed[passed][0] < end:
            reach = max(reach, fixed[passed][2])
            passed += 1
        hexes = [(h.start(), 2, h.end()) for h in _HEX.finditer(text, start, end)]
        found += hexes
        if not hexes and reach <= start and is_random(m[0], encoding):
            found.append((start, 3, end))
    return sorted(fixed + found)


def scan_secrets(docs: DataFrame, ranks: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: doc_id and secrets, an array of (kind, start, end).

    Positions are code points, the end exclusive; spans are sorted by start, then
    by the order of ``KINDS``.  ``ranks`` is the path of a ``.tiktoken`` file that
    every worker can read.  A ``random`` span is only reported where no other one
    lies.  A NULL or empty text has no spans, repeated rows give repeated results,
    an empty table an empty one; other columns are ignored.  No shuffle.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py(), encoding)]
                     for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def of_kind(spans: Column | str, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def span_list(spans: Column) -> Column:
    """An array of spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
