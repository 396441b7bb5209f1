"""Byte-level byte-pair vocabularies: splitting text into pieces and counting merges.

Reads a ``tokenizers`` JSON file and follows that library's defaults: the text is
cut at added special tokens, then into pieces of letters, digits, other signs or
white space, and each piece is merged on its own.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from itertools import pairwise

from tokenizers import Tokenizer

# Entries a worker keeps per vocabulary; when full, the cache starts afresh.
CACHED_PIECES = 200_000
_BMP_END = 0x10000
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")
# One character of each class that no other rule of the piece pattern mentions.
_LIKE = {"letter": "é", "digit": "²", "other": "¡", "space": "　"}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ranges(codes: list[int]) -> str:
    """A regular expression set (without brackets) of sorted code points."""
    out, start = [], None
    for a, b in pairwise([*codes, -1]):
        start = a if start is None else start
        if b != a + 1:
            out.append(f"\\U{start:08x}-\\U{a:08x}")
            start = None
    return "".join(out)


class Pieces:
    """Cuts text exactly as the vocabulary's library does, several times faster.

    Character classes are asked from the library once per process, so both agree
    on every Unicode version.
    """

    def __init__(self, path: str):
        self._path = path
        spec = self.read_spec()
        pre = spec["pre_tokenizer"]
        if spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has added tokens that take in their surroundings")
        self._cut = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        by_class: dict[str, list[int]] = {k: [] for k in _LIKE}
        for code in range(_BMP_END):
            if not 0xD800 <= code < 0xE000:
                by_class[self._class_of(chr(code))].append(code)
        letter, digit, space = (_ranges(by_class[k]) for k in ("letter", "digit", "space"))
        self._piece = re.compile(
            f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+")
        self._class_of = functools.lru_cache(None)(self._class_of)

    def read_spec(self) -> dict:
        """The vocabulary file's content; read anew each time, as only set-up needs it."""
        with open(self._path, encoding="utf-8") as f:
            return json.load(f)

    def _class_of(self, char: str) -> str:
        for kind, before in (("letter", "a"), ("digit", "1"), ("other", "!")):
            if len(self._cut(before + char)) == 1:
                return kind
        return "space"

    def split(self, text: str) -> list[str]:
        """The pieces of a text without special tokens."""
        if text.isascii() or not _ASTRAL.search(text):
            return self._piece.findall(text)
        # Beyond the basic plane, cut a stand-in of the same length and classes.
        plain = _ASTRAL.sub(lambda m: _LIKE[self._class_of(m[0])], text)
        return [text[m.start():m.end()] for m in self._piece.finditer(plain)]

    def sections(self, text: str) -> tuple[list[str], list[str]]:
        """The texts between special tokens, and those tokens in order."""
        if not self._special.search(text):
            return [text], []
        return self._special.split(text), self._special.findall(text)


class MergeCounts(dict):
    """Token count of each piece seen, by merging its bytes; never builds token ids."""

    def __init__(self, spec: dict):
        super().__init__()
        vocab = spec["model"]["vocab"]
        self._byte = [0] * 256
        for letter, byte in _byte_letters().items():
            self._byte[byte] = vocab[letter]
        # Pair key (left symbol * 2**20 + right symbol) -> rank; a file may hold pairs as text.
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._rank = {vocab[a] << 20 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self._merged = [vocab[a + b] for a, b in pairs]

    def __missing__(self, piece: str) -> int:
        n = self.count(piece)
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= 64:  # long pieces hardly ever come again
            self[piece] = n
        return n

    def count(self, piece: str) -> int:
        """Initial symbols minus merges.

        A heap yields the lowest-ranked adjacent pair (the leftmost of equals); a
        doubly linked list joins its two symbols in place.  A heap entry whose
        pair has changed since is skipped.  O(n log n) for a piece of n bytes.
        """
        symbols = [self._byte[b] for b in piece.encode("utf-8", "replace")]
        n = end = len(symbols)
        rank_of, heap = self._rank.get, []
        for i in range(n - 1):
            if (rank := rank_of(symbols[i] << 20 | symbols[i + 1])) is not None:
                heap.append(rank << 40 | i)
        heapq.heapify(heap)
        merged_by, pop, push = self._merged, heapq.heappop, heapq.heappush
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            top = pop(heap)
            rank, i = top >> 40, top & 0xFFFFFFFFFF
            j = after[i]
            if j >= end or symbols[i] < 0 or rank_of(symbols[i] << 20 | symbols[j]) != rank:
                continue
            merged = symbols[i] = merged_by[rank]
            symbols[j] = -1
            n -= 1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                if (rank := rank_of(merged << 20 | symbols[k])) is not None:
                    push(heap, rank << 40 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 20 | merged)) is not None:
                push(heap, rank << 40 | h)
        return n


@functools.lru_cache(4)
def pieces(path: str) -> Pieces:
    """The splitter of a vocabulary file, built once per process."""
    return Pieces(path)


@functools.lru_cache(4)
def merge_counts(path: str) -> MergeCounts:
    """The piece counts of a vocabulary file, shared by all tasks of a process."""
    return MergeCounts(pieces(path).read_spec())
