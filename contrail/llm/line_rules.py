"""Line-first cleaning: faulty lines go, and so do documents that lose too much text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A document that loses a larger share of its words to the line rules is rejected.
MAX_LOST_SHARE = 0.3
REPEAT_WINDOW = 8
# A vocabulary grows slower than its text, so distinct words are counted per stretch of a line.
STUTTER_WORDS = 256

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"  # the white space that separates words
SEPARATORS = "|»›•·"
BOILERPLATE = (
    "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "licensed under", "log in", "lorem ipsum", "powered by", "privacy policy", "read more",
    "share this", "sign up", "skip to content", "subscribe to", "terms of service", "terms of use",
)
_PHRASE = re.compile(rf"\b(?:{'|'.join(BOILERPLATE)})\b")
# Boilerplate phrases make up at least this percentage of the words of a line that goes.
MIN_PHRASE_PERCENT = 40
_SENTENCE_MARK = re.compile("[.,;:!?…。、！？؟।]")

# Lines of source code in common notations: assignments, calls, statement ends, comments and brackets.
_CODE = re.compile(r"""^\s*(?:[\w.\[\]"'*]+(?:,\s*[\w.*]+)*\s*(?::\s*[\w.\[\], |]+)?(?:[-+*/|&%^]|//|<<|>>)?=(?!=)\s*\S
    |@\w|\#!|//|/\*|```|\"\"\"|\'\'\'|[\[\](){}]+[;,:]?\s*$|["'(\[{].*[,)\]}]\s*$|\.\.\.\s*$
    |(?:import|from|package|using|\#include)\s+[\w.<"/]+(?:\s+import\b.*|\s+as\s+\w+)?[;>"]?\s*$
    |(?:else|try|finally|pass|break|continue|return|end|done|fi|do|begin)\s*[:;{]?\s*$
    |(?:return|raise|yield|del|assert|global|not|and|or)\s[^.]*[\w)\]}'"]\s*$)
    |\w\((?!s\))|[;{}]\s*$|^\s*(?:if|elif|for|while|with|def|class|except|case)\b.*:\s*$""", re.VERBOSE)
MIN_CODE_LINES = 4
MAX_CODE_GAP = 6
MIN_TABLE_ROWS = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")
ASSESSMENT = StructType([*(StructField(c, LongType()) for c in COUNTS),
                         StructField("removed_lines", ArrayType(IntegerType()))])


def line_fault(line: str, n_words: int) -> str | None:
    """The rule that a line with words breaks, or None."""
    symbols = sum(map(line.count, SYMBOLS))
    separators = sum(map(line.count, SEPARATORS))
    if separators >= 2 and n_words <= 8 * separators:
        return "navigation"
    if symbols * 5 > n_words and symbols >= 2 or line.count("!") * 5 > n_words + 10:
        return "punctuation"
    if n_words >= 5 and line.isupper():
        return "punctuation"
    if (n_words < 3 or n_words >= 60) and not _SENTENCE_MARK.search(line):
        return "punctuation"
    lower = line.lower()
    if any(phrase in lower for phrase in BOILERPLATE):
        said = sum(len(phrase.split()) for phrase in _PHRASE.findall(lower))
        if 100 * said >= MIN_PHRASE_PERCENT * n_words:
            return "boilerplate"
    return None


def _stutters(words: list[bytes]) -> bool:
    """Whether a line of 15 words or more says the same few words over and over, at any length."""
    n = len(words)
    if n < 15:
        return False
    distinct = sum(len(set(words[i:i + STUTTER_WORDS])) for i in range(0, n, STUTTER_WORDS))
    return 4 * distinct < n + 10 * max(1, n / STUTTER_WORDS)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of consecutive words that occur twice or more, the first included.

    Windows are numbered exactly: equal numbers of two halves give equal numbers
    of the whole, so no hash can collide.  ``window`` is a power of two.
    """
    n = len(words)
    if n <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    if len(numbers) == n:
        return 0
    span = 1
    while span < window:
        pairs = ids[:-span] * (int(ids.max()) + 1) + ids[span:]
        distinct, ids = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        span *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def structured_blocks(lines: list[str]) -> list[range]:
    """Stretches of source code and of table rows, in order.

    Code is a stretch where at least half the lines that are not blank look like
    code, and there are four such lines or more; a text with a third of such lines is code
    throughout.  A table is three or more rows in sequence with the same separators.
    """
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    code = [k for k, i in enumerate(filled) if _CODE.search(lines[i])]
    if len(code) >= MIN_CODE_LINES and 3 * len(code) >= len(filled):
        return [range(len(lines))]
    blocks, start = [], 0
    for end in range(1, len(code) + 1):
        if end == len(code) or code[end] - code[end - 1] > MAX_CODE_GAP:
            if end - start >= MIN_CODE_LINES and 2 * (end - start) > code[end - 1] - code[start]:
                blocks.append(range(filled[code[start]], filled[code[end - 1]] + 1))
            start = end
    start, columns = 0, 0
    for i in range(len(lines) + 1):
        here = max(lines[i].count("|"), lines[i].count("\t")) if i < len(lines) else -1
        if here != columns:
            if columns >= 2 and i - start >= MIN_TABLE_ROWS:
                blocks.append(range(start, i))
            start, columns = i, here
    return sorted(blocks, key=lambda b: b.start)


def assess_text(text: str) -> tuple:
    """The fields of ``ASSESSMENT`` for one whole text.

    Code and tables are judged as a whole: they only go when at least three quarters of
    their lines repeat earlier ones.
    """
    lines = text.split("\n")
    blocks, inside = structured_blocks(lines), {}
    for block in blocks:
        inside.update(dict.fromkeys(block, block))
    words, seen, removed = [], set(), []
    repeated = lost = 0
    fresh = {block: [] for block in blocks}  # per line with words, whether it is new
    sizes = dict.fromkeys(blocks, 0)
    for number, line in enumerate(lines):
        # bytes.split() separates at exactly the characters of WHITE.
        here = line.encode("utf-8").split()
        if not here:
            continue
        words += here
        again = line in seen
        repeated += again
        seen.add(line)
        if block := inside.get(number):
            fresh[block].append(not again)
            sizes[block] += len(here)
        elif again or _stutters(here) or line_fault(line, len(here)):
            removed.append(number)
            lost += len(here)
    for block, new in fresh.items():
        if 4 * sum(new) <= len(new):
            removed += [i for i in block if inside[i] == block and lines[i].strip(WHITE)]
            lost += sizes[block]
    word_chars = len(text) - sum(map(text.count, WHITE))
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), word_chars, symbols, repeated, repeated_words(words), lost, sorted(removed)


@F.arrow_udf(ASSESSMENT)
def _assess(texts: pa.Array) -> pa.Array:
    names, kinds = ASSESSMENT.names, [pa.int64()] * len(COUNTS) + [pa.list_(pa.int32())]
    columns = zip(*(assess_text(t.as_py()) for t in texts), strict=True) if len(texts) else [[]] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _verdict(text):
    """The assessment of a text column as one struct, with base_failed and kept."""
    # Marked as not deterministic so that a later filter does not run it again.
    return _assess.asNondeterministic()(F.coalesce(text, F.lit("")))


def _base_failed(a):
    return (a["n_words"] < MIN_WORDS) | (100 * a["n_repeat_words"] > MAX_REPEATED_PERCENT * a["n_words"])


def assess_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: its figures, the lines to remove, and the verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lost_words, removed_lines (numbers from 0), base_failed and kept.  A line is
    removed when it repeats an earlier line of the document, says few words over and
    over, reads like navigation or boilerplate, or is badly punctuated (see ``line_fault``); lines
    without words never count.  A document is kept when it passes the base rules
    and loses at most ``MAX_LOST_SHARE`` of its words.  A NULL or empty text has
    no words and is not kept.  Repeated rows give repeated results, an empty table
    an empty one; other columns are ignored.  No shuffle.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), _verdict(F.col("text")).alias("a"))
    a, failed = F.col("a"), _base_failed(F.col("a"))
    return rows.select("doc_id", *(a[c].alias(c) for c in ASSESSMENT.names), failed.alias("base_failed"),
                       (~failed & (a["n_lost_words"] <= MAX_LOST_SHARE * a["n_words"])).alias("kept"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The kept rows of ``docs`` with their faulty lines removed, in the same columns.

    ``n_chars``, where there is such a column, is set to the new length.
    """
    column = "_assessment"
    while column in docs.columns:
        column += "_"
    a = F.col(column)
    kept = docs.withColumn(column, _verdict(docs["text"])).where(
        ~_base_failed(a) & (a["n_lost_words"] <= MAX_LOST_SHARE * a["n_words"]))
    lines = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(a["removed_lines"], i))
    cleaned = kept.withColumn("text", F.when(F.size(a["removed_lines"]) == 0, F.col("text"))
                              .otherwise(F.array_join(lines, "\n")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*(F.col(f"`{c}`") for c in docs.columns))
