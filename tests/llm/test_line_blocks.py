"""Source code and tables come through line cleaning in one piece."""

from __future__ import annotations

import ast
import inspect
import json
import textwrap

from contrail.llm import line_rules

PROSE = ("The river rose over the old bridge before the farmers had moved their sheep to the hill.\n"
         "Nobody in the village could remember such a spring, and most of them blamed the new dam.\n")


def _cleaned(text: str) -> tuple[str, bool]:
    """What the line rules leave, and whether the document loses too much."""
    n_words, *_, lost, removed = line_rules.assess_text(text)
    gone = set(removed)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone), lost > line_rules.MAX_LOST_SHARE * n_words


def test_source_files_still_parse():
    kept = 0
    for module in (ast, inspect, json, textwrap, line_rules, json.decoder, json.encoder):
        text, rejected = _cleaned(inspect.getsource(module))
        assert not rejected
        ast.parse(text)
        kept += 1
    assert kept == 7


def test_tables_stay_and_menus_go():
    rows = ["| Station | Level | Trend |", "| --- | --- | --- |"] + [f"| Gauge {i % 4} | {i} | steady |" for i in range(30)]
    page = PROSE + "\n".join(rows) + "\nHome | News | Sport | Contact\n"
    text, rejected = _cleaned(page)
    assert not rejected
    assert text == PROSE + "\n".join(rows) + "\n"


def test_code_inside_a_page_stays():
    code = "def area(w, h):\n    total = w * h\n    return total\n\nprint(area(2, 3))\nprint(area(2, 3))\nx = 1\n"
    text, rejected = _cleaned(PROSE + code + PROSE.replace("river", "brook").replace("village", "town"))
    assert code in text and not rejected


def test_a_block_that_repeats_itself_goes():
    junk = "buy(now);\n" * 200
    text, rejected = _cleaned(junk)
    assert rejected and not text.strip()
    twice = "a = 1\nb = 2\nc = a + b\nprint(c)\n"
    text, _ = _cleaned(twice + PROSE + "\n".join(f"Sentence number {i} has words of its own." for i in range(30)) + "\n" + twice)
    assert text.count("print(c)") == 1
