"""Random strings of every alphabet are found, names are not, and fixed patterns equal a plain search."""

from __future__ import annotations

import os
import random
import re
import string
import time

import pytest

from contrail.llm import secret_scan

ENCODING = secret_scan._encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("alphabet", [string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase + "234567",
                                      string.ascii_letters + string.digits + "-_"])
@pytest.mark.parametrize("length", [20, 32, 48])
def test_random_strings_are_found(alphabet, length):
    rng = random.Random(length)  # made-up keys
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    assert sum(secret_scan.is_random(k, ENCODING) for k in keys) >= 0.95 * len(keys)


@pytest.mark.parametrize("name", [
    "get_user_name_by_identifier", "AbstractSingletonProxyFactory", "HAVE_GETHOSTBYNAME_R_6_ARG", "lib/python3/site-packages/numpy",
    "donaudampfschifffahrtsgesellschaft", "anticonstitutionnellement", "test-multibyte-w32-sse2", "=" * 40, "2024-01-02/2024-03-04",
    "123e4567-e89b-12d3-a456-426614174000", "DA39A3EE5E6B4B0D3255BFEF95601890AFD80709"])
def test_names_and_digests_are_not(name):
    assert not secret_scan.is_random(name, ENCODING)


def test_fixed_patterns_equal_a_plain_search():
    rng = random.Random(4)  # all made up
    pieces = ["password=", "Secret : ", "api_key=", "APIKEY:'", "abc", "hunter22", "AKIA", "ABCDEF0123456789", "0123456789abcdef",
              " ", "\n", "é", "/", "token", "=", "x" * 30, "9f" * 15]
    for _ in range(400):
        text = "".join(rng.choices(pieces, k=30))
        want = [(m.start(), 0, m.end()) for m in re.finditer(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = secret_scan.find_secrets(text, ENCODING)
        assert [s for s in found if s[1] < 3] == sorted(want)
        assert not any(a < end and start < b for start, kind, end in found if kind == 3 for a, _, b in want)


def test_time_grows_with_the_text():
    line = "0123456789abcdef" * 2 + " password=hunter22 "
    seconds = []
    for copies in (5_000, 40_000):
        start = time.perf_counter()
        assert len(secret_scan.find_secrets(line * copies, ENCODING)) == 2 * copies
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 25 * seconds[0] + 0.5
