"""Synthetic test texts and reference implementations of lowercasing and word splitting."""

import re
import string
from random import Random

from hypothesis import settings
from hypothesis import strategies as st

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

_SYLLABLES = {
    "en": "th er on an ing wh ly ed ea st".split(),
    "de": "sch ung ein ü keit ver zu pf ß ge".split(),
    "ru": "ов на ст по ть ни же ко ра ы".split(),
}
_FRAGMENTS = [
    *"the ing A É é é ß İ Σ 7 42 's ' . , !! | _ ▁ <s> <|endoftext|> 東京 🙂 ".split(),
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
    ],
]

mixed_texts = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=40
).map("".join)
deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def make_prose(seed, n_words, language="en"):
    rng = Random(seed)
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "A",
    "É",
    "é",
    "12 345 !",
    "no\xa0break spaces\x00 🙂 東京",
    "  two\n\nlines \n",
    "x" * 50_000,
    "again " * 3000,
    make_prose(0, 200_000),
]
# The texts above, plus min/max BIGINT IDs, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (2**63 - 1, "the last of all"),
    (-(2**63), "The last of all"),
    *[(100, make_prose(1, 60))] * 2,
    (101, make_prose(2, 60)),
    (101, make_prose(3, 60)),
    (None, make_prose(4, 60)),
    (None, "a"),
]


def lower_ascii(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
