"""Shared helpers of the corpus tests; all texts are made up for the tests."""

from __future__ import annotations

import pytest

from ipwarden.llm.jobs import tokenizer_json as read_tokenizer

WORDS = "the of and a in river stone walks quietly under old bridges while rain falls on green hills".split()


def prose(seed: int, n: int) -> str:
    import random

    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", ".", ","]) for _ in range(n))


#: Nulls, white space, control characters, one very long text, repeated rows.
ODD_TEXTS = [
    None, "", "   ", "\n\n", "a", " a", "a ", "a  b\tc", "x" * 30_000, "a b " * 4_000, "漢字かな 交じり文",
    "é à ñ ß", "same text twice", "same text twice", "\x00 \x1c \x85 \u00a0 end", "<|endoftext|> x<|endoftext|>",
]


@pytest.fixture(scope="session")
def tokenizer_json() -> str:
    return read_tokenizer()


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "kept", 1)
            for i, t in enumerate([*ODD_TEXTS, *(prose(i, 60) for i in range(40))])]
    # the last two columns share names with results of several operators
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, failures string, n_tokens long").cache()
