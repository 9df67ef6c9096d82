"""Documents that the tests make up, odd ones among them."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, verdict string, spans string, language string"


def sentence(seed: int, words: int) -> str:
    picks = random.Random(seed)
    return " ".join("".join(picks.choices("abcdeghilmnorstuvé", k=picks.randint(2, 9))) for _ in range(words))


def texts() -> list[str | None]:
    long = sentence(1, 3000)
    base = sentence(2, 120)
    near = base.replace(base.split()[60], "changed", 1)
    shared = sentence(3, 60)
    return [
        long, base, near, base, None, "", " \n\t ", "short one", "short one", "Ünï ¢ode ▁   \x1c x",
        f"{sentence(4, 40)} {shared} {sentence(5, 30)}", f"{shared}\n{sentence(6, 50)}", "ab" * 400, "# * $ line\n" * 12,
        "Under the MIT License, or: the Apache License, Version 2.0\nSPDX-License-Identifier: (MIT OR GPL-2.0-only)",
        *(sentence(k, 30 + k) for k in range(10, 30)),
    ]


@pytest.fixture(scope="session")
def documents(spark):
    """Columns beyond the first five clash with names that operators use."""
    rows = [(k, x, "en", None if k % 5 == 0 else "host", len(x or ""), "v", "s", "l") for k, x in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark, documents):
    """With repeated rows, ids used twice, missing ids."""
    more = [(3, sentence(2, 120), None, None, None, None, None, None), (None, sentence(50, 40), "en", "host", 1, None, None, None),
            (None, None, None, None, None, None, None, None), (11, sentence(51, 45), "en", "host", 1, None, None, None)]
    return documents.unionByName(documents.where("doc_id in (5, 12, 20)")).unionByName(spark.createDataFrame(more, SCHEMA))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
