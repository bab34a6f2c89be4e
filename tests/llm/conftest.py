"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents():
    """Build a documents table from texts; an extra column carries a name that results use."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("source", T.StringType()), T.StructField("lang", T.StringType()),
                           T.StructField("score", T.StringType()), T.StructField("size", T.StringType())])

    def build(spark, texts, sources=None, langs=None):
        sources, langs = sources or [None] * len(texts), langs or [None] * len(texts)
        return spark.createDataFrame([(i, t, s, g, "x", "y") for i, (t, s, g) in enumerate(zip(texts, sources, langs))], schema)
    return build


@pytest.fixture(scope="session")
def invented_texts():
    """Made-up texts: near copies with a few changed words, exact copies and odd ones."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "One", "two words", "x " * 5000]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.randint(30, 200))]
        for changes in (0, 0, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy).title() if changes == 1 else "\n".join(copy))
    return texts
