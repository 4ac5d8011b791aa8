"""Small document tables for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

ENGLISH = "the of and to in that is was for it with as his on be at by had not are but from have they which".split()
GERMAN = "der die und das nicht von sie ist des sich mit dem dass er es ein ich auf so eine auch als an nach".split()


def prose(words: list[str], count: int, seed: int) -> str:
    """Sentences of random words; equal seeds give equal texts."""
    pick = random.Random(seed)
    found = [pick.choice(words) + pick.choice(["", "", "er", "ing", "ung"]) for _ in range(count)]
    return " ".join(w.capitalize() + "" if i % 9 == 0 else w + ("." if i % 9 == 8 else "") for i, w in enumerate(found)) + "."


def table(spark, texts, langs=None, ids=None):
    """A documents table; ids count from 0 unless given."""
    rows = [
        (ids[i] if ids else i, text, langs[i] if langs else None, "made up", None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def with_clashing_columns(docs):
    """The table with extra columns named like the operators' own results."""
    from pyspark.sql import functions as F

    names = ("score", "words", "value", "key", "shard", "label", "spans", "half", "_document_key2")
    return docs.withColumns({name: F.lit("extra") for name in names})


#: Null, empty, blank, letterless, one-word, repeated and very long texts.
ODD_TEXTS = [None, "", " \n\t ", "123 !!", "word", "word", "é" * 50, "ab cd. " * 60_000, "a" * 300_000]
