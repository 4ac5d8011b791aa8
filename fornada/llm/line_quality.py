"""Line-first cleaning: drop bad lines, then the documents that lose too much.

Web text mixes prose with menus, notices and noise. Each line is judged on its
own: prose ends in a punctuation mark, a menu is a row of separated labels, a
notice has stock phrases, noise is full of symbols or capitals. Lines that fail
go, and so does a document of which too little is left. Before that, documents
with hardly any words or with mostly repeated ones fail outright.

Everything is a column expression on the row itself: no shuffle, no Python.

Defined results: a null text counts as empty; an empty text has no words and
fails. Repeated rows get equal results. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fornada.llm.columns import NOT_SPACE, count_characters, let, words_of
from fornada.llm.texts import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
#: Largest share of words in repeated windows.
MAX_REPEATED = 0.20
WINDOW_WORDS = 5
#: Largest share of a document's characters that its failing lines may hold.
MAX_LOST = 0.5
#: Symbols, and capitals among letters, that a line of prose stays below.
MAX_SYMBOLS, MAX_CAPITALS = 0.1, 0.6

#: Separators between the labels of a menu; a line with three or more is one.
MENU = r"(?:\s[|>»•·/]\s.*){3}"
#: Stock phrases of notices around a text.
BOILERPLATE = "|".join((
    "all rights reserved",
    "terms of (?:use|service)",
    "privacy policy",
    "cookie policy",
    "we use cookies",
    "enable javascript",
    "licensed under",
    "public license",
    "sign up for our newsletter",
    "click here to",
))
#: A line of prose ends in a punctuation mark, or was cut off after several sentences.
PROSE = r"""[.!?:;…。！？]["'”’»)\]*]*\s*$|(?:[.!?]\s.*){2}"""


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur twice or more."""

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW_WORDS
        window = F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]),
        )
        return F.when(last >= 0, window).otherwise(F.array().cast("array<bigint>"))

    def covered(found: Column) -> Column:
        """Words covered by the windows that have an equal one: equal windows are neighbours once sorted."""
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ordered,
            lambda s: F.filter(
                s,
                lambda w, n: F.coalesce(w["h"] == F.get(s, n - 1)["h"], F.lit(False))
                | F.coalesce(w["h"] == F.get(s, n + 1)["h"], F.lit(False)),
            ),
        )
        start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda w: w["i"])),
            start,
            lambda a, i: F.struct(
                i.alias("last"), (a["total"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("total")
            ),
            lambda a: a["total"],
        )

    return let(
        let(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            covered(found)
        ),
    )


def is_prose(line: Column) -> Column:
    """Whether a line passes the punctuation, menu, notice, symbol and capitals rules."""
    letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace(line, r"\P{Lu}+", ""))
    return (
        line.rlike(PROSE)
        & ~line.rlike(MENU)
        & ~line.rlike(f"(?i){BOILERPLATE}")
        & (count_characters(line, SYMBOLS) <= MAX_SYMBOLS * F.length(line))
        & (capitals <= MAX_CAPITALS * letters)
    )


def clean(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's figures, ``clean_text`` without failing lines, and the verdict ``kept``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    first = docs.select(
        "doc_id",
        words_of(text).alias("words"),
        lines.alias("lines"),
        F.filter(lines, is_prose).alias("prose"),
        count_characters(text, SYMBOLS).alias("n_symbols"),
    )
    figures = first.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array_join("prose", "\n").alias("clean_text"),
        F.length(F.array_join("lines", "\n")).alias("line_chars"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))
    whole = F.length("clean_text") >= (1 - MAX_LOST) * F.col("line_chars")
    return figures.withColumn("base_failed", failed).withColumn("kept", ~failed & whole).drop("line_chars")


def line_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    return clean(read_table(spark, tables_dir, "documents", "doc_id", "text")).drop("clean_text")
