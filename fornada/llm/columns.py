"""Column expressions shared by the operators that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, which separates words.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    Inside a lambda function Spark computes an outer expression again for each
    array element; a bound value is only looked up.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The text's words, separated by ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def count_characters(text: Column, characters: str) -> Column:
    """How many of the characters of a regular-expression class the text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def running(items: Column, begin: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The state after each item, where ``step`` takes the state before and the item.

    ``kind`` is the state's type. An array is copied whenever it grows, so states
    are gathered in blocks, about as many as a block has items.
    """
    none = F.array().cast(f"array<{kind}>")

    def add(done: Column, item: Column) -> Column:
        return let(
            step(done["state"], item), lambda state: F.struct(state.alias("state"), F.array_append(done["states"], state).alias("states"))
        )

    def add_block(done: Column, block: Column) -> Column:
        inside = F.aggregate(block, F.struct(done["state"].alias("state"), none.alias("states")), add)
        return let(
            inside, lambda d: F.struct(d["state"].alias("state"), F.array_append(done["states"], d["states"]).alias("states"))
        )

    def blocks(all_items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_items))).cast("int")
        return let(size, lambda n: F.transform(F.sequence(F.lit(1), F.size(all_items), n), lambda at: F.slice(all_items, at, n)))

    start = F.struct(begin.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("states"))
    every = let(items, lambda i: F.aggregate(blocks(i), start, add_block, lambda d: F.flatten(d["states"])))
    return F.when(F.size(items) > 0, every).otherwise(none)
