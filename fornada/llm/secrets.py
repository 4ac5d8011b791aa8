"""Secrets in texts: clear credentials, and weak parts that only count together.

Some strings are secrets on sight: an assignment to ``password`` or ``token``,
a cloud access key id, a long hexadecimal key. Others are weak: a user name, a
random-looking string or a server address alone means nothing, but together
they open a door. So all parts of a text are joined by their intervals: parts
no more than ``REACH`` characters apart share a scope. A scope's weak parts are
reported only if it has a secret as well as something to use it with, an
identifier or an endpoint.

Everything is a column expression on the row itself: no shuffle, no Python.

Defined results: a null text counts as empty and has no spans. Positions count
characters, ends are exclusive. Spans of one kind never overlap. Repeated rows
get equal results. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fornada.llm.columns import let, running
from fornada.llm.texts import read_table

#: Most characters between neighbouring parts of one scope.
REACH = 200

SECRET, IDENTIFIER, ENDPOINT = "secret", "identifier", "endpoint"


@dataclass(frozen=True)
class Part:
    """A kind of credential part: how it looks, what it serves for, and whether it counts alone."""

    kind: str
    pattern: str
    role: str
    #: Pattern that a match must also have, if any.
    needs: str = ""
    clear: bool = True


_LINK = r"""(?<![A-Za-z])[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+"""

#: In the order in which spans with the same start are listed.
PARTS = (
    Part(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        SECRET,
        # the value has six characters or more
        needs=r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$""",
    ),
    Part("access", "AKIA[A-Z0-9]{16,}", IDENTIFIER),
    Part("hex", "[0-9a-f]{24,}", SECRET),
    Part(
        "identifier",
        r"""(?i:access_?key_?id|client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
        IDENTIFIER,
        clear=False,
    ),
    Part(
        "secret",
        # links are passed over whole: a long path is no secret
        rf"{_LINK}|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{32,}}={{0,2}}",
        SECRET,
        needs=r"^(?!.*://)(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
        clear=False,
    ),
    Part("endpoint", _LINK, ENDPOINT, clear=False),
)
CLEAR = tuple(part.kind for part in PARTS if part.clear)

_SPAN = "struct<start:int,rank:int,end:int>"


def located(text: Column, part: Part, rank: int) -> Column:
    """Spans (start, rank, end) of a part's matches, left to right.

    The text between matches and the matches themselves add up to positions.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def spans(gaps: Column) -> Column:
        """Spans of all matches, from the text between them and their own lengths."""
        lengths = F.zip_with(
            F.transform(gaps, F.length),
            F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0)),
            lambda gap, match: F.struct(
                gap.alias("gap"), F.length(match).alias("length"), (match.rlike(part.needs) if part.needs else F.lit(True)).alias("fits")
            ),
        )
        # there is one gap more than matches
        matches = F.filter(lengths, lambda m: m["length"].isNotNull())

        def step(before: Column, match: Column) -> Column:
            start = before["end"] + match["gap"]
            return F.struct(start.alias("start"), F.when(match["fits"], rank).otherwise(-1).alias("rank"), (start + match["length"]).alias("end"))

        begin = F.struct(F.lit(0).alias("start"), F.lit(0).alias("rank"), F.lit(0).alias("end"))
        return F.filter(running(matches, begin, step, _SPAN), lambda span: span["rank"] >= 0)

    return F.when(text.rlike(part.pattern), let(F.split(text, part.pattern), spans)).otherwise(none)


def _has_role(scope: Column, *roles: str) -> Column:
    ranks = [rank for rank, part in enumerate(PARTS) if part.role in roles]
    return F.exists(scope, lambda span: span["rank"].isin(ranks))


def linked_parts(spans: Column) -> Column:
    """Of spans in text order, those whose scope has a secret and something to use it with."""

    def furthest(s: Column) -> Column:
        """The furthest end up to each span; a long link may hold shorter parts."""
        return running(F.transform(s, lambda span: span["end"]), F.lit(0), lambda end, own: F.greatest(end, own), "int")

    def openings(s: Column) -> Column:
        """Indexes of the spans that begin a scope."""
        return let(
            furthest(s),
            lambda ends: F.filter(
                F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i)["start"] - F.get(ends, i - 1) > REACH)
            ),
        )

    def scopes(s: Column) -> Column:
        return let(
            openings(s),
            lambda first: F.transform(
                first, lambda at, n: F.slice(s, at + 1, F.coalesce(F.get(first, n + 1), F.size(s)) - at)
            ),
        )

    useful = let(
        spans,
        lambda s: F.flatten(
            F.filter(scopes(s), lambda scope: _has_role(scope, SECRET) & _has_role(scope, IDENTIFIER, ENDPOINT))
        ),
    )
    return F.when(F.size(spans) > 1, useful).otherwise(F.array().cast(f"array<{_SPAN}>"))


def write_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(part.kind) for part in PARTS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, clear, found) of every row: spans of the clear credentials, and all reported spans."""
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", *[located(text, part, rank).alias(part.kind) for rank, part in enumerate(PARTS)])
    joined = parts.select(
        "doc_id",
        F.sort_array(F.concat(*CLEAR)).alias("clear"),
        F.sort_array(F.concat(*[part.kind for part in PARTS])).alias("parts"),
    )
    weak_ranks = [rank for rank, part in enumerate(PARTS) if not part.clear]
    weak = F.when(
        F.size("parts") > F.size("clear"),
        F.filter(linked_parts(F.col("parts")), lambda span: span["rank"].isin(weak_ranks)),
    ).otherwise(F.array().cast(f"array<{_SPAN}>"))
    return joined.select("doc_id", "clear", F.sort_array(F.concat("clear", weak)).alias("found"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the clear ones, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    ranks = F.transform("clear", lambda span: span["rank"])
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(CLEAR)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(write_spans(F.col("clear")), 256).alias("base_sha256"),
        write_spans(F.col("found")).alias("spans"),
    )
