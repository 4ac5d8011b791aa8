"""Speaker roles of transcripts by a hidden Markov model, and turns in one format.

Transcripts name their speakers in many ways, or for some turns not at all. The
hidden states of the model are the roles; a turn shows a speaker marker, if it
has one, and features of its lines. How roles follow each other, and which
features they show, is counted in the turns whose role is known. The most
likely roles of a whole conversation are found by the Viterbi algorithm, and
each turn is then written in the same canonical form.

A conversation of any length is decoded in chunks. A chunk's best scores from
each entry to each exit state sum it up; once the states between chunks are
chosen from these, every chunk is decoded by itself. The result is that of one
run over the whole conversation.

Defined results: a turn whose role is known stays as it is. In any other, a marker
that starts a line begins a new turn there and is removed. Marks like those of the
canonical form, where a text has them itself, are written with a backslash. A null text is an empty turn. Turns are ordered by ``turn``,
nulls first; turns with equal numbers by text. Exact repeated rows are decoded
as one turn, which is written as often as it occurred. Without any known role, all
roles are equally likely at first. Only ``conv_id``, ``turn``, ``role`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fornada.llm.texts import keep, read_table

ROLES = ("system", "user", "assistant")
#: Names that transcripts give the roles.
MARKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "prompt"),
    "assistant": ("assistant", "ai", "bot", "model", "agent", "answer"),
}
#: How often a marker is right.
MARKER_TRUST = 0.999
#: Turn numbers that one chunk of a conversation spans.
CHUNK_TURNS = 4_096
#: Turns that one task's group of chunks holds on average.
GROUP_TURNS = 20_000

_NAMES = "|".join(name for names in MARKERS.values() for name in names)
#: A marker at the start of a line: "User:", "### Assistant:", "<|system|>", "[Bot]".
MARKER = rf"(?i)^[\s*#]*(?:({_NAMES})[\s*]*:|<\|({_NAMES})\|>|\[({_NAMES})\])[\s*]*"
_FEATURES = 16


def marked_role(name: Column) -> Column:
    """Position in ``ROLES`` of the role that a name stands for, or null."""
    name = F.lower(F.trim(name))
    return F.coalesce(*[F.when(name.isin(*MARKERS[role]), F.lit(i)) for i, role in enumerate(ROLES)])


def line_features(text: Column) -> Column:
    """One of 16 codes: length of the turn, whether it asks, and whether it lists or quotes code."""
    length = F.length(text)
    size = F.when(length < 40, 0).when(length < 160, 1).when(length < 640, 2).otherwise(3)
    asks = text.contains("?").cast("int")
    lists = text.rlike(r"(?m)^\s*(?:[-*•]|\d+[.)]|```)").cast("int")
    return size * 4 + asks * 2 + lists


def split_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, part, marker, feature, text, copies): one row for each turn that a row's text holds.

    Equal rows are counted in ``copies``.
    """
    text = F.coalesce("text", F.lit(""))
    counted = conversations.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    known = marked_role(F.col("role"))
    at_markers = F.split(text, rf"\n(?={MARKER.replace('^', '', 1)})")
    parts = counted.select(
        "conv_id", "turn", "copies", known.alias("known"),
        F.posexplode(F.when(known.isNull(), at_markers).otherwise(F.array(text))).alias("part", "text"),
    )
    found = F.coalesce(*[F.nullif(F.regexp_extract("text", MARKER, group), F.lit("")) for group in (1, 2, 3)])
    marker = F.coalesce("known", marked_role(found))
    bare = F.when(F.col("known").isNull(), F.regexp_replace("text", MARKER, "")).otherwise(F.col("text"))
    return parts.select("conv_id", "turn", "part", marker.alias("marker"), line_features(bare).alias("feature"), bare.alias("text"), "copies")


class RoleModel:
    """Log-probabilities of first roles, of the next role, and of features."""

    def __init__(self, first: np.ndarray, follows: np.ndarray, shows: np.ndarray):
        self.first, self.follows, self.shows = (
            np.log((c + 0.5) / (c + 0.5).sum(axis=-1, keepdims=True)) for c in (first, follows, shows)
        )

    def emissions(self, markers: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Log-likelihood of each turn's marker and features under each role."""
        right = np.eye(len(ROLES), dtype=bool)[np.where(markers < 0, 0, markers)]
        trust = np.where(right, np.log(MARKER_TRUST), np.log((1 - MARKER_TRUST) / (len(ROLES) - 1)))
        return self.shows[:, features].T + np.where(markers[:, None] < 0, 0.0, trust)

    def passage(self, emissions: np.ndarray) -> np.ndarray:
        """Best score of a chunk from each role before it (last row: no turn before) to its last role."""
        score = np.vstack([self.follows, self.first]) + emissions[0]
        for seen in emissions[1:]:
            score = (score[:, :, None] + self.follows).max(axis=1) + seen
        return score

    def decode(self, emissions: np.ndarray, before: int = len(ROLES), last: int = -1) -> np.ndarray:
        """Most likely roles of a chunk, given the role before it and, if not negative, its last role."""
        score = np.vstack([self.follows, self.first])[before] + emissions[0]
        back = np.zeros(emissions.shape, int)
        for i, seen in enumerate(emissions[1:], 1):
            ways = score[:, None] + self.follows
            back[i] = ways.argmax(axis=0)
            score = ways.max(axis=0) + seen
        roles = np.empty(len(emissions), int)
        roles[-1] = score.argmax() if last < 0 else last
        for i in range(len(emissions) - 1, 0, -1):
            roles[i - 1] = back[i, roles[i]]
        return roles


def fit_roles(turns: DataFrame) -> RoleModel:
    """Count over all turns with a marker how roles begin, follow each other and show."""
    size = len(ROLES)
    first, follows, shows = np.zeros(size), np.zeros((size, size)), np.zeros((size, _FEATURES))
    known = turns.filter("marker is not null")
    for row in known.groupBy("marker", "feature").count().collect():
        shows[row.marker, row.feature] = row["count"]
    starts = known.filter((F.col("part") == 0) & (F.coalesce("turn", F.lit(0)) == 0))
    for row in starts.groupBy("marker").count().collect():
        first[row.marker] = row["count"]
    # one marker for each turn number, so that copies do not multiply in the join
    each = known.filter("part = 0").groupBy("conv_id", "turn").agg(F.min("marker").alias("marker"))
    next_ = each.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("marker").alias("next"))
    for row in each.join(next_, ["conv_id", "turn"]).groupBy("marker", "next").count().collect():
        follows[row.marker, row.next] = row["count"]
    return RoleModel(first, follows, shows)


def _by_group(function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> Callable[[pa.Table], pa.Table]:
    """``function`` on whole numbers that stay whole beside nulls, so that large ids come back unchanged."""
    whole = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}
    target = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(table: pa.Table) -> pa.Table:
        found = function(table.to_pandas(types_mapper=whole.get))
        return pa.Table.from_pandas(found[target.names], target, preserve_index=False).replace_schema_metadata(None)

    return run


def _chunks(group: pd.DataFrame):
    """(rows in order) of each conversation's chunk in the group."""
    ordered = group.sort_values(["turn", "part", "text"], na_position="first", kind="stable")
    return ordered.groupby(["conv_id", "chunk"], sort=False, dropna=False)


def _emissions(model: RoleModel, rows: pd.DataFrame) -> np.ndarray:
    return model.emissions(rows["marker"].fillna(-1).to_numpy(int), rows["feature"].to_numpy(int))


def _states_between(model: RoleModel, grouped: DataFrame, kind: str) -> DataFrame:
    """(conv_id, chunk, before, last): the roles around each chunk of the conversations in ``grouped``."""
    schema = f"conv_id {kind}, chunk long, score array<double>"

    def sum_up(group: pd.DataFrame) -> pd.DataFrame:
        rows = [(*key, model.passage(_emissions(model, part)).ravel()) for key, part in _chunks(group)]
        return pd.DataFrame(rows, columns=["conv_id", "chunk", "score"])

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        best, back = None, []
        for score in group["score"]:
            score = np.reshape(score, (len(ROLES) + 1, len(ROLES)))
            ways = score[-1:] if best is None else best[:, None] + score[:-1]
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0)
        last = [int(best.argmax())]
        for choice in back[:0:-1]:
            last.append(int(choice[last[-1]]))
        last.reverse()
        return group[["conv_id", "chunk"]].assign(before=[len(ROLES), *last[:-1]], last=last)

    sums = grouped.groupBy("group").applyInArrow(_by_group(sum_up, schema), schema)
    around = f"conv_id {kind}, chunk long, before int, last int"
    return sums.groupBy("conv_id").applyInArrow(_by_group(choose, around), around)


def recover_roles(turns: DataFrame, model: RoleModel) -> DataFrame:
    """(conv_id, turn, part, role, text, copies) of every turn, with its most likely role."""
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema.fields}
    chunked = turns.withColumn("chunk", F.floor(F.coalesce("turn", F.lit(0)) / CHUNK_TURNS))
    groups = max(1, -(-turns.count() // GROUP_TURNS))
    grouped = chunked.withColumn("group", F.pmod(F.xxhash64("conv_id", "chunk"), F.lit(groups)))
    long = chunked.groupBy("conv_id").agg(F.countDistinct("chunk").alias("chunks")).filter("chunks > 1")
    if long.limit(1).count():
        parts = grouped.join(long.select("conv_id"), "conv_id", "left_semi")
        between = keep(_states_between(model, parts, kinds["conv_id"]), "turn-states")
        grouped = grouped.join(between, ["conv_id", "chunk"], "left")
    else:
        grouped = grouped.withColumns({"before": F.lit(None).cast("int"), "last": F.lit(None).cast("int")})

    def decode(group: pd.DataFrame) -> pd.DataFrame:
        done = []
        for _, rows in _chunks(group):
            before, last = rows["before"].iloc[0], rows["last"].iloc[0]
            around = () if pd.isna(before) else (int(before), int(last))
            roles = model.decode(_emissions(model, rows), *around)
            done.append(rows[["conv_id", "turn", "part", "text", "copies"]].assign(role=[ROLES[r] for r in roles]))
        return pd.concat(done)

    schema = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, part int, role string, text string, copies long"
    return grouped.groupBy("group").applyInArrow(_by_group(decode, schema), schema)


def render(turns: DataFrame) -> DataFrame:
    """``turns`` with ``rendered``, the canonical form; a conversation is its turns' forms in order.

    Each turn is written as often as its ``copies`` say.
    """
    written = turns.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies")
    own = F.replace(F.trim("text"), F.lit("<|"), F.lit("<\\|"))
    return written.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), own, F.lit("\n<|end|>\n")))


def transcripts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role and canonical form of every turn of the conversations."""
    turns = keep(split_turns(read_table(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text")), "turns")
    return render(recover_roles(turns, fit_roles(turns))).drop("text")
