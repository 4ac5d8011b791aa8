"""Near-duplicate embeddings: vectors whose cosine reaches a bound, and the groups they form.

Candidates come from lattice cells (``lattice_cells``); a link counts only once
the cosine itself is checked, in double precision.

1. Equal vectors become one, with their number.
2. In every shared cell, each vector is compared with the cell's first one. That
   costs one comparison a vector, and joins most of a large group.
3. Where a cell still holds vectors of different groups, those outside its main
   group are compared with all.
4. All links of a vector lie within its group, so they are counted there. Vectors
   within half the allowed angle of a large group's mean are all linked with each
   other, which needs no comparison; the others are compared with the whole group.

Comparisons run in blocks of bounded size and return counts or groups, never
pairs, so a group may be of any size.

Defined results: a vector that is null, empty, zero or holds null or non-finite
entries links with nothing. A group's id is its smallest non-null vector id.
Repeated rows are vectors like others. Vectors of different lengths raise an
error. Only the id and the vector are read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fornada.llm.lattice_cells import CellFinder, Tables
from fornada.llm.texts import keep, map_texts, read_table
from fornada.llm.vectors import is_finite, matrix
from fornada.operators.graph import connected_components

MIN_COSINE = 0.95
#: Vectors on either side of one block of comparisons.
BLOCK = 2000


def _unit(column: pa.Array) -> np.ndarray:
    rows = matrix(column)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares then neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vectors, rows): each different vector as a ``node``, and the node of every row."""
    usable = is_finite("embedding") & F.coalesce(F.exists("embedding", lambda c: c != 0), F.lit(False))
    # two independent hashes stand for the vector
    keyed = embeddings.select(
        "vec_id", F.when(usable, F.col("embedding")).alias("vector"), F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b")
    )
    found = keyed.filter(F.col("vector").isNotNull()).groupBy("a", "b").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")
    )
    vectors = keep(found.withColumn("node", F.monotonically_increasing_id()), "vectors")
    nodes = vectors.select("node", "a", "b", F.lit(True).alias("linkable"))
    rows = keyed.withColumn("linkable", F.col("vector").isNotNull()).join(nodes, ["a", "b", "linkable"], "left")
    return vectors.drop("a", "b"), rows.select("vec_id", "node")


def shared_cells(vectors: DataFrame, tables: Tables) -> DataFrame:
    """(cell, node, leader) of every cell that some vector shares with another."""

    def worker():
        finder = None

        def run(batch: pa.RecordBatch) -> dict:
            nonlocal finder
            unit = _unit(batch.column("vector"))
            finder = finder or CellFinder(unit.shape[1], tables)
            cells = finder.cells(unit)
            each = cells.shape[1] * cells.shape[2]
            home = np.zeros(cells.shape, bool)
            home[:, :, 0] = True
            return {"cell": cells.ravel(), "node": np.repeat(batch.column("node").to_numpy(), each), "home": home.ravel()}

        return run

    entries = keep(map_texts(vectors.select("node", "vector"), worker, "cell long, node long, home boolean"), "cells")
    shared = entries.groupBy("cell").agg(
        F.count(F.lit(1)).alias("size"), F.bool_or("home").alias("home"), F.min("node").alias("leader")
    ).filter("size > 1 AND home")
    return keep(entries.drop("home").join(shared.drop("home"), "cell"), "shared-cells")


def _star_links(members: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """(src, dst): vectors linked with the first one of a cell."""
    pairs = members.filter("node != leader").select("node", "leader").distinct()
    one = pairs.join(vectors.select("node", F.col("vector").alias("left")), "node")
    both = one.join(vectors.select(F.col("node").alias("leader"), F.col("vector").alias("right")), "leader")

    def worker():
        def run(batch: pa.RecordBatch) -> dict:
            cosine = (_unit(batch.column("left")) * _unit(batch.column("right"))).sum(axis=1)
            linked = pa.array(cosine >= min_cosine)
            return {"src": batch.column("node").filter(linked), "dst": batch.column("leader").filter(linked)}

        return run

    return map_texts(both.select("node", "leader", "left", "right"), worker, "src long, dst long")


def _blocks(members: DataFrame, vectors: DataFrame, block: int) -> DataFrame:
    """``members`` (key, node, label, rest) dealt into blocks that compare the rest with all members.

    A row may stand on both sides: ``side`` is true where it is compared, false
    where it is compared with.
    """
    sizes = members.groupBy(F.col("key").alias("size_key")).agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("all_blocks"),
        F.ceil(F.count_if("rest") / block).cast("int").alias("rest_blocks"),
    ).filter("rest_blocks > 0")
    sized = members.join(sizes, F.col("key") == F.col("size_key")).join(vectors.select("node", "copies", "vector"), "node")

    def place(blocks: str):
        return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    columns = ["key", "node", "label", "rest", "copies", "vector"]
    with_all = sized.select(*columns, F.lit(False).alias("side"), place("all_blocks").alias("i"), every("rest_blocks").alias("j"))
    compared = sized.filter("rest").select(*columns, F.lit(True).alias("side"), place("rest_blocks").alias("j"), every("all_blocks").alias("i"))
    return with_all.unionByName(compared)


def _compared(table: pa.Table, min_cosine: float):
    """(compared rows, rows compared with, which of them are linked)."""
    side = table.column("side").combine_chunks()
    left, right = table.filter(side), table.filter(pc.invert(side))
    if not (left.num_rows and right.num_rows):
        return left, right, np.zeros((left.num_rows, right.num_rows), bool)
    linked = _unit(left.column("vector").combine_chunks()) @ _unit(right.column("vector").combine_chunks()).T >= min_cosine
    linked &= left.column("node").to_numpy()[:, None] != right.column("node").to_numpy()
    return left, right, linked


def _joining_links(members: DataFrame, vectors: DataFrame, min_cosine: float, block: int) -> DataFrame:
    """(src, dst): labels that a link joins, as few as connect them within each block."""

    def join(table: pa.Table) -> pa.Table:
        left, right, linked = _compared(table, min_cosine)
        a, b = np.nonzero(linked)
        pairs = np.stack([left.column("label").to_numpy()[a], right.column("label").to_numpy()[b]], axis=1)
        root: dict[int, int] = {}

        def find(x: int) -> int:
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        for one, other in np.unique(pairs, axis=0).tolist():
            root[find(one)] = find(other)
        joined = [(x, find(x)) for x in list(root) if find(x) != x]
        return pa.table({"src": pa.array([x for x, _ in joined], pa.int64()), "dst": pa.array([y for _, y in joined], pa.int64())})

    return _blocks(members, vectors, block).groupBy("key", "i", "j").applyInArrow(join, "src long, dst long")


def _linked_copies(members: DataFrame, vectors: DataFrame, min_cosine: float, block: int) -> DataFrame:
    """(node, links) of comparisons: rows of the rest with all, and the others with the rest."""

    def count(table: pa.Table) -> pa.Table:
        left, right, linked = _compared(table, min_cosine)
        near = ~right.column("rest").to_numpy()
        nodes = np.concatenate([left.column("node").to_numpy(), right.column("node").to_numpy()[near]])
        links = np.concatenate([linked @ right.column("copies").to_numpy(), left.column("copies").to_numpy() @ linked[:, near]])
        return pa.table({"node": nodes, "links": links})

    found = _blocks(members, vectors, block).groupBy("key", "i", "j").applyInArrow(count, "node long, links long")
    return found.groupBy("node").agg(F.sum("links").alias("links"))


def _near_mean(groups: DataFrame, vectors: DataFrame, min_cosine: float, block: int) -> DataFrame:
    """(node, near) of groups larger than a block: whether half the allowed angle separates it from the mean."""
    large = groups.groupBy("label").count().filter(F.col("count") > block).select("label")
    rows = groups.join(large, "label").join(vectors.select("node", "vector"), "node")
    entries = rows.select("label", F.posexplode("vector").alias("at", "entry"))
    means = entries.groupBy("label", "at").agg(F.avg("entry").alias("entry")).groupBy("label").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "entry"))), lambda e: e["entry"]).alias("mean")
    )
    bound = math.cos(math.acos(min_cosine) / 2) + 1e-9

    def worker():
        def run(batch: pa.RecordBatch) -> dict:
            cosine = (_unit(batch.column("vector")) * _unit(batch.column("mean"))).sum(axis=1)
            return {"node": batch.column("node"), "near": cosine >= bound}

        return run

    return map_texts(rows.join(means, "label").select("node", "vector", "mean"), worker, "node long, near boolean")


def link_groups(vectors: DataFrame, min_cosine: float, tables: Tables, block: int) -> DataFrame:
    """(node, label) of every vector that has a link; label is the group's smallest node."""
    members = shared_cells(vectors, tables)
    stars = keep(_star_links(members, vectors, min_cosine), "star-links")

    def groups(links: DataFrame) -> DataFrame:
        return connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)

    labels = groups(stars)
    # a cell of two vectors is settled by the comparison with its first
    labelled = members.filter("size > 2").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("cell").agg(F.mode("label").alias("main"), (F.min("label") != F.max("label")).alias("mixed"))
    unsettled = labelled.join(mixed.filter("mixed"), "cell").select(
        F.col("cell").alias("key"), "node", "label", (F.col("label") != F.col("main")).alias("rest")
    )
    joining = keep(_joining_links(keep(unsettled, "unsettled-cells"), vectors, min_cosine, block), "joining-links")
    return groups(stars.unionByName(joining)) if joining.limit(1).count() else labels


def near_duplicates(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, tables: Tables = Tables(), block: int = BLOCK
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``embeddings`` (vec_id, embedding).

    ``kept`` marks one row of each group: the one with the smallest id.
    """
    vectors, rows = distinct_vectors(embeddings)
    groups = keep(link_groups(vectors, min_cosine, tables, block), "vector-groups")
    near = groups.join(_near_mean(groups, vectors, min_cosine, block), "node", "left").withColumn(
        "rest", ~F.coalesce("near", F.lit(False))
    )
    members = keep(near.select(F.col("label").alias("key"), "node", "label", "rest"), "group-members")
    compared = _linked_copies(members, vectors, min_cosine, block)
    weights = vectors.select("node", "copies", "first_id")
    whole = members.join(weights, "node").groupBy("label").agg(
        F.sum(F.when(~F.col("rest"), F.col("copies")).otherwise(0)).alias("near_copies"), F.min("first_id").alias("component_id")
    )
    linked = members.join(whole, "label").join(compared, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.when(F.col("rest"), 0).otherwise(F.col("near_copies"))).alias("links"), "rest"
    )
    # near_copies holds the vector's own copies as well
    known = weights.join(linked, "node", "left").select(
        "node",
        (F.coalesce("links", F.lit(0)) + F.when(F.coalesce("rest", F.lit(True)), F.col("copies")).otherwise(0) - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    return rows.join(known, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
