"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits, so that texts with
nearly the same shingles get nearly the same bits. Documents whose
fingerprints differ in few bits are linked, and links chain into groups. The
links come from a binary trie joined with itself (``trie_join``), over the
distinct fingerprints only: exact copies never meet as pairs.

Defined results: words are separated by ASCII white space and compared
without regard to the case of A-Z. A text of fewer words than a shingle has
its whole word sequence as one; a null or empty text has fingerprint zero and
is linked like any other. A group's id is its smallest non-null document id.
Repeated rows each get their result. Only the id and the text are read.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fornada.llm.texts import keep, map_texts, read_table
from fornada.llm.trie_join import close_links
from fornada.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Shingles counted at once; bounds the memory that a long text takes.
BLOCK_SHINGLES = 50_000

_KEY = "_document_key"


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: each bit is set if more than half of the shingles' hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK_SHINGLES):
        part = words[at : at + min(BLOCK_SHINGLES, count - at) + shingle_words - 1]
        columns = [part[k:] for k in range(shingle_words)] if len(part) >= shingle_words else [[b" ".join(part)]]
        hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in zip(*columns)]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, value, text_hash) of every row; value is the fingerprint as a signed integer."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, value long, text_hash long"

    def worker():
        def run(batch):
            values = [simhash(text, shingle_words) for text in batch.column("text").to_pylist()]
            return {
                "doc_id": batch.column("doc_id"),
                "value": np.array(values, np.uint64).view(np.int64),
                "text_hash": batch.column("text_hash"),
            }

        return run

    return map_texts(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), worker, schema)


def group_fingerprints(found: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(value, component_id, first_hash) of each distinct fingerprint in ``found``.

    ``component_id`` is the smallest document id of the group and
    ``first_hash`` the smallest text hash under that id.
    """
    distinct = keep(
        found.groupBy("value").agg(F.min_by(F.struct("doc_id", "text_hash"), _nulls_last()).alias("first")),
        "simhash-values",
    )
    links = keep(close_links(distinct.select("value"), max_distance), "simhash-links")
    linked = links.select(F.col("src").alias("node")).union(links.select("dst"))
    labels = connected_components(linked, links)
    rooted = distinct.join(labels.withColumnRenamed("node", "value"), "value", "left").withColumn(
        "root", F.coalesce("label", "value")
    )
    groups = rooted.groupBy("root").agg(F.min_by("first", _nulls_last("first.doc_id", "first.text_hash")).alias("first"))
    return rooted.select("value", "root").join(groups, "root").select(
        "value", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("first_hash")
    )


def _nulls_last(doc_id: str = "doc_id", text_hash: str = "text_hash"):
    return F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id"), F.col(text_hash).alias("hash"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits.
    """
    found = keep(fingerprints(docs, shingle_words), "simhash")
    return found.join(group_fingerprints(found, max_distance), "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id."""
    found = keep(fingerprints(docs, shingle_words), "simhash")
    # one key for id and text: rows meet their group's first document and their own copies in one shuffle
    firsts = group_fingerprints(found, max_distance).select(
        F.xxhash64("component_id", "first_hash").alias(_KEY)
    )
    kept = docs.withColumn(_KEY, F.xxhash64("doc_id", F.xxhash64("text"))).join(firsts.distinct(), _KEY, "left_semi")
    # equal rows under one id are the same document
    return kept.dropDuplicates([_KEY]).drop(_KEY)


def simhash_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))
