"""Language identification by compression.

For each language a few sampled documents form a raw-content zstandard
dictionary. A text is compressed with every dictionary, block by block, and
takes the language whose dictionary saves most: text in the same language
repeats its words and endings. The runner-up's distance is the margin; a
text whose margin is narrow is rejected, since no dictionary really fits.

Defined results: a null text, or one without a letter, is ``und`` with score
0 and is rejected. Texts that two dictionaries compress equally well take the
first language in name order and are rejected. Rows with a null ``lang`` or
``text`` teach nothing. Without any labelled row every text is ``und``.
Repeated rows get equal results; other columns are never read.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fornada.llm.texts import filter_texts, id_remainder, map_texts, read_table

#: Bytes of sample text that make one language's dictionary.
DICTIONARY_BYTES = 110_000
#: At most so many labelled documents of each language are sampled, and so many characters of each.
SAMPLED_DOCUMENTS, SAMPLED_CHARS = 200, 2_000
#: Texts are compressed in blocks, so that a long text does not become its own dictionary.
BLOCK_BYTES = 4_096
LEVEL = 6
#: Smallest share by which the best dictionary must beat the runner-up.
MIN_MARGIN = 0.002
UNKNOWN = "und"

_WORD_SIGN = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether the text has a letter; signs like ½ and Ⅷ are numbers."""
    return any(m[0].isalpha() for m in _WORD_SIGN.finditer(text))


def sample_languages(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionary content for each language of ``labelled`` (doc_id, text, lang).

    The sample is bounded: ``SAMPLED_DOCUMENTS`` documents of each language in
    the order of a hash of their id. Only ids and languages are read to choose
    them; their texts are then looked up.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.filter(F.col("lang").isNotNull())
        .select("doc_id", "lang")
        .withColumn("n", F.row_number().over(order))
        .filter(F.col("n") <= SAMPLED_DOCUMENTS)
        .select("doc_id", "lang")
        .distinct()
    )
    texts = labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select(
        "lang", F.substring("text", 1, SAMPLED_CHARS).alias("text"), F.xxhash64("doc_id").alias("n")
    ).groupBy("lang", "n").agg(F.min("text").alias("text"))  # one text of an id, however often it is repeated
    samples: dict[str, list[bytes]] = {}
    for row in sorted(texts.filter("text is not null").collect(), key=lambda r: (r.lang, r.n, r.text)):
        samples.setdefault(row.lang, []).append(row.text.lower().encode())
    return {lang: b"\n".join(parts)[:DICTIONARY_BYTES] for lang, parts in samples.items()}


class CompressionClassifier:
    """Compares how well each language's dictionary compresses a text."""

    def __init__(self, samples: dict[str, bytes]):
        self.coders = {}
        for lang in sorted(samples):
            content = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.coders[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False
            )

    def classify(self, text: str | None) -> tuple[str, float]:
        """(language, margin): the share by which it beats the runner-up."""
        if not text or not self.coders or not has_letter(text):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted(
            (sum(len(coder.compress(block)) for block in blocks), lang) for lang, coder in self.coders.items()
        )
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def identify(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every row of ``docs``; score is the margin."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"

    def worker():
        classifier = CompressionClassifier(samples)

        def run(batch):
            found = [classifier.classify(text) for text in batch.column("text").to_pylist()]
            return {
                "doc_id": batch.column("doc_id"),
                "lang_pred": [lang for lang, _ in found],
                "score": [margin for _, margin in found],
                "rejected": [lang == UNKNOWN or margin < min_margin for lang, margin in found],
            }

        return run

    return map_texts(docs.select("doc_id", "text"), worker, schema)


def keep_identified(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` without the rows whose language is rejected; all columns stay as they are."""

    def worker():
        classifier = CompressionClassifier(samples)

        def run(batch):
            found = map(classifier.classify, batch.column("text").to_pylist())
            return [lang != UNKNOWN and margin >= min_margin for lang, margin in found]

        return run

    return filter_texts(docs, worker)


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth of documents that taught nothing.
    """
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    samples = sample_languages(docs.filter(id_remainder("doc_id", 5) != 0))
    return identify(docs, samples).select(
        "doc_id",
        F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(True)).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )
