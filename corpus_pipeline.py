"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame; all but the last return documents with the columns
they were given. ``run`` writes each stage's result as Parquet under the shared
checkpoint folder and reads it again as the next stage's input, so a lost
executor or a restart never reaches back beyond one stage.

Every stage accepts an empty table, null and very long texts and repeated
rows; what it does with them is stated in its operator's module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fornada.llm import decontaminate, language_id, packing, pii, simhash_dedup
from fornada.llm.texts import keep, read_table
from fornada.llm.tokens import tokenizer_file


def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the others go."""
    return language_id.keep_identified(docs, language_id.sample_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_first_of_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"))


def personal_data_masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii.mask_personal_data(docs, pii.fit_field(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place in token sequences of equal length."""
    return packing.pack(keep(packing.cut_pieces(docs, tokenizer_file()), "pieces"))


STAGES = [
    ("language identification", identified_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data masking", personal_data_masked),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
