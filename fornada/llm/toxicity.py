"""Toxicity of texts by two class-conditional Kneser-Ney models.

One model reads toxic documents, the other ordinary ones, and a text is scored
by how much likelier its words are under the first. A word is predicted letter
by letter from its beginning, and the rest of a long word in one step. A word counts once for each document that has it, so
one document that repeats a word does not outweigh many. Where a class has seen little, both models back
off to the same pooled counts, and a rare word is evidence for neither. Evidence
below a floor is dropped for the same reason. The sum is divided by the text's
words, and a logistic curve, fitted on documents that the models did not see,
turns it into a probability: labelled documents are dealt into folds, and each
fold is scored by models of the others.

Defined results: a text without words scores as one without evidence. Null or
repeated labels: a document is toxic if any of its labels says so, and rows
without a label teach nothing. Without labels of both classes every score is 0.
Repeated rows get equal results. Only ids, texts and labels are read.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fornada.llm.texts import id_remainder, keep, map_texts, read_table

#: Up to so many labels, and entries of evidence, are broadcast; more of them are joined by a shuffle.
BROADCAST_LABELS, BROADCAST_ENTRIES = 1_000_000, 300_000
#: Letters of a word that are predicted singly; the rest of it is one step.
SINGLE_LETTERS = 12
#: First letters by which words are dealt to tasks when their beginnings are counted.
START_LETTERS = 6
#: Words in documents that must share a beginning before it counts on its own.
MIN_WORDS = 8
#: Kneser-Ney discount, and the weight of the pooled counts.
DISCOUNT, POOLED = 0.75, 20.0
#: Words whose log-likelihoods differ by less are no evidence.
EVIDENCE_FLOOR = 1.5
#: Folds, and about how many documents, used to fit the logistic curve.
FOLDS, CURVE_DOCUMENTS = 4, 20_000
#: (fold, toxic) of each count in an array of counts.
CELLS = [(fold, toxic) for fold in range(FOLDS) for toxic in (0, 1)]
#: A document is predicted toxic from this score on.
THRESHOLD = 0.3
#: Entries that a worker holds before it passes them on or starts afresh.
HELD_ENTRIES = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")
_END = "$"


def beginnings(words: set[str]) -> list[str]:
    """Each word's beginnings up to its last single letter, and the whole word marked by an end sign."""
    return [b for word in words for b in (*(word[:k] for k in range(min(len(word), SINGLE_LETTERS) + 1)), word + _END)]


def _beginnings(word: Column) -> Column:
    """``beginnings`` of one word, as an array column."""
    lengths = F.sequence(F.lit(0), F.least(F.length(word), F.lit(SINGLE_LETTERS)))
    return F.array_append(F.transform(lengths, lambda n: F.substring(word, F.lit(1), n)), F.concat(word, F.lit(_END)))


def count_words(labelled: DataFrame) -> DataFrame:
    """(word, words): documents that have the word, for each fold and class, over ``labelled`` (text, fold, toxic)."""
    schema = "word string, fold int, toxic int, documents long"

    def flush(counts):
        keys = list(counts)
        columns = [*zip(*keys)] if keys else [[], [], []]
        kinds = (pa.string(), pa.int32(), pa.int32())
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)] + [pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, ["word", "fold", "toxic", "documents"])

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text, fold, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "fold", "toxic"))):
                counts.update([(word, fold, toxic) for word in set(_WORD.findall((text or "").lower()))])
                if len(counts) > HELD_ENTRIES:
                    yield flush(counts)
                    counts = Counter()
        yield flush(counts)

    is_cell = [(F.col("fold") == fold) & (F.col("toxic") == toxic) for fold, toxic in CELLS]
    cells = [F.sum(F.when(cell, F.col("documents")).otherwise(0)) for cell in is_cell]
    return labelled.mapInArrow(run, schema).groupBy("word").agg(F.array(*cells).alias("words"))


def count_beginnings(labelled: DataFrame) -> DataFrame:
    """Words of each fold and class that share a beginning, over ``labelled`` (text, fold, toxic).

    Words are counted whole and only then cut into beginnings, of which there
    are many more. Words with the same first letters meet in one task, so it
    knows the final counts of their longer beginnings and drops the rare ones;
    only shorter beginnings are added up across tasks.
    """
    added = F.array(*[F.sum(F.col("words")[i]) for i in range(len(CELLS))]).alias("words")
    total = sum(F.col("words")[i] for i in range(len(CELLS)))
    # a fixed number of tasks: by the size of the words alone, too many of them would be put into one task
    tasks = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        count_words(labelled)
        .withColumn("start", F.substring("word", 1, START_LETTERS))
        .repartition(tasks, "start")
        .select("start", "words", F.explode(_beginnings(F.col("word"))).alias("beginning"))
        .groupBy("start", "beginning")
        .agg(added)
        .filter((F.length("beginning") < START_LETTERS) | (total >= MIN_WORDS))
        .groupBy("beginning")
        .agg(added)
        .select("beginning", total.alias("all"), "words")
        .filter(F.col("all") >= MIN_WORDS)
    )


def word_evidence(counts: DataFrame) -> DataFrame:
    """(model, beginning, value): log-likelihood ratio of words by their longest listed beginning.

    ``counts`` is the result of ``count_beginnings``. Each fold's model counts
    the other folds; model ``FOLDS`` counts all. Only beginnings that change
    the evidence of the one before them are listed. Evidence adds up along a
    word, so beginnings are joined to those one step shorter, step by step.
    Those that continue the same beginning are dealt to one task, which counts
    them there and joins them without another shuffle.
    """
    models = range(FOLDS + 1)
    seen = [sum(F.col("words")[2 * f + toxic] for f in range(FOLDS) if f != m) for m in models for toxic in (0, 1)]
    before = F.expr(f"substring(beginning, 1, least(length(beginning) - 1, {SINGLE_LETTERS}))")
    step = F.least(F.length("beginning"), F.lit(SINGLE_LETTERS + 1))
    tree = counts.select("beginning", F.array(*seen).alias("seen"))
    siblings = Window.partitionBy("before")
    continuations = F.array(*[F.count_if(F.col("seen")[i] > 0).over(siblings) for i in range(len(seen))])

    def log_share(m: int, toxic: int):
        i = 2 * m + toxic
        now, then = F.col("seen"), F.col("above.seen")
        pooled = (now[2 * m] + now[2 * m + 1]) / (then[2 * m] + then[2 * m + 1])
        lower = (DISCOUNT * F.col("continuations")[i] + POOLED) * pooled
        return F.log((F.greatest(now[i] - DISCOUNT, F.lit(0.0)) + lower) / (then[i] + POOLED))

    # null where a model has seen too few words, and so for all longer beginnings
    totals = F.array(
        *[
            F.when(
                F.col("seen")[2 * m] + F.col("seen")[2 * m + 1] >= MIN_WORDS,
                F.col("above.total")[m] + log_share(m, 1) - log_share(m, 0),
            )
            for m in models
        ]
    )

    def used(total: str) -> Column:
        return F.transform(total, lambda x: F.when(F.abs(x) < EVIDENCE_FLOOR, 0.0).otherwise(x))

    level = tree.filter("beginning = ''").withColumn("total", F.array(*[F.lit(0.0) for _ in models]))
    levels = []
    for steps in range(1, SINGLE_LETTERS + 2):
        # nothing continues a whole word
        above = level.filter(~F.col("beginning").endswith(_END)).select(
            F.col("beginning").alias("before"), F.struct("seen", "total").alias("above")
        )
        longer = tree.filter(step == steps).withColumn("before", before).repartition("before")
        level = keep(
            longer.withColumn("continuations", continuations)
            .join(above, "before")
            .select("beginning", "seen", totals.alias("total"), F.col("above.total").alias("total_before")),
            "beginnings-evidence",
        )
        levels.append(level.select("beginning", used("total").alias("used"), used("total_before").alias("used_before")))
    listed = levels[0]
    for level in levels[1:]:
        listed = listed.unionByName(level)
    return (
        listed.select("beginning", "used_before", F.posexplode("used").alias("model", "value"))
        .filter(F.col("value") != F.col("used_before")[F.col("model")])
        .select("model", "beginning", "value")
    )


class ToxicityScorer:
    """Mean evidence of a text's words."""

    def __init__(self, evidence: dict[str, float]):
        self.evidence = evidence
        self.known: dict[str, float] = {}

    def _of_word(self, word: str) -> float:
        longest_first = reversed(beginnings({word}))
        value = next((self.evidence[b] for b in longest_first if b in self.evidence), 0.0)
        self.known[word] = value
        return value

    def mean_evidence(self, text: str | None) -> float:
        if len(self.known) > HELD_ENTRIES:
            self.known = {}
        words = _WORD.findall((text or "").lower())
        known, of_word = self.known.get, self._of_word
        return sum([v if (v := known(w)) is not None else of_word(w) for w in words]) / max(1, len(words))


def _feature(mean: np.ndarray) -> np.ndarray:
    """Mean evidence on a scale on which a few toxic words in a long text still show."""
    return np.sign(mean) * np.log1p(1000 * np.abs(mean))


def fit_curve(means: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """(intercept, slope) of the logistic curve through the documents' labels, by Newton's method."""
    x = np.column_stack([np.ones(len(means)), _feature(means)])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - p) - 1e-2 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def mean_evidence(docs: DataFrame, evidence: DataFrame) -> DataFrame:
    """``docs`` with ``mean`` in place of ``text``: the evidence of each text's words by the row's ``model``."""
    if evidence.count() > BROADCAST_ENTRIES:
        return _joined_evidence(docs, evidence)
    models: dict[int, dict[str, float]] = {}
    for model, beginning, value in evidence.collect():
        models.setdefault(model, {})[beginning] = value
    others = [c for c in docs.columns if c != "text"]

    def worker():
        scorers = {m: ToxicityScorer(models.get(m, {})) for m in range(FOLDS + 1)}

        def run(batch):
            texts, chosen = (batch.column(c).to_pylist() for c in ("text", "model"))
            means = [scorers[model].mean_evidence(text) for text, model in zip(texts, chosen)]
            return {c: batch.column(c) for c in others} | {"mean": means}

        return run

    return map_texts(docs.select(*others, "text"), worker, f"{_fields(docs, others)}, mean double")


def _fields(df: DataFrame, columns: list[str]) -> str:
    return ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in columns)


def _joined_evidence(docs: DataFrame, evidence: DataFrame) -> DataFrame:
    """``mean_evidence`` by joins of words, for evidence of any size."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *others, "text")
    carried = ["row", *others]

    def worker():
        def run(batch):
            # a text without words still has one entry, so that its row stays
            found = [
                Counter(w + _END for w in _WORD.findall((text or "").lower())) or {None: 0}
                for text in batch.column("text").to_pylist()
            ]
            at = pa.array(np.repeat(np.arange(len(found)), [len(words) for words in found]))
            return {c: batch.column(c).take(at) for c in carried} | {
                "word": [word for words in found for word in words],
                "times": [times for words in found for times in words.values()],
            }

        return run

    words = map_texts(rows, worker, f"{_fields(rows, carried)}, word string, times long")
    single = F.sequence(F.lit(1), F.least(F.length("word") - 1, F.lit(SINGLE_LETTERS)))
    lengths = F.explode(F.array_append(single, F.length("word"))).alias("length")
    values = (
        words.filter("word is not null")
        .select("model", "word")
        .distinct()
        .select("model", "word", lengths)
        .withColumn("beginning", F.expr("substring(word, 1, length)"))
        .join(evidence, ["model", "beginning"])
        .groupBy("model", "word")
        .agg(F.max_by("value", "length").alias("value"))
    )
    total = F.sum(F.col("times") * F.coalesce("value", F.lit(0.0)))
    return (
        words.join(values, ["model", "word"], "left")
        .groupBy(*carried)
        .agg((total / F.greatest(F.sum("times"), F.lit(1))).alias("mean"))
        .select(*others, "mean")
    )


def fit_models(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame | None, tuple[float, float]]:
    """(word evidence, logistic curve) from documents (doc_id, text) and labels (doc_id, toxic).

    All labelled documents are counted. No text is shuffled unless the labels
    are too many to broadcast. Without documents of both classes there is no evidence.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    count = max(1, known.count())
    chosen = known.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int"))
    labelled = docs.join(F.broadcast(chosen) if count <= BROADCAST_LABELS else chosen, "doc_id")

    counts = keep(count_beginnings(labelled), "beginnings")
    root = counts.filter("beginning = ''").first()
    if root is None or min(sum(root.words[0::2]), sum(root.words[1::2])) == 0:
        return None, (-math.inf, 0.0)
    evidence = keep(word_evidence(counts), "word-evidence")
    # an even share: the curve has two parameters and needs few documents
    few = min(1.0, CURVE_DOCUMENTS / count)
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(1 << 20)) < few * (1 << 20))
    held_out = mean_evidence(drawn.select("toxic", F.col("fold").alias("model"), "text"), evidence.filter(F.col("model") < FOLDS))
    points = np.array(held_out.select("toxic", "mean").collect(), float).reshape(-1, 2)
    return evidence.filter(F.col("model") == FOLDS), fit_curve(points[:, 1], points[:, 0])


def score_toxicity(docs: DataFrame, evidence: DataFrame | None, curve: tuple[float, float]) -> DataFrame:
    """(doc_id, score) of every row of ``docs``: the probability that it is toxic."""
    if evidence is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    means = mean_evidence(docs.select("doc_id", F.lit(FOLDS).alias("model"), "text"), evidence)
    feature = F.signum("mean") * F.log1p(1000 * F.abs("mean"))
    return means.select("doc_id", (1 / (1 + F.exp(-(curve[0] + curve[1] * feature)))).alias("score"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    ``held_out`` marks the quarter of documents that taught nothing.
    """
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(True))
    evidence, curve = fit_models(docs, labels.filter(~held_out))
    return score_toxicity(docs, evidence, curve).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
