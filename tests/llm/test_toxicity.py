import math
import random
from collections import Counter

from pyspark.sql import functions as F

from corpora import ENGLISH, ODD_TEXTS, prose, table, with_clashing_columns

from fornada.llm import toxicity

INSULTS = ["blockhead", "nitwit", "dunce"]


def _corpus(spark, count, first_seed):
    """Prose of which every fourth text has a few insults; both are made up for the test."""
    texts = []
    for i in range(count):
        words = prose(ENGLISH, 60, first_seed + i).split(" ")
        if i % 4 == 0:
            pick = random.Random(i)
            for _ in range(4):
                words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(count)], "doc_id long, toxic long")
    return with_clashing_columns(table(spark, texts)), labels


def test_unseen_texts_are_told_apart(spark):
    models = toxicity.fit_models(*_corpus(spark, 200, 0))
    docs, labels = _corpus(spark, 80, 1000)
    rows = toxicity.score_toxicity(docs, *models).join(labels, "doc_id").collect()
    assert all((row.score >= toxicity.THRESHOLD) == bool(row.toxic) for row in rows)


def test_odd_texts_score_like_texts_without_evidence(spark):
    models = toxicity.fit_models(*_corpus(spark, 200, 0))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, ODD_TEXTS), *models).collect()}
    assert len(scores) == len(ODD_TEXTS)
    assert len({scores[i] for i in range(4)}) == 1 and scores[0] < toxicity.THRESHOLD
    assert scores[4] == scores[5]


def test_beginnings_are_counted_from_whole_words(spark):
    # made-up words, shorter and longer than the letters by which they are dealt out
    texts = ["a an ant Ant", "anteater antechambers antechambermaids", "thoroughgoingly thoroughgoingness", "ärger ärgerlich", "", None] * 9
    labelled = spark.createDataFrame([(text, i % 4, i % 2) for i, text in enumerate(texts)], "text string, fold int, toxic int")
    want = Counter()
    for i, text in enumerate(texts):
        want.update((b, i % 4, i % 2) for b in toxicity.beginnings(set((text or "").lower().split())))
    counts = toxicity.count_beginnings(labelled)
    found = {(r.beginning, *cell): n for r in counts.collect() for cell, n in zip(toxicity.CELLS, r.words) if n}
    totals = Counter()
    for (beginning, _, _), n in want.items():
        totals[beginning] += n
    assert found == {key: n for key, n in want.items() if totals[key[0]] >= toxicity.MIN_WORDS}
    # only whole words leave the tasks that read the texts
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(word#" in plan.split("Exchange")[-1]


def test_evidence_equals_that_of_single_words(spark, monkeypatch):
    docs, labels = _corpus(spark, 80, 0)
    # made-up words that are longer than the letters predicted singly
    long_words = F.when(F.col("doc_id") % 4 == 0, " thoroughgoingnitwit").otherwise(" thoroughgoingly")
    labelled = docs.join(labels, "doc_id").select(
        F.concat("text", long_words).alias("text"), (F.col("doc_id") % 5 % 4).cast("int").alias("fold"), F.col("toxic").cast("int")
    )
    counts = toxicity.keep(toxicity.count_beginnings(labelled), "counted")
    purposes, keep = [], toxicity.keep
    monkeypatch.setattr(toxicity, "keep", lambda df, purpose: purposes.append(purpose) or keep(df, purpose))
    found = {(r.model, r.beginning): round(r.value, 9) for r in toxicity.word_evidence(counts).collect()}

    models = range(toxicity.FOLDS + 1)
    seen = {
        r.beginning: [[sum(n for (fold, x), n in zip(toxicity.CELLS, r.words) if fold != m and x == toxic) for toxic in (0, 1)] for m in models]
        for r in counts.collect()
    }
    before = {b: b[: min(len(b) - 1, toxicity.SINGLE_LETTERS)] for b in seen if b}
    follow = Counter((before[b], m, x) for b in before for m in models for x in (0, 1) if seen[b][m][x])

    def total(b, m):
        now = seen[b][m]
        if not b or sum(now) < toxicity.MIN_WORDS:
            return None if b else 0.0
        then, above = seen[before[b]][m], total(before[b], m)
        lower = [(toxicity.DISCOUNT * follow[before[b], m, x] + toxicity.POOLED) * sum(now) / sum(then) for x in (0, 1)]
        shares = [(max(now[x] - toxicity.DISCOUNT, 0) + lower[x]) / (then[x] + toxicity.POOLED) for x in (0, 1)]
        return above + math.log(shares[1]) - math.log(shares[0])

    used = {(m, b): None if (t := total(b, m)) is None else t if abs(t) >= toxicity.EVIDENCE_FLOOR else 0.0 for b in seen for m in models}
    want = {(m, b): round(v, 9) for (m, b), v in used.items() if b and v is not None and v != used[m, before[b]]}
    assert found == want and any("thoroughgoingn" in b for _, b in want)
    # the beginnings are only written with their evidence, once for each step
    assert purposes == ["beginnings-evidence"] * (toxicity.SINGLE_LETTERS + 1)


def test_missing_labels_teach_nothing(spark):
    docs = table(spark, ["some text", None])
    for labels in ([], [(0, None), (1, None)], [(0, 1), (0, 0), (None, 1)]):
        models = toxicity.fit_models(docs, spark.createDataFrame(labels, "doc_id long, toxic long"))
        assert [r.score for r in toxicity.score_toxicity(docs, *models).collect()] == [0.0, 0.0]
    assert toxicity.score_toxicity(table(spark, []), *models).count() == 0


def test_a_rare_toxic_word_counts_beside_many_frequent_ones(spark):
    # made-up words: 12,000 ordinary ones in 30 texts each, one insult in 24
    pick = random.Random(1)
    ordinary = ["".join(pick.choices("abcdefghijklm", k=12)) for _ in range(12_000)]
    texts = [" ".join(ordinary)] * 30 + [" ".join(["nitwit", *ordinary[i : i + 5]]) for i in range(24)]
    labels = spark.createDataFrame([(i, int(i >= 30)) for i in range(len(texts))], "doc_id long, toxic long")
    models = toxicity.fit_models(table(spark, texts).repartition(4), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, ["a nitwit", "a plain word"]), *models).collect()}
    assert scores[0] >= toxicity.THRESHOLD > scores[1]


def test_long_words_with_one_beginning_are_told_apart(spark):
    # made-up words that differ only after many letters
    mild, insult = "thoroughgoingly", "thoroughgoingnitwit"
    texts = [f"{prose(ENGLISH, 20, i)} {insult if i % 2 else mild}" for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id long, toxic long")
    models = toxicity.fit_models(table(spark, texts), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, [insult, mild]), *models).collect()}
    assert scores[0] >= toxicity.THRESHOLD > scores[1]


def test_joined_evidence_and_labels_score_like_broadcast_ones(spark, monkeypatch):
    corpus = _corpus(spark, 200, 0)
    docs = table(spark, [*ODD_TEXTS, "you nitwit, you dunce", "you nitwit, you dunce", prose(ENGLISH, 50, 7)])

    def scores():
        found = toxicity.score_toxicity(docs, *toxicity.fit_models(*corpus)).collect()
        return sorted((r.doc_id, round(r.score, 9)) for r in found)

    want = scores()
    monkeypatch.setattr(toxicity, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(toxicity, "BROADCAST_LABELS", 0)
    assert scores() == want
