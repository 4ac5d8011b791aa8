from corpora import ENGLISH, GERMAN, ODD_TEXTS, prose, table, with_clashing_columns

from fornada.llm import language_id


def _labelled(spark):
    texts = [prose(words, 80, seed) for seed in range(30) for words in (ENGLISH, GERMAN)]
    return table(spark, texts, ["en", "de"] * 30)


def test_held_out_texts_get_their_language(spark):
    samples = language_id.sample_languages(_labelled(spark))
    assert sorted(samples) == ["de", "en"]
    unseen = table(spark, [prose(words, 40, seed) for seed in range(100, 120) for words in (ENGLISH, GERMAN)])
    found = language_id.identify(with_clashing_columns(unseen), samples).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de"] * 20
    assert all(0 < r.score <= 1 and not r.rejected for r in found)


def test_odd_texts_have_a_defined_result(spark):
    samples = language_id.sample_languages(_labelled(spark))
    docs = table(spark, ODD_TEXTS)
    found = language_id.identify(docs, samples).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [True] * 4 + [False] * 5
    assert all(r.rejected and r.score == 0 for r in found[:4])
    assert found[4].lang_pred == found[5].lang_pred
    kept = language_id.keep_identified(with_clashing_columns(docs), samples)
    assert kept.columns == with_clashing_columns(docs).columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if not r.rejected}


def test_without_labels_every_text_is_unknown(spark):
    samples = language_id.sample_languages(table(spark, ["some text", None], [None, "en"]))
    found = language_id.identify(table(spark, ["some text"]), samples).collect()
    assert [(r.lang_pred, r.rejected) for r in found] == [("und", True)]
    assert language_id.identify(table(spark, []), samples).count() == 0


def test_number_signs_are_no_letters():
    assert [language_id.has_letter(text) for text in ("½ 100", "x² Ⅷ", "²", "ß", "字 1", "_ 5")] == [False, True, False, True, True, False]
