import re
from collections import Counter

from corpora import ENGLISH, ODD_TEXTS, prose, table, with_clashing_columns

from fornada.llm import line_quality


def _figures(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows, counted plainly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_figures_equal_a_plain_count(spark):
    sentence = "one two three four five six."
    texts = [
        *ODD_TEXTS, prose(ENGLISH, 400, 1), f"{sentence} {sentence}\n{sentence}\n\n x\n{sentence}", "a a a a a a a",
        "a b c d e a b c d e f", "é ü\x0b😀 |#| <b>\r\n\r\né", "a b c d", "a b c d e",
    ]
    docs = with_clashing_columns(table(spark, texts))
    for row in line_quality.clean(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == _figures(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])
        assert not (row.base_failed and row.kept)
    assert line_quality.clean(table(spark, [])).count() == 0


def test_bad_lines_go_and_documents_that_lose_most(spark):
    good = prose(ENGLISH, 40, 2)
    menu, notice, noise = "Home | News | Sport | About us", "All rights reserved by the makers.", "wo#rd$ %wi&th* #$%."
    texts = [good, f"{menu}\n{good}\n{notice}\n{noise}", "\n".join([good[:60] + ".", *[menu] * 9]), "SHOUT " * 5 + "LOUD.\n" + good]
    rows = line_quality.clean(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, False, True]
    assert rows[1].clean_text == rows[3].clean_text == good
