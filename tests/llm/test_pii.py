import random
import re
import time

from corpora import ENGLISH, ODD_TEXTS, prose, table, with_clashing_columns

from fornada.llm import pii

# all addresses and numbers are made up for the test
CARD, WRONG_CARD = "4111 1111 1111 1111", "4111 1111 1111 1112"


def _field():
    texts = []
    for i in range(60):
        parts = [f"mail a{i}@b.example", f"+1 (555) 555-{1000 + i}", f"10.0.{i}.7", CARD, WRONG_CARD, f"number {10**8 + i}"]
        parts.append(f"2024-01-{i % 28 + 1:02} 10")
        texts.append(" word ".join(parts[i % 7 :]))
    return pii.SkipChainField.fit(texts)


def _found(field, text):
    return [[(pii.KINDS[kind], text[a:b]) for a, kind, b in spans] for spans in field.spans(text)]


def test_rules_check_what_they_match():
    text = f"x@y.example, x@y, 1.2.3.4 and 1.2.3.400 or {CARD}, {WRONG_CARD}, +15555551234 +1234"
    spans = [(pii.KINDS[kind], text[a:b]) for a, kind, b in pii.rule_spans(text)]
    assert spans == [("email", "x@y.example"), ("ip", "1.2.3.4"), ("card", CARD), ("phone", "+15555551234")]


def test_mentions_take_the_label_of_distant_ones_like_them():
    text = "Call +1 (743) 555-3824 now. Later: (743) 555-3824 or 555-3824, not 2024-01-01 10."
    ruled, every = _found(_field(), text)
    assert ruled == [("phone", "+1 (743) 555-3824")]
    assert every == [*ruled, ("phone", "(743) 555-3824"), ("phone", "555-3824")]


def test_numbers_with_a_wrong_check_digit_stay():
    assert _found(_field(), f"order {WRONG_CARD} sent") == [[], []]


def test_masking_keeps_everything_else(spark):
    good = prose(ENGLISH, 30, 1)
    docs = with_clashing_columns(table(spark, [*ODD_TEXTS, good, f"{good} a@b.example {good}"]))
    field = pii.fit_field(docs)
    masked = pii.mask_personal_data(docs, field)
    assert masked.schema == docs.schema
    texts = {r.doc_id: r for r in masked.collect()}
    last = len(ODD_TEXTS)
    assert [texts[i].text for i in range(last)] == ODD_TEXTS
    assert texts[last].text == good
    assert texts[last + 1].text == f"{good} [EMAIL] {good}"
    assert texts[last + 1].n_chars == len(texts[last + 1].text)
    assert pii.find_personal_data(docs, field).count() == last + 2
    assert pii.mask_personal_data(table(spark, []), pii.fit_field(table(spark, []))).count() == 0


def _plain_rules(text):
    """The rules' matches by plain expressions, leftmost first."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
    return [[m.span() for m in rule.finditer(text)] for rule in (email, ip)]


def test_addresses_equal_plain_expressions():
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choice("a1.@_- é") for _ in range(pick.randint(1, 25)))
        assert [list(pii._matches(kind, text)) for kind in ("email", "ip")] == _plain_rules(text), text


def test_long_texts_without_spaces_take_seconds():
    field, start = _field(), time.perf_counter()
    for unit in ("字", "x", "1", "a.", "1.", "x@"):
        text = unit * (600_000 // len(unit)) + " a@b.example 5"
        assert any(kind == "email" for kind, _ in _found(field, text)[0])
    assert time.perf_counter() - start < 60
