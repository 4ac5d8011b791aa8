"""Personal data in texts: exact rules, and a skip-chain random field for what they miss.

Rules find e-mail addresses, IP addresses, payment card and phone numbers in
their full form. The same number often stands elsewhere in the text in a form
that no rule accepts ("555-3824" after "+1 (743) 555-3824"). So all mentions
of a document that could be personal data form a conditional random field:
each is a node with a label, neighbours in the text are joined, and so are
distant mentions that repeat or resemble each other. Mentions found by a rule
have their label fixed; loopy message passing carries it along the skip edges.

The field is fitted piecewise on a bounded sample: node weights by logistic
regression on a mention's form, edge weights by how often joined mentions
agree. The rules' own findings are the labels, so no marked data is needed.

Defined results: a null or empty text holds nothing. Positions count
characters, ends are exclusive. Rules of one kind never overlap; spans of
different kinds may. Repeated rows get equal results; only ``doc_id`` and
``text`` are read. A corpus without any finding fits a field that adds none.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fornada.llm.texts import map_texts, read_table

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
#: The field is fitted on about so many texts at most, and so many characters of each.
SAMPLED_TEXTS, SAMPLED_CHARS = 10_000, 20_000
#: A mention that the field adds has at least this probability.
MIN_PROBABILITY = 0.8
#: Fewest digits of a number that could be personal data.
MIN_DIGITS = 7
MESSAGE_ROUNDS = 10

_RULES = {
    "email": re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: What may stand before the @ of an e-mail address.
_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
#: A character without which the rule cannot match.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_ADDRESS = re.compile(r"@[^\s@]+")
_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])+")
_DIGIT = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _accepts(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match.split("."))
    digits = _NOT_DIGIT.sub("", match)
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def _around_at(text: str, after: re.Pattern, before: Callable[[str], bool], start: int, end: int) -> Iterator[tuple[int, int]]:
    """(start, end) of every match of ``after`` at an @, with all characters in front of it that ``before`` takes.

    Each @ is found first and extended outwards, so long texts without spaces are
    read once.
    """
    at = text.find("@", start, end)
    while at >= 0:
        first = at
        while first > start and before(text[first - 1]):
            first -= 1
        if first < at and (found := after.match(text, at, end)):
            yield first, found.end()
            start = found.end()
        at = text.find("@", max(start, at + 1), end)


def _matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    if kind == "email":
        return _around_at(text, _RULES[kind], _LOCAL_PART.__contains__, 0, len(text))
    return (m.span() for m in _RULES[kind].finditer(text))


def rule_spans(text: str) -> list[Span]:
    """(start, kind, end) of the rules' findings, in text order; kinds count as in ``KINDS``."""
    if not _DIGIT.search(text):
        return []
    return sorted(
        (a, k, b)
        for k, kind in enumerate(KINDS)
        if _NEEDS[kind] in text
        for a, b in _matches(kind, text)
        if _accepts(kind, text[a:b])
    )


def mentions(text: str, ruled: list[Span]) -> list[Span]:
    """The rules' findings and, between them, whatever else could be personal data (kind ``OTHER``)."""
    found, at = [], 0
    for start, kind, end in [*ruled, (len(text), OTHER, len(text))]:
        if start > at:
            addresses = list(_around_at(text, _ADDRESS, lambda c: not (c.isspace() or c == "@"), at, start))
            for first, last in [*addresses, (start, start)]:
                numbers = (m.span() for m in _NUMBER.finditer(text, at, first))
                found += [(a, OTHER, b) for a, b in numbers if len(_NOT_DIGIT.sub("", text[a:b])) >= MIN_DIGITS]
                if first < last:
                    found.append((first, OTHER, last))
                at = last
        if kind != OTHER:
            found.append((start, kind, end))
        at = max(at, end)
    return found


def describe(mention: str) -> np.ndarray:
    """Form of a mention as features: its separators, its number of digits, its check digit."""
    number = _NOT_DIGIT.sub("", mention)
    digits = len(number)
    groups = len(re.findall("[0-9]+", mention))
    return np.array(
        [
            1.0,
            "@" in mention,
            "@" in mention and "." in mention.partition("@")[2],
            mention.startswith("+"),
            "(" in mention,
            "-" in mention or " " in mention,
            groups == 4 and mention.count(".") == 3,
            groups == 1,
            digits < 10,
            10 <= digits <= 13,
            14 <= digits <= 19,
            digits > 19,
            "@" not in mention and not mention.startswith("+"),
            14 <= digits <= 19 and not passes_luhn(number),
        ],
        float,
    )


def _likeness(mention: str) -> str:
    """Mentions with the same value are joined: an address, or the last digits of a number."""
    return mention.lower() if "@" in mention else _NOT_DIGIT.sub("", mention)[-MIN_DIGITS:]


def edges(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(from, to, is skip edge): text neighbours, and each mention with the first one like it."""
    chain = [(i, i + 1, 0) for i in range(len(texts) - 1)]
    first: dict[str, int] = {}
    skips = []
    for i, mention in enumerate(texts):
        earlier = first.setdefault(_likeness(mention), i)
        if earlier != i:
            skips.append((earlier, i, 1))
    found = np.array(chain + skips, np.int64).reshape(-1, 3)
    return found[:, 0], found[:, 1], found[:, 2]


class SkipChainField:
    """Weights of the field: ``form`` for nodes, ``joint`` for chain and skip edges (all logarithms)."""

    def __init__(self, form: np.ndarray, joint: np.ndarray):
        self.form, self.joint = form, joint

    @classmethod
    def fit(cls, texts: list[str], steps: int = 1_000, rate: float = 1.0) -> SkipChainField:
        forms, labels = [], []
        joint = np.zeros((2, OTHER + 1, OTHER + 1))
        for text in texts:
            found = mentions(text, rule_spans(text))
            parts = [text[a:b] for a, _, b in found]
            kinds = np.array([k for _, k, _ in found], np.int64)
            forms += [describe(p) for p in parts]
            labels += list(kinds)
            start, end, skip = edges(parts)
            np.add.at(joint, (skip, kinds[start], kinds[end]), 1)
        weights = np.zeros((len(describe("")), OTHER + 1))
        x = np.array(forms, float).reshape(-1, len(weights))
        y = np.eye(OTHER + 1)[np.array(labels, np.int64)]
        weights[0, OTHER] = 1.0
        for _ in range(steps if len(x) else 0):
            scores = x @ weights
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            weights -= rate * (x.T @ (p - y) / len(x) + 1e-3 * weights)
        # how much likelier a pair of labels is than its labels apart; even counts stand for what was not seen
        joint += np.array([np.full((OTHER + 1,) * 2, 1.0), np.eye(OTHER + 1) * 20 + 0.001])
        joint = (joint + joint.transpose(0, 2, 1)) / joint.sum(axis=(1, 2), keepdims=True) / 2
        apart = joint.sum(axis=2)
        return cls(weights, np.log(joint) - np.log(apart[:, :, None] * apart[:, None, :]))

    def beliefs(self, parts: list[str], kinds: np.ndarray) -> np.ndarray:
        """Label probabilities of each mention after loopy message passing."""
        node = np.array([describe(p) for p in parts]) @ self.form
        fixed = kinds != OTHER
        node[fixed] = np.where(np.eye(OTHER + 1, dtype=bool)[kinds[fixed]], 0.0, -50.0)
        start, end, skip = edges(parts)
        source, target = np.r_[start, end], np.r_[end, start]
        back = np.r_[np.arange(len(start)) + len(start), np.arange(len(start))]
        weight = self.joint[np.r_[skip, skip]]
        message = np.zeros((len(source), OTHER + 1))
        for _ in range(MESSAGE_ROUNDS):
            total = node.copy()
            np.add.at(total, target, message)
            new = _log_sum((total[source] - message[back])[:, :, None] + weight, axis=1)
            new -= _log_sum(new, axis=1)[:, None]
            done = np.abs(new - message).max(initial=0.0) < 1e-4
            message = (new + message) / 2
            if done:
                break
        total = node.copy()
        np.add.at(total, target, message)
        return np.exp(total - _log_sum(total, axis=1)[:, None])

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """(the rules' spans, all spans) as (start, kind, end), each in text order."""
        ruled = rule_spans(text or "")
        found = mentions(text, ruled) if text and _DIGIT.search(text) else []
        if len(found) == len(ruled):
            return ruled, ruled
        kinds = np.array([k for _, k, _ in found], np.int64)
        belief = self.beliefs([text[a:b] for a, _, b in found], kinds)
        best = belief.argmax(axis=1)
        added = [
            (found[i][0], int(best[i]), found[i][2])
            for i in np.flatnonzero((kinds == OTHER) & (best != OTHER) & (belief.max(axis=1) >= MIN_PROBABILITY))
        ]
        return ruled, sorted(ruled + added)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def fit_field(docs: DataFrame) -> SkipChainField:
    """Fit the field on an even share of ``docs``, chosen by a hash of the id."""
    share = min(1.0, SAMPLED_TEXTS / max(1, docs.count()))
    sample = (
        docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
        .filter(F.col("text").rlike("[0-9@]"))
        .select(F.substring("text", 1, SAMPLED_CHARS).alias("text"))
    )
    return SkipChainField.fit(sorted(row.text for row in sample.collect()))


def write_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Personal data of every row of ``docs``.

    ``n_email`` to ``n_phone`` count the rules' findings and ``base_sha256`` is
    a digest of them; ``spans`` lists all findings as ``kind:start:end``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = [f"n_{k}" for k in KINDS]
    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"

    def worker():
        def run(batch):
            found = [field.spans(text) for text in batch.column("text").to_pylist()]
            tallies = [Counter(k for _, k, _ in ruled) for ruled, _ in found]
            return {
                "doc_id": batch.column("doc_id"),
                **{column: [t[k] for t in tallies] for k, column in enumerate(counts)},
                "base_sha256": [hashlib.sha256(write_spans(ruled).encode()).hexdigest() for ruled, _ in found],
                "spans": [write_spans(every) for _, every in found],
            }

        return run

    return map_texts(docs.select("doc_id", "text"), worker, schema)


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    if not spans:
        return text
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars``, if there, is counted again."""

    def run(batches):
        for batch in batches:
            texts = [mask(text, field.spans(text)[1]) for text in batch.column("text").to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            if "n_chars" in columns:
                sizes = [None if text is None else len(text) for text in texts]
                columns["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return find_personal_data(docs, fit_field(docs))
