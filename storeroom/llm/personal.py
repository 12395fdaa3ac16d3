"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The field labels words by their shape (letters, digits and signs in order),
cue words before them and the labels beside them.  It is trained on a small
labelled table and finds numbers and addresses written in looser forms.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.crf import ChainModel

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]")
_WORD = re.compile(r"\S+")
_LOOSE = re.compile(r"[0-9]|\([aA][tT]\)|\[[aA][tT]\]")

# Labelled examples, made up for training: a span is written [kind text].
LABELLED = """
call me at [phone 555-123-4567] after noon
phone: [phone (555) 987-6543] or ask at the desk
his number is [phone 555 867 5309] and hers is [phone 555.222.1188] today
tel. [phone 0555 1234567] weekdays only
mobile [phone 555-010-9999] home [phone 555-010-8888]
Telefon [phone (030) 555-1234] bitte nur morgens
my ssn is [id 123-45-6789] as filed
social security number [id 987-65-4321] was on the form
SSN: [id 111-22-3333] and born in 1980
passport no. [id 443-21-9876] expired
write to [email jane.doe(at)mail.example] soon
mail [email bob_1(at)post.example] for the form
email: [email a.b-c[at]site.example] thanks
the meeting in 2019 had 1,234 guests and 56 speakers
Order 12-34 shipped on 2024-01-15 at 10:30 with 3 boxes
see pages 100-200 of volume 7, chapter 12.5
it scored 3-2 in 1998, 2-1 in 2002 and 0-0 in 2006
The price was $1,299.00 or 15% less for 2-3 units
version 2.10.3 fixed bug 4521 and bug 77
The quick brown fox. Then it ran over the hill, and home
Le chat est dans la maison. Il dort
call the number on the form or mail the desk
Phone calls are free. Email is not; the number varies
room 555 floor 12 block 4567 gate 5
a (b) c [d] e -- f ... g
""".strip().splitlines()
_CUES = frozenset("phone tel telefon call mobile home number email mail write ssn social security passport no".split())
_EXAMPLE = re.compile(r"\[(phone|id|email) (\S*(?:\[at\]\S*)?(?: [^\]\s]+)*)\]|(\S+)")


def word_class(word: str) -> str:
    """The word's shape, or the word itself where it is a cue; plain words share one class."""
    bare = word.strip(".,:;!?").lower()
    if bare in _CUES:
        return "cue " + ("number" if bare not in ("email", "mail", "write") else "mail") + (" id" if bare in ("ssn", "security", "passport") else "")
    if word.isalpha() or bare.isalpha():
        return "plain"
    if "(at)" in word.lower() or "[at]" in word.lower():
        return "(at)" + (" dotted" if "." in word.lower().split("at", 1)[1] else "")
    body = word.strip(",;:!?")
    shape = "".join("d" if c.isdigit() else "x" if c.isalpha() else c for c in body[:24])
    return re.sub(r"x+", "x", shape) if "d" in shape else "signs"


def _features(classes: list[str], number: dict[str, int], grow: bool) -> list[list[int]]:
    """Feature numbers of every word: its own class, and whether a cue stands up to two words before it."""
    out = []
    for i, own in enumerate(classes):
        before = next((c for c in reversed(classes[max(0, i - 2) : i]) if c.startswith("cue")), "no cue")
        # Unseen shapes fall back to what all words with digits share.
        names = [f"is {own}", f"after {before}" + (" digits" if "d" in own and own[0] not in "pcs" else "")]
        if own not in ("plain", "signs") and not own.startswith(("cue", "(at)")):
            names.append("digits")
        if grow:
            for name in names:
                number.setdefault(name, len(number))
        out.append([number[n] for n in names if n in number])
    return out


@lru_cache(maxsize=1)
def trained_model(examples: tuple[str, ...] = tuple(LABELLED)) -> tuple[ChainModel, dict[str, int]]:
    labels = ["none", "phone", "id", "email"]
    number: dict[str, int] = {}
    rows = []
    for line in examples:
        words, tags = [], []
        for m in _EXAMPLE.finditer(line):
            inside = (m[2] or m[3]).split()
            words += inside
            tags += [labels.index(m[1] or "none")] * len(inside)
        rows.append((_features([word_class(w) for w in words], number, grow=True), tags))
    model = ChainModel(labels, len(number))
    model.fit(rows)
    return model, number


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, stop) of all pattern matches, in time proportional to the text."""
    spans = []
    at, last = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > last and text[begin - 1] in _LOCAL_CHARS:
            begin -= 1
        domain = _DOMAIN.match(text, at) if begin < at else None
        if domain:
            last = domain.end()
            spans.append((begin, 0, last))
        at = text.find("@", max(last, at + 1))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


class FieldFinder:
    """Finds spans with the random field in many texts at once."""

    CONTEXT = 3  # plain words kept around others: further away, nothing can change their label
    BATCH_WORDS = 1_000_000

    def __init__(self):
        self.model, self.number = trained_model()

    def find(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        pieces = [(row, words) for row, text in enumerate(texts) for words in self._pieces(text)]
        pieces.sort(key=lambda p: len(p[1]), reverse=True)
        at = 0
        while at < len(pieces):  # a batch is padded to its first, longest piece
            count = max(1, self.BATCH_WORDS // len(pieces[at][1]))
            self._label(pieces[at : at + count], found)
            at += count
        return found

    def _pieces(self, text: str) -> Iterator[list[re.Match]]:
        """Runs of words that hold something other than plain words, with some context."""
        if not _LOOSE.search(text):
            return
        before: deque[re.Match] = deque(maxlen=self.CONTEXT)
        run: list[re.Match] = []
        left = 0
        for word in _WORD.finditer(text):
            if _LOOSE.search(word[0]):
                run = run or list(before)
                run.append(word)
                left = self.CONTEXT
            elif left:
                run.append(word)
                left -= 1
            elif run:
                yield run
                run = []
            before.append(word)
        if run:
            yield run

    def _label(self, pieces: list[tuple[int, list[re.Match]]], found: list[list[tuple[int, int, str]]]) -> None:
        plain = self.model.emit[_features(["plain"], self.number, grow=False)[0]].sum(axis=0)
        scores = np.tile(plain, (len(pieces), max(len(w) for _, w in pieces) + 1, 1))
        for i, (_, words) in enumerate(pieces):
            features = _features([word_class(m[0]) for m in words], self.number, grow=False)
            scores[i, : len(words)] = [self.model.emit[f].sum(axis=0) for f in features]
        for (row, words), labels in zip(pieces, self.model.decode(scores)):
            start = None
            for i, label in enumerate(labels[: len(words) + 1]):
                if start is not None and label != labels[start]:
                    text = words[i - 1]
                    stop = text.end() - (len(text[0]) - len(text[0].rstrip(".,:;!?")))
                    found[row].append((words[start].start(), stop, self.model.labels[labels[start]]))
                    start = None
                if start is None and label and i < len(words):
                    start = i


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per row; a span is a struct (start, order, stop, kind, base).

    Offsets count code points from 0 and stops are exclusive.  Spans with
    ``base`` set match a fixed pattern; the others come from the random field,
    have the kinds ``maybe_phone``, ``maybe_id`` or ``maybe_email`` and never
    overlap the first.  Null and empty texts have none; repeated rows are returned as often.
    """
    span = "struct<start: int, order: int, stop: int, kind: string, base: boolean>"

    @F.pandas_udf(f"array<{span}>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = FieldFinder()
        for batch in batches:
            texts = [t or "" for t in batch]
            out = []
            for text, more in zip(texts, finder.find(texts)):
                base = pattern_spans(text)
                own = [(start, order, stop, KINDS[order], True) for start, order, stop in base]
                own += [
                    (start, len(KINDS), stop, f"maybe_{kind}", False)
                    for start, stop, kind in more
                    if start < stop and not any(start < b and a < stop for a, _, b in base)
                ]
                out.append([dict(zip(("start", "order", "stop", "kind", "base"), s)) for s in sorted(own)])
            yield pd.Series(out)

    return docs.select("doc_id", spans("text").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans, and a digest of those that match a pattern."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(of(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(text(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"),
    )
