"""Secrets in texts, by rules whose candidates come from a trigram index.

Each rule is a regular expression.  The strings it cannot match without give a
Boolean query over trigrams: any of several alternatives, each with all of its
trigrams.  An inverted index of just those trigrams names the documents worth
checking; rules without mandatory trigrams check every document.  All work on
documents is done by built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.columns import unused


@dataclass(frozen=True)
class Rule:
    """``pattern`` matches from left to right without overlap; matches whose ``group`` is too short are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")
_ANYTHING = "\0"
_MOST_ALTERNATIVES = 64
_RUN = 128
SPANS = "array<struct<start:int,order:int,stop:int,kind:string>>"


def _alternatives(parts) -> set[str]:
    """Strings that cover all matches, with a mark wherever text is left open."""
    whole = {""}
    for kind, value in parts:
        if kind is op.LITERAL:
            found = {chr(value)}
        elif kind is op.SUBPATTERN:
            found = _alternatives(value[-1])
        elif kind is op.BRANCH:
            found = set().union(*map(_alternatives, value[1]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            found = _alternatives(value[2]) | {""}
            found = found if value[0] == 0 else found - {""}
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            found = {s + _ANYTHING for s in _alternatives(value[2])}
        else:
            found = {_ANYTHING}
        whole = {a + b for a, b in product(whole, found)}
        if len(whole) > _MOST_ALTERNATIVES:
            whole = {_ANYTHING}
    return whole


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Alternatives of trigrams (lower case) that must all occur; None if some match needs no trigram."""
    query = set()
    for text in _alternatives(_parser.parse(pattern)):
        runs = text.lower().split(_ANYTHING)
        grams = frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2))
        if not grams:
            return None
        query.add(grams)
    return sorted(map(sorted, query))


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc) of the given trigrams in ``texts`` (doc, text), whatever their case."""
    known = F.array(*map(F.lit, sorted(trigrams)))
    lower = texts.select("doc", F.lower("text").alias("text"))
    return lower.select("doc", F.explode(F.filter(known, lambda t: F.contains(F.col("text"), t))).alias("trigram"))


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc, kinds): the indexed rules that each document may match."""
    needs = [
        (rule.kind, number, len(grams), gram)
        for rule in rules
        for number, grams in enumerate(trigram_query(rule.pattern) or [])
        for gram in grams
    ]
    wanted = texts.sparkSession.createDataFrame(needs, "kind string, alternative int, needed int, trigram string")
    postings = trigram_index(texts, list({n[-1] for n in needs}))
    met = postings.join(F.broadcast(wanted), "trigram").groupBy("doc", "kind", "alternative", "needed")
    # Trigrams are listed once a document; copies of a document only raise the count.
    return met.count().where("count >= needed").groupBy("doc").agg(F.collect_set("kind").alias("kinds"))


def _named(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed only once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_runs(items: Column) -> Column:
    """An array cut into arrays of ``_RUN`` items, at least one."""
    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_RUN))
    return F.transform(firsts, lambda first: F.slice(items, first, _RUN))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of one rule as structs (start, order, stop, kind), in code points.

    Appending to an array copies it, so places are added up in runs of matches,
    and texts with many thousand matches take little more than their share of time.
    """
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pairs = _named(matches, lambda m: F.arrays_zip(F.slice(between, 1, F.size(m)).alias("gap"), m.alias("match")))
    runs = _named(pairs, _in_runs)
    length = lambda pair: F.length(pair["gap"]) + F.length(pair["match"])

    def next_run(state: Column, run: Column) -> Column:
        size = F.aggregate(run, F.lit(0), lambda total, pair: total + length(pair))
        return F.struct((state["at"] + size).alias("at"), F.concat(state["begins"], F.array(state["at"])).alias("begins"))

    def next_match(state: Column, pair: Column) -> Column:
        stop = state["at"] + length(pair)
        value = F.regexp_extract(pair["match"], rule.pattern, rule.group) if rule.group else pair["match"]
        one = F.struct((stop - F.length(pair["match"])).alias("start"), F.lit(order).alias("order"), stop.alias("stop"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(value) >= rule.least, F.concat(state["found"], F.array(one))).otherwise(state["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    no_begins = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins"))
    found_in = lambda run, begin: F.aggregate(run, F.struct(begin.alias("at"), F.array().cast(SPANS).alias("found")), next_match)["found"]
    return _named(runs, lambda r: F.flatten(F.zip_with(r, F.aggregate(r, no_begins, next_run)["begins"], found_in)))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with a new last column of structs (start, order, stop, kind) by start, then by the rules' order.

    Offsets count code points from 0, the stop is exclusive, and spans of
    different rules may overlap.  Null and empty texts have none.  Rows keep
    all their columns, repeated rows included.  The new column is called
    ``column``; if ``docs`` has one of that name, underscores come before it.
    """
    key = F.xxhash64("text")
    texts = docs.where("text IS NOT NULL").select(key.alias("doc"), "text")
    doc, kinds, spans = (unused(docs, name) for name in ("doc", "kinds", column))
    named = candidates(texts, rules).select(F.col("doc").alias(doc), F.col("kinds").alias(kinds))
    none = F.array().cast(SPANS)
    found = []
    for order, rule in enumerate(rules):
        indexed = trigram_query(rule.pattern) is not None
        # A long enough run is looked for first, so that most texts are passed over quickly.
        worth = F.array_contains(kinds, rule.kind) if indexed else F.col("text").rlike(_long_enough(rule))
        found.append(F.when(worth, _spans(F.col("text"), rule, order)).otherwise(none))
    joined = docs.join(named, F.xxhash64(docs["text"]) == named[doc], "left")
    return joined.withColumn(spans, F.array_sort(F.concat(*found))).drop(doc, kinds)


def _long_enough(rule: Rule) -> str:
    """For a rule that repeats one class, the same with its least length; else the rule's own pattern."""
    return f"{rule.pattern[:-1]}{{{rule.least}}}" if rule.group == 0 and rule.pattern.endswith("]+") and rule.pattern[0] == "[" else rule.pattern


def redact(docs: DataFrame, mask: str = "[SECRET]", column: str = "secrets") -> DataFrame:
    """``docs`` with every span of ``column`` in ``text`` replaced by ``mask`` and that column dropped."""
    text = F.col("text")

    def next_run(state: Column, run: Column) -> Column:
        stop = F.greatest(state["at"], F.array_max(F.transform(run, lambda span: span["stop"])))
        one = F.struct(state["at"].alias("begin"), F.substring(text, state["at"] + 1, stop - state["at"]).alias("text"), run.alias("spans"))
        return F.struct(stop.alias("at"), F.concat(state["parts"], F.array(one)).alias("parts"))

    def masked(part: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            before = F.substring(part["text"], state["at"] - part["begin"] + 1, span["start"] - state["at"])
            out = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mask))).otherwise(state["out"])
            return F.struct(out.alias("out"), F.greatest(state["at"], span["stop"]).alias("at"))

        return F.aggregate(part["spans"], F.struct(F.lit("").alias("out"), part["begin"].alias("at")), step)["out"]

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<begin:int,text:string,spans:{SPANS}>>").alias("parts"))
    clean = _named(
        F.aggregate(_in_runs(F.col(column)), none, next_run),
        lambda done: F.concat(F.array_join(F.transform(done["parts"], masked), ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    return docs.withColumn("text", F.when(F.size(column) > 0, clean).otherwise(text)).drop(column)


def spans_text(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the spans of the three basic kinds."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
    )
