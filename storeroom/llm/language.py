"""Language identification by known words first, then by ever shorter character n-grams.

A word seen in training scores by its log frequency in every language.  An
unseen word is judged by its longest character n-grams that were seen, with
``^`` and ``$`` marking its ends.  A text takes the language whose words score best.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from storeroom.llm.columns import unused

UNKNOWN = "und"
LONGEST_GRAM = 5
TRAINING_ROWS = 1_000  # labelled texts per language the frequencies are taken from
MODEL_ENTRIES = 30_000  # most frequent words, and as many n-grams of each length, kept per language
REMEMBERED = 300_000  # scores of unseen words remembered by a task, to save time only
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies by language; n-grams and whole words (``^word$``) share one table."""

    languages: list[str]
    rows: dict[str, int]  # where each entry's scores lie
    scores: np.ndarray

    def words(self, words: Iterable[str]) -> np.ndarray:
        """One row of scores per word; zeros where not even a single character was seen."""
        found: list[int] = []
        sizes: list[int] = []
        row = self.rows.get
        for word in words:
            marked = f"^{word}$"
            whole = row(marked)
            if whole is not None:
                found.append(whole)
                sizes.append(1)
                continue
            before = len(found)
            for length in range(min(LONGEST_GRAM, len(marked)), 0, -1):
                found += [r for i in range(len(marked) - length + 1) if (r := row(marked[i : i + length])) is not None]
                if len(found) > before:
                    break
            sizes.append(len(found) - before)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        sums = [np.bincount(owner, self.scores[found, i], len(sizes)) for i in range(len(self.languages))]
        return np.transpose(sums) / np.maximum(sizes, 1)[:, None]


def learn_languages(
    labelled: DataFrame, training_rows: int = TRAINING_ROWS, entries: int = MODEL_ENTRIES
) -> LanguageModel:
    """Learn from (text, lang); rows without either teach nothing.

    Uses at most ``training_rows`` texts per language, chosen by a hash of the
    text, and keeps ``entries`` words and n-grams of each length per language,
    so the model's size is bounded however many labelled rows there are.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("order"))
    first = Window.partitionBy("lang").orderBy("order")
    chosen = rows.select("lang", "order").distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= training_rows)
    texts = rows.join(F.broadcast(chosen.select("lang", "order")), ["lang", "order"]).dropDuplicates(["lang", "order"])
    words = texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    words = words.groupBy("lang", "word").count()
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = words.select("lang", "count", marked.alias("word"), F.explode(F.expr(f"sequence(1, {LONGEST_GRAM})")).alias("length"))
    grams = grams.where(F.length("word") > F.col("length")).select(
        "lang", "length", "count",
        F.explode(F.expr("transform(sequence(1, length(word) - length + 1), i -> substring(word, i, length))")).alias("gram"),
    )
    counts = grams.groupBy("lang", "length", "gram").agg(F.sum("count").alias("count")).union(
        words.select("lang", F.lit(0), marked, "count")
    )
    top = Window.partitionBy("lang", "length").orderBy(F.desc("count"), "gram")
    kept = counts.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= entries).drop("rank").toPandas()
    languages = sorted(kept["lang"].unique())
    column = {lang: i for i, lang in enumerate(languages)}
    rows: dict[str, int] = {}
    places = np.array([rows.setdefault(gram, len(rows)) for gram in kept["gram"]], dtype=np.int64)
    columns = kept["lang"].map(column).to_numpy(dtype=np.int64)
    lengths = np.zeros(len(rows), dtype=np.int64)
    lengths[places] = kept["length"]
    scores = np.full((len(rows), len(languages)), 0.5)
    scores[places, columns] += kept["count"]
    for length in np.unique(lengths):  # frequencies are relative to entries of the same kind
        scores[lengths == length] /= scores[lengths == length].sum(axis=0)
    return LanguageModel(languages, rows, np.log(scores))


def language_predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A function from a text column to a struct (lang_pred, score); see ``predict_languages``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        number: dict[str, int] = {}
        table = np.zeros((1024, len(model.languages)))
        for texts in batches:
            out = []
            for text in texts:
                words = _LETTERS.findall((text or "").lower())
                if not any(c.isalpha() for word in words for c in word) or not model.languages:  # ½ is a word without a letter
                    out.append((UNKNOWN, 0.0))
                    continue
                total = np.zeros(len(model.languages))
                for at in range(0, len(words), REMEMBERED):
                    block = words[at : at + REMEMBERED]
                    if len(number) > REMEMBERED:
                        number.clear()
                    new = list(set(block).difference(number))
                    if new:
                        while len(number) + len(new) > len(table):
                            table = np.concatenate([table, np.zeros_like(table)])
                        table[len(number) : len(number) + len(new)] = model.words(new)
                        number.update(zip(new, range(len(number), len(number) + len(new))))
                    total += table[list(map(number.__getitem__, block))].sum(axis=0)
                belief = np.exp(total - total.max())
                best = int(total.argmax())
                out.append((model.languages[best], float(belief[best] / belief.sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with columns lang_pred and score (0 to 1, the share of belief in that language).

    Texts that are null or hold no letter get ``und`` and score 0, and so does
    every text if the model learned no language.  Whole texts are read.  Columns
    that had these names are replaced.
    """
    language = unused(docs, "language")
    found = docs.withColumn(language, language_predictor(docs.sparkSession, model)("text"))
    return found.withColumns({"lang_pred": F.col(f"{language}.lang_pred"), "score": F.col(f"{language}.score")}).drop(language)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: the CRC-32 of its id leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out())
    model = learn_languages(docs.where("NOT held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
