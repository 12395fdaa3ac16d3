"""Rearrange documents for fill-in-the-middle training.

A document is cut into a prefix, a middle and a suffix, which are written in
another order behind markers.  Each part travels as small pieces that carry
their place in the output; one shuffle brings a document's pieces together in
that order, and they are read as a stream, so no task holds a long document
whole.  To restore a text, the output is taken apart at its markers, and the
pieces are sorted again within the same tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
SECTION = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # their order in the original text
END = 3  # the last piece of a document holds what was found out about it
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
UNIT = re.compile(f"{SPACE}*{WORD}|{SPACE}+")
PIECE_UNITS = 500
DOCUMENT = "key long, row long"
OUTPUT_PIECE = f"{DOCUMENT}, place int, text string, doc_id string, units long, form string"
ORIGINAL_PIECE = f"{DOCUMENT}, section int, place int, text string, doc_id string, units long, form string, prefix_chars long, middle_chars long, output_sha256 string"
DIGESTS = "doc_id string, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def _draw(number: int, seed: int) -> Column:
    """The document's ``number``-th random number below 2**32; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def _with_form(docs: DataFrame, seed: int, rearranged: int, suffix_first: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(3, seed) % 100 >= rearranged)
    form = F.when(plain, "plain").when(_draw(4, seed) % 100 < suffix_first, "spm").otherwise("psm")
    return docs.select("doc_id", text.alias("text"), form.alias("form"))


def _cut(text: str, first: int, second: int) -> tuple[int, dict[str, list[str]]]:
    """The number of units, and the pieces of each part."""
    ends = [0, *(unit.end() for unit in UNIT.finditer(text))]
    n = len(ends) - 1
    low, high = sorted((first % (n + 1), second % (n + 1)))
    parts = {}
    for marker, start, stop in ((PREFIX, 0, low), (MIDDLE, low, high), (SUFFIX, high, n)):
        edges = [*range(start, stop, PIECE_UNITS), stop]
        parts[marker] = [text[ends[a] : ends[b]] for a, b in zip(edges[:-1], edges[1:])]
    return n, parts


def _emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in OUTPUT_PIECE.split(", ")]
    for batch in batches:
        rows, chars = [], 0
        for key, row, doc_id, text, form, first, second in batch.itertuples(index=False):
            n, parts = _cut(text, first, second)
            rows.append((key, row, 0, None, doc_id, n, form))
            pieces = [piece for marker in ORDER[form] for piece in (marker, *parts[marker])]
            rows.extend((key, row, place, piece, None, None, None) for place, piece in enumerate(pieces, 1))
            chars += len(text)
            if chars > 8_000_000:
                yield pd.DataFrame(rows, columns=columns)
                rows, chars = [], 0
        yield pd.DataFrame(rows, columns=columns)


def output_pieces(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The pieces of rearranged documents (key, row, place, text); place 0 carries doc_id, units and form.

    ``docs`` has doc_id, text and form, and no plain documents.  ``key`` and
    ``row`` tell documents apart even if their ids or whole rows repeat.
    """
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("string").alias("doc_id"), "text", "form", _draw(1, seed).alias("first"), _draw(2, seed).alias("second"),
    )
    return rows.mapInPandas(_emit, OUTPUT_PIECE)


def _assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest each output as it streams by, and number its pieces as they stood in the original."""
    columns = [c.split()[0] for c in ORIGINAL_PIECE.split(", ")]
    head = digest = None
    section, chars = 0, [0, 0, 0]

    def finished():
        return (*head[:2], END, 0, None, *head[2:], chars[0], chars[1], digest.hexdigest())

    for batch in batches:
        rows = []
        for key, row, place, text, doc_id, units, form in batch.itertuples(index=False):
            if place == 0:
                if head:
                    rows.append(finished())
                head, digest, chars = (key, row, doc_id, int(units), form), hashlib.sha256(), [0, 0, 0]
                continue
            digest.update(text.encode())
            if text in SECTION:
                section = SECTION[text]
            else:
                chars[section] += len(text)
                rows.append((key, row, section, place, text, *[None] * 6))
        yield pd.DataFrame(rows, columns=columns)
    if head:
        yield pd.DataFrame([finished()], columns=columns)


def _restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest the original texts that the sorted pieces make."""
    columns = [c.split()[0] for c in DIGESTS.split(", ")]
    digest = hashlib.sha256()
    for batch in batches:
        rows = []
        for _, _, section, _, text, doc_id, units, form, prefix, middle, output in batch.itertuples(index=False):
            if section == END:
                rows.append((doc_id, int(units), form, int(prefix), int(middle), output, digest.hexdigest()))
                digest = hashlib.sha256()
            else:
                digest.update(text.encode())
        yield pd.DataFrame(rows, columns=columns)


def rearranged_digests(docs: DataFrame, seed: int = 42, rearranged: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256), one row per document.

    ``rearranged`` percent of the documents are rearranged, and ``suffix_first``
    percent of these with the suffix first.  Null and empty texts, and texts
    that hold a marker, stay plain; plain documents are their own output and
    are digested where they are read.  Rows may repeat, and other columns of
    ``docs`` are not looked at.
    """
    forms = _with_form(docs, seed, rearranged, suffix_first)
    units = F.regexp_count("text", F.lit(WORD)) + F.col("text").rlike(rf"{SPACE}\z").cast("int")
    none = F.lit(None).cast("long")
    digest = F.sha2("text", 256)
    plain = forms.where("form = 'plain'").select(
        "doc_id", units.cast("long").alias("n"), "form", none.alias("prefix_chars"), none.alias("middle_chars"),
        digest.alias("output_sha256"), digest.alias("restored_sha256"),
    )
    in_output_order = output_pieces(forms.where("form != 'plain'"), seed).repartition("key").sortWithinPartitions("key", "row", "place")
    in_text_order = in_output_order.mapInPandas(_assemble, ORIGINAL_PIECE).sortWithinPartitions("key", "row", "section", "place")
    restored = in_text_order.mapInPandas(_restore, DIGESTS).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    return plain.union(restored)


def rearranged_texts(docs: DataFrame, seed: int = 42, rearranged: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, form, text): the training text of every document, by the same rules as ``rearranged_digests``."""
    forms = _with_form(docs, seed, rearranged, suffix_first)
    made = output_pieces(forms.where("form != 'plain'"), seed).groupBy("key", "row").agg(
        F.max("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.max("form").alias("form"),
        F.array_sort(F.collect_list(F.struct("place", "text"))).alias("pieces"),
    )
    return forms.where("form = 'plain'").select("doc_id", "form", "text").union(
        made.select("doc_id", "form", F.array_join("pieces.text", "").alias("text"))
    )


def documents_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged and restored, with digests of both texts."""
    return rearranged_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
