"""Large ids stay exact when other rows of their batch have none."""

import os

import pytest

from storeroom.llm.decontaminate import find_items
from storeroom.llm.licenses import find_licenses
from storeroom.llm.packing import pack_documents
from storeroom.llm.repeats import remove_repeats

LARGE = 2**60 + 1  # no float holds this number
ITEM = "the quick brown fox jumps over the lazy dog while five wizards watch from the old stone bridge"


def operators(spark):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    yield lambda docs: pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    yield lambda docs: find_items(docs, items)
    yield lambda docs: find_licenses(docs, {"made up": ITEM})
    yield remove_repeats


@pytest.mark.parametrize("number", range(4))
def test_ids_beside_nulls(spark, number):
    rows = [(LARGE, f"{ITEM} one"), (None, f"{ITEM} two"), (LARGE + 2, f"{ITEM} three")]
    found = list(operators(spark))[number](spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert {r.doc_id for r in found.collect()} == {LARGE, None, LARGE + 2}
