"""Benchmark items planted in documents, exact and edited, and edit distances against a plain table."""

import random

from storeroom.llm.decontaminate import find_items, least_edits, normalized


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_matches_a_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        item, text = (bytes(rng.choices(b"abc", k=rng.randrange(1, n))) for n in (20, 40))
        assert least_edits(item, text) == plain_edits(item, text)


def test_planted_items(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, prose(rng.randint(14, 60))) for i in range(40)] + [(90, None), (91, ""), (92, "?!"), (93, "zebra crossing"), (1, None)]
    rows, expected = [], set()
    for doc in range(120):
        text = prose(200)
        if doc % 3 == 0:
            item = doc % 40
            passage = items[item][1].split()
            if doc % 2:  # a word in fifteen is changed
                for i in range(3, len(passage), 15):
                    passage[i] = "other"
            text = f"{text}\n{' '.join(passage).upper()}. {prose(50)}"
            expected.add((doc, item))
        elif doc % 3 == 1:  # half an item is no leak
            text += " " + " ".join(items[doc % 40][1].split()[::2])
        rows.append((doc, text, 0))
    rows += [(500, None, 0), (501, "", 0), (502, "a Zebra  crossing!", 0), (503, "zebra crossings", 0), (504, items[5][1], 0), (505, "x" * 200_000, 0)]
    expected |= {(502, 93), (504, 5)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_items(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert find_items(docs.limit(0), table).count() == 0
    assert find_items(docs, table.limit(0)).count() == 0


def edited(rng, text, share):
    """``text`` with a share of its letters dropped, changed or followed by another one."""
    at = set(rng.sample(range(len(text)), int(len(text) * share)))
    change = lambda c: rng.choice(["", rng.choice("etaoin"), c + rng.choice("etaoin")])
    return "".join(change(c) if i in at else c for i, c in enumerate(text))


def test_edits_up_to_the_threshold_against_an_exhaustive_search(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, prose(rng.randint(15, 60))) for i in range(50)]
    texts = [f"{prose(20)} {edited(rng, items[i % 50][1], (i % 20) / 100)} {prose(20)}" for i in range(200)]
    leaks = set()
    for doc, text in enumerate(texts):
        for item, passage in items:
            if least_edits(normalized(passage), normalized(text)) <= 0.2 * len(normalized(passage)):
                leaks.add((doc, item))
    found = find_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert found <= leaks and len(leaks) > 190
    assert len(found) >= 0.97 * len(leaks)
    dense = {(doc, item) for doc, item in leaks if doc % 20 >= 17}  # 17 to 19 letters in a hundred
    assert len(found & dense) >= 0.9 * len(dense)
