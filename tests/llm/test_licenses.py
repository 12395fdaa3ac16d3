"""License notices planted in made-up prose."""

from storeroom.llm.licenses import TEMPLATES, TemplateIndex, align, find_licenses


def test_alignment():
    assert align("a b c d".split(), "x a b y c d z".split(), 1) == (4, 1, 5)
    assert align("a b c d".split(), [], 0)[0] == 0


def test_planted_notices(spark):
    prose = "It rained all day and nobody went out to sea. " * 30
    rows, expected = [], set()
    for doc, (name, text) in enumerate(TEMPLATES.items()):
        shown = text.upper().replace(", ", " -- ")
        rows.append((doc, f"{prose}é {shown}.\n{prose}", "x"))
        expected.add((doc, name, len(prose) + 2, len(prose) + 2 + len(shown.rstrip('")'))))
    rows += [(50, None, "x"), (51, "", "x"), (52, prose, "x"), (53, "license " * 50_000, "x"), (54, "Licensed under the table", "x")]
    rows += [(60, "Released under the MIT License. Released under the MIT License.", "x")]
    expected |= {(60, "MIT", 0, 30), (60, "MIT", 32, 62)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = find_licenses(docs).collect()
    assert {(r.doc_id, r.license, r.start, r.stop) for r in found} == expected and len(found) == len(expected)
    assert find_licenses(docs.limit(0)).count() == 0


def test_notice_after_turkish_capitals():
    before = "İSTANBUL VE İZMİR İÇİN " * 20
    text = before + "Released under the MIT License."
    assert TemplateIndex(TEMPLATES).search(text, 0.8) == [("MIT", len(before), len(text) - 1, 1.0)]


def test_versions_and_variants_are_told_apart():
    index = TemplateIndex(TEMPLATES)
    named = lambda text: [name.split(" (")[0] for name, *_ in index.search(text, 0.8)]
    assert named("Licensed under CC BY 4.0") == ["CC-BY-4.0"]
    assert named("Licensed under CC BY-NC-SA 3.0.") == ["CC-BY-NC-SA-3.0"]
    assert named("This work is licensed under the GNU General Public License, version 2") == ["GPL-2.0"]
    assert named("This work is licensed under the GNU General Public License, version 9") == []
    assert named("This work is licensed under the GNU Lesser General Public License, version 2.1") == ["LGPL-2.1"]
    assert named("Licensed under the Apache License, Version 1.1") == ["Apache-1.1"]
    assert named("Released under the XYZ License") == []
    assert named("// SPDX-License-Identifier: MPL-2.0") == ["MPL-2.0"]


def test_changed_full_text():
    text = TEMPLATES["Apache-2.0 (full text)"].split()
    for at in range(30, len(text), 11):
        text[at] = "changed"
    text.insert(700, "and twenty more words " * 5)
    (name, start, stop, coverage), = TemplateIndex(TEMPLATES).search("Before. " + " ".join(text) + " After.", 0.8)
    assert (name, start, stop) == ("Apache-2.0 (full text)", 8, 8 + len(" ".join(text))) and 0.8 < coverage < 0.95
