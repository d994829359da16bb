"""Language, toxicity, decontamination and licence operators on small made-up texts."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from kestrel.llm import license_scan, queries
from kestrel.llm.language import fit_languages, identify_language
from kestrel.llm.toxicity import WordScores, fit_toxicity, toxicity_score, train, words_of

WORDS = {
    "en": "the river runs through green hills and every morning people walk along its quiet banks".split(),
    "de": "der fluss durchquert gruene huegel und jeden morgen gehen menschen an seinen ruhigen ufern".split(),
}


def made_up_text(language: str, seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[language], k=words))


def test_languages(spark):
    rows = [(i, made_up_text(lang, i), lang) for i, lang in enumerate(["en", "de"] * 40)]
    labelled = spark.createDataFrame([*rows, (None, "odd", None), (98, None, "en")], "doc_id long, text string, lang string")
    model = fit_languages(labelled)
    assert model.languages == ["de", "en"]
    texts = [made_up_text("en", 900), made_up_text("de", 901), None, "", "12 + 3!", made_up_text("de", 5) * 500]
    found = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", identify_language(F.col("text"), model).alias("f"))
    assert [r.f.lang for r in found.orderBy("n").collect()] == ["en", "de", "und", "und", "und", "de"]
    empty = fit_languages(labelled.limit(0))
    assert empty.languages == []
    assert {r[0] for r in labelled.select(identify_language(F.col("text"), empty)["lang"]).collect()} == {"und"}


def test_toxicity_finds_unseen_misspellings(spark):
    # Made-up texts; "blorgface" stands for an insult.
    rows, labels = [], []
    for i in range(300):
        toxic = i % 3 == 0
        words = made_up_text("en", i, 80).split()
        if toxic:
            words[i % 80] = "blorgface"
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([*labels, (None, 1), (5000, 1), (3, None)], "doc_id long, toxic int"))
    clean = made_up_text("en", 999, 3000)
    texts = [clean, clean + " you blorgface " + clean, clean + " you blorgfacee " + clean, made_up_text("en", 7), None, ""]
    scores = [r[0] for r in spark.createDataFrame(list(enumerate(texts)), "n int, text string").orderBy("n").select(toxicity_score(F.col("text"), model)).collect()]
    assert scores[1] > 0.7 and scores[4:] == [0, 0]
    assert scores[2] > 10 * max(scores[0], scores[3])
    untrained = fit_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(F.max(toxicity_score(F.col("text"), untrained))).first()[0] < 0.01


def test_toxicity_reads_texts_without_spaces_to_the_end():
    # Made-up texts; "blorgface" stands for an insult.
    texts = [made_up_text("en", i, 80) + " blorgface" * (i % 3 == 0) for i in range(300)]
    scores = WordScores(train(texts, [int(i % 3 == 0) for i in range(300)]).weights)
    clean = made_up_text("en", 999, 300).replace(" ", "")
    highest = lambda text: max(scores.of([words_of(text)])[0])
    for place in (0, 50, 101, 700, len(clean)):
        assert highest(clean[:place] + "blorgface" + clean[place:]) > 2 * max(0, highest(clean)) + 0.1
    assert words_of("a" * 100 + " b") == ["a" * 100, "b"]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("All rights reserved. CC-BY", [("reserved", True, 0), ("reserved", False, 0), ("cc-by", True, 3)]),
        ("x Released undr the MIT Licence", [("mit", False, 1)]),
        ("all right preserved by the general", []),
        ("all right reservd all rights reserved", [("reserved", False, 0), ("reserved", True, 3), ("reserved", False, 3)]),
        ("released under the BSD license", [("bsd", False, 0)]),
        ("released under the GPL license or the new license", []),
        ("licensed under the same license", []),
        ("Licensed under CC BY 4.0", [("cc-by", True, 2)]),
        ("Licensed under CC BY SA", [("cc-by", True, 2)]),
        ("licenced under the apahce license", [("apache", False, 0)]),
        (None, []),
        ("", []),
    ],
)
def test_license_notices(text, labels):
    notices = [license_scan.prepare(n, *named) for n, named in license_scan.NOTICES.items()]
    found = license_scan.scan(text, license_scan.BASE_PHRASES, notices)["found"]
    assert [(f["label"], f["exact"], f["first_word"]) for f in found] == labels


def _edits(a, b):
    """Edit distance, by the plain table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_license_notices_match_all_places():
    notices = [license_scan.prepare(n, *named) for n, named in license_scan.NOTICES.items()]
    chance = random.Random(6)
    for _ in range(150):
        notice = chance.choice(notices)
        letters = list(notice.text.decode())
        for _ in range(chance.randrange(notice.edits + 2)):
            letters[chance.randrange(len(letters))] = chance.choice("aeiou ")
        text = f" {made_up_text('en', 1, 5)} {' '.join(''.join(letters).split())} {made_up_text('en', 2, 5)} ".encode()
        near = [text[i:j] for i in range(len(text)) for j in range(i + len(notice.text) - 3, i + len(notice.text) + 4) if j <= len(text)]
        least = min(_edits(t, notice.text) for t in near)
        named = license_scan._names(text.split(), notice.name)
        assert [s[2] for s in license_scan.fuzzy_spans(text, notice)] == [least] * (named and least <= notice.edits)


def test_held_out_labels_change_nothing(spark, tmp_path):
    rows = [(i, made_up_text("en", i, 30) + " blorgface" * (i % 3 == 0)) for i in range(240)]  # a made-up insult
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/a/documents.parquet")
    scores = []
    for turned in (False, True):
        held_out = lambda i: zlib.crc32(str(i).encode()) % 3 == 1
        labels = [(i, int((i % 3 == 0) != (turned and held_out(i)))) for i in range(240)]
        folder = f"{tmp_path}/{'b' if turned else 'a'}"
        if turned:
            spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        found = queries.toxicity_scores(spark, folder).collect()
        assert {r.doc_id for r in found if r.held_out} == {i for i in range(240) if held_out(i)}
        scores.append({r.doc_id: r.score for r in found})
    assert scores[0] == scores[1]


def test_too_many_languages_are_an_error(spark):
    rows = spark.range(6).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.col("id").cast("string").alias("lang"))
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(rows, max_languages=5)
