"""Language identification on small made-up texts, held out from training."""

from __future__ import annotations

import random

import pytest

from remitflow.llm import language

WORDS = {
    "en": "the of and that with which from this would their house water winter through should night",
    "de": "der die und nicht mit eine auch nach werden über Haus Wasser Winter durch sollte Nacht",
    "fr": "le la les dans avec une pour être était maison eau hiver vers devrait nuit toujours",
    "es": "el los las con una para está había casa agua invierno hacia debería noche siempre año",
}
SCHEMA = "doc_id long, text string, lang string, score double, draw string, row int"


def sentence(lang: str, seed: int, words: int = 40) -> str:
    draw = random.Random(f"{lang} {seed}")
    return " ".join(draw.choice(WORDS[lang].split()) for _ in range(words)) + "."


def documents(spark, rows):
    """Documents of (id, text, language), with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, lang, 0.5, "x", 3) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, sentence(lang, i), lang) for lang in WORDS for i in range(40)]
    copies = [(500 + i, sentence("en", 1), "en") for i in range(200)]
    return language.train(documents(spark, rows + copies + [(900, "no label", None), (901, None, "en")]))


def test_new_texts_are_recognised_long_and_short(spark, model):
    rows = [(i, sentence(lang, 1000 + i, words), lang) for lang in WORDS for i, words in enumerate([400, 60, 15, 8] * 5)]
    got = language.identify(documents(spark, [(j, t, lang) for j, (_, t, lang) in enumerate(rows)]), model).collect()
    right = sum(r.lang_pred == rows[r.doc_id][2] for r in got)
    assert len(got) == len(rows) and right >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in got)


def test_close_languages_are_told_apart_within_their_family(model):
    assert model.families.names == ["Germanic", "Romance"]
    assert {f: v.names for f, v in model.languages.items()} == {"Germanic": ["de", "en"], "Romance": ["es", "fr"]}


def test_odd_texts(spark, model):
    rows = [(1, None, "en"), (2, "", None), (3, " 12 -- !?", "en"), (None, "É", None), (5, "the", "en"), (5, "the", "en"),
            (6, sentence("fr", 7, 60000), None)]
    got = {(r.doc_id, r.lang_pred) for r in language.identify(documents(spark, rows), model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (6, "fr")} <= got and len(got) == 6


def test_nothing_or_one_language_to_learn_from(spark):
    texts = documents(spark, [(1, "some text", "en"), (2, "12", "en")])
    assert language.train(documents(spark, [])) is None
    assert [r.lang_pred for r in language.identify(texts, None).collect()] == ["und", "und"]
    only = language.identify(texts, language.train(texts)).collect()
    assert [(r.lang_pred, r.score) for r in only] == [("en", 1.0), ("und", 0.0)]
    assert language.identify(documents(spark, []), None).count() == 0
