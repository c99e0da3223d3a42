"""Held-out accuracy and odd rows of the quality, language and toxicity scores. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from voltgrid.llm import language, quality, toxicity
from voltgrid.llm.common import WordHasher

WORDS = {
    "en": "the river ran past an old stone house where three children played with their small brown dog".split(),
    "de": "der fluss lief an einem alten haus vorbei wo drei kinder mit ihrem kleinen braunen hund spielten".split(),
    "fr": "la rivière passait près d'une vieille maison où trois enfants jouaient avec leur petit chien brun".split(),
}


def sentence(rng, lang="en", n=40):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def spoiled(rng):
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join([rng.choice(WORDS["en"])] * 50)
    return sentence(rng).upper().replace(" ", "!! ") if kind == 1 else sentence(rng).replace(" ", " | ")


def test_quality_from_good_and_mixed_texts_only(spark):
    rng = random.Random(5)
    good = [rng.random() < 0.7 for _ in range(900)]
    rows = [(i, sentence(rng, n=rng.randrange(15, 80)) if g else spoiled(rng), 1) for i, g in enumerate(good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    trusted = spark.createDataFrame([(i,) for i in range(0, 600) if good[i]] + [(None,), (0,)], "doc_id long")
    model = quality.quality_model(docs.filter("doc_id < 600"), trusted)
    assert abs(model.prior - 0.7) < 0.12
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(docs.text, model).alias("s")).collect()}
    assert np.mean([(got[i] >= 0.5) == good[i] for i in range(600, 900)]) > 0.95


def test_prior_estimate():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(2, 1, 6000), rng.normal(-2, 1, 3000)
    assert abs(quality.estimate_prior(good[:3000], np.concatenate((good[3000:], bad[:1000]))) - 0.75) < 0.06


def test_features_do_not_depend_on_the_batch():
    rng = random.Random(2)
    texts = [None, "", "a", "é!", sentence(rng), spoiled(rng), "x " * 100_000, sentence(rng)]
    whole = quality.text_features(pa.array(texts), WordHasher())
    single = np.concatenate([quality.text_features(pa.array([t], pa.string()), WordHasher()) for t in texts])
    assert np.allclose(whole, single) and np.isfinite(whole).all()


def test_scores_without_any_training_text(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    some = spark.createDataFrame([(1, "Some text"), (2, None), (None, "")], "doc_id long, text string")
    assert [r[0] for r in some.select(quality.quality_score(some.text, quality.quality_model(docs, docs))).collect()] == [0.5] * 3
    assert {tuple(r[0]) for r in some.select(language.language(some.text, language.language_model(docs))).collect()} == {("und", 0.0)}
    scores = some.select(toxicity.toxicity_score(some.text, toxicity.toxicity_model(docs, docs))).collect()
    assert all(r[0] < 0.1 for r in scores)


def test_language_held_out(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, rng.randrange(3, 30)), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=300))]
    rows += [(900, None, "en"), (901, "123 !?", "en"), (902, "", "de"), (903, "text without a language", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.language_model(docs.filter("doc_id < 200 or doc_id >= 900"))
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.language(docs.text, model).alias("found")).collect()}
    assert np.mean([got[i].lang == rows[i][2] for i in range(200, 300)]) > 0.97
    assert [got[i].lang for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_sums_equal_a_plain_loop():
    rng = np.random.default_rng(0)
    model = language.LanguageModel(["a", "b"], np.log(rng.random((2, language.BUCKETS))), np.log([0.5, 0.5]))
    texts = ["", "añb c", "x", "hello world"]
    joined = "".join(texts).encode()
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    both = model.score(np.frombuffer(joined, np.uint8), offsets)
    alone = [model.score(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())])) for t in texts]
    assert both[0].tolist() == [int(a[0][0]) for a in alone]
    assert np.allclose(both[1], [a[1][0] for a in alone])


@pytest.mark.parametrize("text, hits", [
    ("You IDIOT!", 1), ("1d10t", 1), ("іdіоt", 1), ("ｉｄｉｏｔ", 1), ("ídiöt***", 1), ("idiots", 0), ("an idiot-proof lid", 1), ("an idiot proof lid", 0),
    ("the trash can", 0), ("the trash can, you trash", 1), ("", 0), ("clownish", 0), ("vexling vexlings", 2), ("subvexling", 0),
])
def test_terms_after_folding(text, hits):
    terms = dict.fromkeys(toxicity.TERMS, 1.0) | {"vexling*": 1.0}
    assert len(toxicity.hit_weights(text, toxicity.build_automaton(terms))) == hits


def test_toxicity_learns_new_stems(spark):
    rng = random.Random(6)
    toxic = [rng.random() < 0.3 for _ in range(600)]
    spike = lambda text: text.replace(" ", f" grumpf{rng.choice(['er', 'en', 'o'])} ", 2)
    rows = [(i, f"{i} " + (spike(sentence(rng)) if t else sentence(rng)), int(t)) for i, t in enumerate(toxic)] + [(None, "grumpfer", 0), (700, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.toxicity_model(docs.select("doc_id", "text", docs.toxic.alias("__id")), docs.filter("doc_id < 400").select("doc_id", "toxic"))
    assert "grumpf*" in model.terms
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(docs.text, model).alias("s")).collect()}
    assert np.mean([(got[i] >= 0.7) == toxic[i] for i in range(400, 600)]) > 0.98


def test_exceptions_excuse_only_the_terms_inside_them():
    """Long made-up texts finish fast and agree with a comparison of every term with every phrase."""
    terms = dict.fromkeys(toxicity.TERMS, 1.0)
    automaton = toxicity.build_automaton(terms)
    assert toxicity.hit_weights("trash can " * 100_000, automaton) == []
    rng = random.Random(8)
    for _ in range(50):
        text = " ".join(rng.choice(["trash", "can", "clown", "fish", "class", "guinea", "pig", "iron", "car"]) for _ in range(30))
        spans = lambda entries: [(i, i + len(e)) for e in entries for i in range(len(text)) if f" {text} ".startswith(f" {e} ", i)]
        excused = spans(toxicity.EXCEPTIONS)
        assert len(toxicity.hit_weights(text, automaton)) == sum(not any(x <= a and b <= y for x, y in excused) for a, b in spans(terms))


def test_texts_with_the_same_opening_share_their_weight(spark):
    """Made-up forum posts: the hundred copies of one toxic post hold a harmless word that no other post has."""
    rng = random.Random(9)
    posts = [(f"Post {i}: {sentence(rng)}", 0.0) for i in range(400)]
    posts += [(f"Post {i}: {sentence(rng)} grumpfer", 1.0) for i in range(100)]
    posts += [("A post that has been copied again and again: grumpfer walrusses " + str(i), 1.0) for i in range(100)]
    stems = toxicity.learned_stems(spark.createDataFrame(posts, "text string, toxic double"))
    assert [s for s in stems if s.startswith("g")] == ["grumpfer*"] and not [s for s in stems if s.startswith("w")]
