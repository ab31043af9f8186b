"""The clause grammar, and held-out accuracy of what is learned; all insults are made-up use."""

import random
from itertools import product

from pyspark.sql import functions as F

from faultline.llm.toxicity import PATTERNS, Model, learn, toxicity_scores, without_toxic

MATCH = Model().matcher()


def matched(text):
    return {name: n for name, n in zip(PATTERNS, MATCH(text), strict=True) if n}


def test_clauses_are_matched_not_words():
    assert matched("What an idiot.") == {"insult": 1}
    assert matched("You are such an idiot!") == {"aimed": 1}
    assert matched("He is not an idiot.") == {"negated": 1}
    assert matched("They said idiot. Idiot!") == {"reported": 1, "insult": 1}
    assert matched("I will hurt you") == {"threat": 1}
    assert matched("It can hurt. You know") == {}
    assert matched(None) == matched("") == {}


def labelled(spark, stem, most=3000):
    """Random prose, a tenth of it with words of one stem that only toxic texts have."""
    generator = random.Random(9)
    rows, labels = [], []
    for i in range(most):
        words = ["".join(generator.choices(["ka", "lo", "mi", "ne", "ru"], k=3)) for _ in range(40)]
        if toxic := i % 10 == 0:
            for at in generator.sample(range(40), 4):
                words[at] = stem + generator.choice(["a", "en", "ig", "os"])
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_unknown_stems_are_learned_and_held_out_texts_recognised(spark):
    documents, labels = labelled(spark, "zwurf")
    model = learn(documents, labels)
    scores = toxicity_scores(documents, model).join(labels, "doc_id").where("held_out")
    wrong = scores.where(F.col("predicted") != F.col("toxic")).count()
    assert scores.count() > 800 and wrong <= 0.01 * scores.count()
    assert without_toxic(documents, model).columns == documents.columns
    assert without_toxic(documents, model).count() == toxicity_scores(documents, model).where("predicted = 0").count()


def test_copies_of_one_toxic_text_teach_nothing_about_its_other_words(spark):
    text = "these plain words stand in one text that somebody copied very often"
    documents = spark.createDataFrame([(i, text if i < 60 else f"other text {i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(300)], "doc_id long, toxic int")
    assert not learn(documents, labels).words


def test_a_rare_insult_is_learned_among_tens_of_thousands_of_common_words(spark):
    generator = random.Random(4)
    common = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)]
    rows = []
    for i in range(40):
        words = generator.sample(common, len(common))
        if i % 2:
            words.insert(generator.randrange(1, len(words)), "zwurf")
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    model = learn(documents, labels)
    assert (model.words, model.stems) == ({"zwurf"}, frozenset())


def test_nulls_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "You idiot, you moron, you trash"), (1, None), (1, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    model = learn(documents, labels)
    rows = toxicity_scores(documents, model).collect()
    assert [r.predicted for r in sorted(rows, key=lambda r: r.score)] == [0, 0, 1]
    assert all(0 <= r.score <= 1 and r.held_out is not None for r in rows)
    assert toxicity_scores(documents.limit(0), model).count() == 0


def test_a_target_counts_on_both_sides_of_an_insult():
    match, names = Model().matcher(), list(PATTERNS)
    for text in ("you are an idiot", "idiot, that is what you are", "Idiot! you said"):
        counts = dict(zip(names, match(text), strict=True))
        assert counts["aimed"] == (0 if "!" in text else 1), text
