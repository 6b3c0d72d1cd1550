"""Quality, toxicity and language learned from small made-up tables."""

import random

from pyspark.sql import functions as F

from feedwright.llm.byte_pair_encoding import default_vocabulary
from feedwright.llm.language_id import UNKNOWN, identify_language, train_language_model
from feedwright.llm.quality import quality_score, train_quality_model
from feedwright.llm.toxicity import swap_identity_terms, toxicity_score, train_toxicity_model

ENGLISH = "the of and to in is that it was for on are with as they at be this have from".split()
GERMAN = "der die und das ist nicht von mit den auf ein sich dem auch wird bei nach durch".split()


def _text(draw, words, size=40):
    return " ".join(draw.choices(words, k=size))


def test_language(spark):
    draw = random.Random(1)
    rows = [(k, _text(draw, GERMAN if k % 2 else ENGLISH), "de" if k % 2 else "en") for k in range(80)] + [(90, None, "en"), (91, "x", None)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), default_vocabulary())
    texts = spark.createDataFrame([("und das ist",), ("that was for",), (None,), ("12 !",), ("",)], "text string")
    found = [r[0].lang for r in texts.select(identify_language(F.col("text"), model)).collect()]
    assert found == ["de", "en", UNKNOWN, UNKNOWN, UNKNOWN]


def test_language_is_learned_from_whole_long_words(spark):
    rows = [(k, "ab" * 16 + ("und" if k % 2 else "the") * 10, "de" if k % 2 else "en") for k in range(40)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), default_vocabulary())
    texts = spark.createDataFrame([("undundund",), ("thethethe",)], "text string")
    assert [r[0].lang for r in texts.select(identify_language(F.col("text"), model)).collect()] == ["de", "en"]


def test_toxicity_ignores_neutral_mentions(spark):
    draw = random.Random(2)
    # Made up for the test: insults stand next to one group more often than next to others.
    rows = [(_text(draw, ENGLISH) + (" women idiot" if k % 2 else " people"), k % 2) for k in range(200)]
    model = train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    texts = spark.createDataFrame([("women at this",), ("an idiot at this",), (None,)], "text string")
    neutral, toxic, empty = [r[0] for r in texts.select(toxicity_score(F.col("text"), model)).collect()]
    assert neutral < 0.5 < toxic and empty < 0.5
    assert swap_identity_terms("Women and xwomen") == "men and xwomen"


def test_quality_from_good_and_unlabelled(spark):
    draw = random.Random(3)
    good = [(_text(draw, ENGLISH) + ".",) for _ in range(3000)]
    bad = [("$$$ !!! 99 " * draw.randint(3, 20),) for _ in range(1500)]
    trusted = spark.createDataFrame(good[:1000], "text string")
    model = train_quality_model(trusted, spark.createDataFrame(good[1000:] + bad, "text string"))
    texts = spark.createDataFrame([good[0], bad[0], (None,)], "text string")
    high, low, empty = [r[0] for r in texts.select(quality_score(F.col("text"), model)).collect()]
    assert high > 0.5 > low and 0 <= empty <= 1
