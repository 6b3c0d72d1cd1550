"""Themes that run through the free texts of survey submissions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import strip_whitespace
from feedwright.operators.survey import first_copies

NOTES = ("strategic_challenges_notes", "blockers_notes", "recurring_decision_questions")
RESULT = "theme int, words array<string>, company string, submissions long, texts long, latest timestamp"


def note_themes(submissions: DataFrame, themes: int = 8, words_per_theme: int = 8, vocabulary: int = 50_000,
                raised_from: float = 0.25, language: str = "italian") -> DataFrame:
    """Which companies raise which themes in their notes, criticalities and recurring decision questions.

    A topic model (latent Dirichlet allocation) is fitted to all texts, each note or
    criticality being one. A text raises every theme that makes up at least
    ``raised_from`` of it. One row per theme and company (trimmed; null if unnamed),
    with the theme's most typical words, the submissions and texts that raise it, and
    when that last happened. Re-delivered submissions count once. Texts without
    words, apart from stop words of ``language``, have no theme.

    ``vocabulary`` bounds the model's size: of more distinct words, the most frequent
    ones are used.
    """
    texts = F.concat(F.array(*NOTES), F.coalesce(F.col("areas.criticality"), F.array().cast("array<string>")))
    words = (first_copies(submissions)
             .select("submission_id", "submitted_at", F.nullif(strip_whitespace("company_name"), F.lit("")).alias("company"),
                     F.explode(F.array_compact(texts)).alias("text"))
             .withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{2,})"))).drop("text"))
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    told = (StopWordsRemover(inputCol="words", outputCol="told", stopWords=stop_words).transform(words)
            .where(F.size("told") > 0).drop("words").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if told.isEmpty():
            return submissions.sparkSession.createDataFrame([], RESULT)
        counter = CountVectorizer(inputCol="told", outputCol="features", vocabSize=vocabulary).fit(told)
        model = LDA(k=themes, seed=17, maxIter=20).fit(counter.transform(told))
    finally:
        told.unpersist()
    typical = F.array(*[F.array(*[F.lit(counter.vocabulary[i]) for i in topic["termIndices"]])
                        for topic in model.describeTopics(words_per_theme).orderBy("topic").collect()])
    shares = model.transform(counter.transform(told)).select(
        "submission_id", "submitted_at", "company", F.posexplode(vector_to_array("topicDistribution")).alias("theme", "share"))
    return (shares.where(F.col("share") >= raised_from).groupBy("theme", "company")
            .agg(F.count_distinct("submission_id").alias("submissions"), F.count(F.lit(1)).alias("texts"),
                 F.max("submitted_at").alias("latest"))
            .select("theme", typical[F.col("theme")].alias("words"), "company", "submissions", "texts", "latest"))
