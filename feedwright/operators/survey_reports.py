"""Reports over all survey submissions: answers by company profile, and companies against their sector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import strip_whitespace
from feedwright.operators.survey import first_copies, survey_scores

PROFILE_DIMENSIONS = ("location", "employees", "revenue", "sector", "market", "production_strategy")


def _scores(submissions: DataFrame, rules: DataFrame) -> DataFrame:
    """Strategic tension and epistemic maturity per submission: supplied by the form, else computed."""
    return survey_scores(submissions, rules).select(
        "submission_id", F.coalesce("supplied_Score_1", "computed.Score_1").alias("tension"),
        F.coalesce("supplied_Score_2", "computed.Score_2").alias("maturity"))


def _chosen(question: str, options: Column) -> Column:
    """The distinct options chosen in a question, each with the question's name."""
    named = F.filter(F.array_distinct(options), lambda o: o.isNotNull())
    tagged = F.transform(named, lambda o: F.struct(F.lit(question).alias("question"), o.alias("option")))
    return F.coalesce(tagged, F.array().cast("array<struct<question:string,option:string>>"))


def survey_report(submissions: DataFrame, rules: DataFrame) -> DataFrame:
    """How often each answer was chosen, overall and by company profile, and how those who chose it score.

    One row per segment, question and option chosen in it. Segments are all
    submissions (dimension ``total``) and every value of each profile column, null
    included. ``share`` relates the submissions that chose the option to all of the
    segment, also those without an answer. Re-delivered submissions count once.

    Each submission also counts as a nameless answer of its segments. One grouping
    thus gives the sizes of the segments too.
    """
    answers = F.concat(
        *[_chosen(q, F.col(q)) for q in ("challenges", "blockers", "decision_basis", "analytics_ai_risks")],
        _chosen("areas", F.col("areas.area")),
        *[_chosen(q, F.array(q)) for q in ("information_access", "tacit_experts", "analytics_ai_strategy_orientation")],
        F.array(F.struct(F.lit(None).cast("string").alias("question"), F.lit(None).cast("string").alias("option"))))
    segments = F.array(*[F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("segment"))
                         for name, value in [("total", F.lit(None)), *[(d, F.col(d)) for d in PROFILE_DIMENSIONS]]])
    counted = (first_copies(submissions).select("submission_id", answers.alias("answers"), segments.alias("segments"))
               .join(_scores(submissions, rules), "submission_id")
               .select("segments", "tension", "maturity", F.inline("answers"))
               .select("tension", "maturity", "question", "option", F.inline("segments"))
               .groupBy("dimension", "segment", "question", "option")
               .agg(F.count(F.lit(1)).alias("submissions"), F.avg("tension").alias("avg_tension"),
                    F.avg("maturity").alias("avg_maturity")))
    size = F.max(F.when(F.col("question").isNull(), F.col("submissions"))).over(Window.partitionBy("dimension", "segment"))
    return (counted.withColumn("segment_size", size).where("question is not null")
            .select("dimension", "segment", "question", "option", "submissions", "segment_size",
                    (F.col("submissions") / F.col("segment_size")).alias("share"), "avg_tension", "avg_maturity"))


def _standing(companies: DataFrame, score: str) -> DataFrame:
    """Per sector and score: companies in the sector and those with a lower score.

    Companies are counted per distinct score first, so a large sector is no large group.
    """
    in_sector = Window.partitionBy("sector")
    lower = F.sum("n").over(in_sector.orderBy(score).rowsBetween(Window.unboundedPreceding, -1))
    return (companies.groupBy("sector", score).agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("sector").alias("_sector"), F.col(score).alias("_score"),
                    (F.sum("n").over(in_sector) - 1).alias("peers"), F.coalesce(lower, F.lit(0)).alias("lower")))


def company_benchmark(submissions: DataFrame, rules: DataFrame) -> DataFrame:
    """Where each company stands against its sector, and how its scores moved since its previous submission.

    One row per company name (trimmed), from its latest submission. Peers are the
    other companies of the sector, each with its own latest submission, so a company
    that answers often weighs no more than others. ``tension_below`` and
    ``maturity_below`` are the shares of peers with a lower score, null without
    peers. The changes are null for a company with one submission.
    """
    named = (first_copies(submissions).withColumn("company", F.nullif(strip_whitespace("company_name"), F.lit("")))
             .where("company is not null"))
    newest_first = Window.partitionBy("company").orderBy(F.desc("submitted_at"), F.desc("submission_id"))
    # Spark keeps only the first two rows per company and task before it shuffles for this limit.
    recent = named.withColumn("place", F.row_number().over(newest_first)).where("place <= 2")
    scored = (recent.select("submission_id", "company", "sector", "place").join(_scores(recent, rules), "submission_id")
              .withColumns({s: F.round(s, 6) for s in ("tension", "maturity")}))
    row = F.struct("submission_id", "sector", "tension", "maturity")
    companies = (scored.groupBy("company")
                 .agg(*[F.any_value(F.when(F.col("place") == place, row), ignoreNulls=True).alias(name)
                        for place, name in ((1, "latest"), (2, "before"))])
                 .join(named.groupBy("company").agg(F.count(F.lit(1)).alias("submissions")), "company")
                 .select("company", "submissions", "latest.*",
                         *[(F.col(f"latest.{s}") - F.col(f"before.{s}")).alias(f"{s}_change") for s in ("tension", "maturity")]))
    result = companies
    for score in ("tension", "maturity"):
        standing = _standing(companies, score)
        result = (result.drop("peers").join(standing, F.col("sector").eqNullSafe(F.col("_sector")) & (F.col(score) == F.col("_score")))
                  .withColumn(f"{score}_below", F.when(F.col("peers") > 0, F.col("lower") / F.col("peers")))
                  .drop("_sector", "_score", "lower"))
    return result.select("company", "submission_id", "submissions", "sector", "tension", "maturity", "peers",
                         "tension_below", "maturity_below", "tension_change", "maturity_change")
