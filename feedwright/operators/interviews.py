"""Preparation of follow-up interviews from survey submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import strip_whitespace
from feedwright.operators.survey import first_copies


def _text(column: str) -> Column:
    return F.nullif(strip_whitespace(column), F.lit(""))


def interview_plan(submissions: DataFrame, tension: DataFrame) -> DataFrame:
    """Per company and affected area: what was reported, whom to ask, and how tense the situation is.

    ``tension`` has submission_id and Score_1. Columns: company (trimmed), area,
    submissions, criticalities (distinct texts, sorted), contacts (distinct pairs
    of email and name, sorted, nulls first) and max_tension. The case of an email
    doesn't matter. Submissions without a company name are one company, areas
    without a name one area. Re-delivered submissions change nothing.
    """
    named = (first_copies(submissions)
             .select("submission_id", _text("company_name").alias("company"), F.explode("areas").alias("a"))
             .where("a is not null")
             .select("submission_id", "company", "a.area", "a.criticality",
                     F.lower(_text("a.owner_email")).alias("email"), _text("a.owner_name").alias("name")))
    contact = F.when(F.col("email").isNotNull() | F.col("name").isNotNull(), F.struct("email", "name"))
    return (named.join(tension.select("submission_id", "Score_1"), "submission_id", "left")
            .groupBy("company", "area")
            .agg(F.count_distinct("submission_id").alias("submissions"),
                 F.array_sort(F.collect_set("criticality")).alias("criticalities"),
                 F.array_sort(F.collect_set(contact)).alias("contacts"),
                 F.max("Score_1").alias("max_tension")))
