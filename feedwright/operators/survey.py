"""Survey submissions: collapse re-deliveries, encode answers, score, band.

A form webhook may deliver a submission more than once; every job works on
the first copy (earliest received_at) of each submission_id, found with one
grouped ``min_by`` keyed by submission_id. Later operators keep that
partitioning: explodes, broadcast joins and per-submission aggregations do
not shuffle again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import strip_whitespace
from feedwright.operators.joins import join_on

# Multi-select questions and how to read their selected labels.
MULTISELECT_QUESTIONS: tuple[str, ...] = (
    "challenges", "blockers", "decision_basis", "analytics_ai_risks", "areas",
)

# Score components: component -> question whose answers carry its weights.
STRATEGIC_COMPONENTS: dict[str, str] = {
    "Strat_objective": "challenges",
    "Block_severity": "blockers",
    "Strat_tension": "challenge_blockers",
    "Functional_load": "areas",
}
EPISTEMIC_COMPONENTS: dict[str, str] = {
    "Info_access": "information_access",
    "Decision_make": "decision_basis",
    "Know_transfer": "tacit_experts",
}


@dataclass(frozen=True)
class ScoreScale:
    """The documented range of a score; computed scores are capped at ``high``."""

    name: str
    low: float
    high: float


STRATEGIC_TENSION = ScoreScale("Score_1", 0.0, 60.0)
EPISTEMIC_MATURITY = ScoreScale("Score_2", 0.0, 12.0)


def first_copies(submissions: DataFrame) -> DataFrame:
    """One row per submission_id: the copy received first. Copies received at
    the same instant are identical.

    Rows are dealt out by id before they are grouped. Otherwise each task would
    first sort all rows it reads, so its memory would grow with the file.
    """
    cols = submissions.columns
    return (submissions.repartition("submission_id").groupBy("submission_id")
            .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_s"))
            .select("_s.*"))


def _selected(question: str) -> Column:
    if question == "areas":
        return F.transform("areas", lambda a: a["area"])
    return F.col(question)


def multiselect_long(df: DataFrame) -> DataFrame:
    """(submission_id, question, selected) with one row per question."""
    return df.select("submission_id", F.inline(F.array(*[
        F.struct(F.lit(q).alias("question"), _selected(q).alias("selected"))
        for q in MULTISELECT_QUESTIONS])))


def encode_multiselect(submissions: DataFrame) -> DataFrame:
    """One selected flag per offered option of each multi-select question.

    The options of a question are the distinct non-null labels found in it
    anywhere in the table; labels are compared exactly (they contain
    commas, so they are never split). A null list selects nothing.
    """
    options = (multiselect_long(submissions)
               .select("question", F.explode("selected").alias("option"))
               .where(F.col("option").isNotNull())
               .distinct()
               .groupBy("question")
               .agg(F.array_sort(F.collect_list("option")).alias("options"))
               .withColumnRenamed("question", "_q"))
    long = multiselect_long(first_copies(submissions))
    joined = join_on(long, options, ["question"], ["_q"])
    return joined.select(
        "submission_id", "question", F.explode("options").alias("option"), "selected"
    ).select("submission_id", "question", "option",
             F.coalesce(F.array_contains("selected", F.col("option")), F.lit(False)).alias("selected"))


def decode_multiselect(encoded: DataFrame) -> DataFrame:
    """Inverse of ``encode_multiselect``: per submission and question, the
    selected options as a sorted list (empty when none is selected)."""
    return (encoded.groupBy("submission_id", "question")
            .agg(F.array_sort(F.collect_list(F.when(F.col("selected"), F.col("option"))))
                 .alias("selected")))


def challenge_blockers(submissions: DataFrame) -> DataFrame:
    """Each selected challenge with each distinct blocker or severity item of
    its list; an empty or null list gives no rows."""
    first = first_copies(submissions)
    pairs = first.select("submission_id", F.explode("challenge_blockers").alias("challenge", "items"))
    return pairs.select("submission_id", "challenge",
                        F.explode(F.array_distinct("items")).alias("item"))


def area_criticalities(submissions: DataFrame) -> DataFrame:
    """One row per affected area of a submission, fields unchanged."""
    first = first_copies(submissions)
    return first.select("submission_id", F.inline("areas")).select(
        "submission_id", "area", "criticality", "owner_name", "owner_email")


PROFILE_PARTS: tuple[tuple[str, str], ...] = (
    ("Location: ", "location"),
    ("Employees: ", "employees"),
    ("Revenue: ", "revenue"),
    ("Sector: ", "sector"),
    ("Market: ", "market"),
    ("Production strategy: ", "production_strategy"),
)


def profile_text() -> Column:
    """'Label: value' parts joined by '; '; blank or null values are left out."""
    parts = []
    for label, col in PROFILE_PARTS:
        v = strip_whitespace(F.col(col))
        parts.append(F.when(v != F.lit(""), F.concat(F.lit(label), v)))
    return F.concat_ws("; ", *parts)


def company_profile(submissions: DataFrame) -> DataFrame:
    """One profile text per submission to ground the generated feedback."""
    return first_copies(submissions).select("submission_id", profile_text().alias("profile"))


REDACTED_COLUMNS: tuple[str, ...] = (
    "submitted_at", "challenges", "blockers", "challenge_blockers", "areas",
    "information_access", "decision_basis", "tacit_experts",
    "analytics_ai_strategy_orientation", "analytics_ai_risks", "location", "employees",
    "revenue", "sector", "market", "production_strategy", "Score_1", "Score_2",
)


def redact_submissions(submissions: DataFrame) -> DataFrame:
    """Publishable answers: an allow-list of columns; areas keep only the
    area name. Identifiers, names, emails, contacts, notes and free text are
    left out."""
    first = first_copies(submissions)
    areas = F.transform("areas", lambda a: F.struct(a["area"].alias("area")))
    cols = [areas.alias("areas") if c == "areas" else F.col(c) for c in REDACTED_COLUMNS]
    return first.select(*cols)


def late_submissions(submissions: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Copies received more than ``max_delay_seconds`` after submission,
    one per (submission_id, received_at), with the delay in whole seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    return (submissions.select("submission_id", "submitted_at", "received_at")
            .dropDuplicates(["submission_id", "received_at"])
            .where(delay_us > F.lit(max_delay_seconds * 1_000_000))
            .select("submission_id", "submitted_at", "received_at",
                    F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def check_score_ranges(submissions: DataFrame) -> DataFrame:
    """Submissions whose supplied scores fall outside the documented scales."""
    first = first_copies(submissions)
    reasons = F.array_compact(F.array(
        F.when(~F.col("Score_1").between(STRATEGIC_TENSION.low, STRATEGIC_TENSION.high),
               F.lit("score_1_out_of_range")),
        F.when(~F.col("Score_2").between(EPISTEMIC_MATURITY.low, EPISTEMIC_MATURITY.high),
               F.lit("score_2_out_of_range"))))
    return (first.select("submission_id", "Score_1", "Score_2", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


# ------------------------------------------------------------------ scoring

def _answer_items() -> Column:
    """Every (question, option) a submission answered, for weight lookup."""
    blocker_lists = F.filter(F.map_values("challenge_blockers"), lambda x: x.isNotNull())
    arrays = {
        "challenges": F.col("challenges"),
        "blockers": F.col("blockers"),
        "challenge_blockers": F.flatten(blocker_lists),
        "areas": F.transform("areas", lambda a: a["area"]),
        "decision_basis": F.col("decision_basis"),
        "information_access": F.array(F.col("information_access")),
        "tacit_experts": F.array(F.col("tacit_experts")),
    }
    tagged = [F.transform(F.coalesce(arr, F.array().cast("array<string>")), _tag_with(q))
              for q, arr in arrays.items()]
    return F.concat(*tagged)


def _tag_with(question: str):
    def tag(option: Column) -> Column:
        return F.struct(F.lit(question).alias("question"), option.alias("option"))
    return tag


def scoring_weights(rules: DataFrame) -> DataFrame:
    """Caller rules (question, option, component, weight), one weight per
    (question, option, component): a rule given twice keeps its larger
    weight. Weights become exact decimals so sums are order-independent."""
    return (rules.groupBy("question", "option", "component")
            .agg(F.max("weight").alias("weight"))
            .select(F.col("question").alias("_rq"), F.col("option").alias("_ro"),
                    F.col("component").alias("_rc"),
                    F.col("weight").cast("decimal(28,18)").alias("_rw")))


def survey_scores(submissions: DataFrame, rules: DataFrame) -> DataFrame:
    """Both scores per submission (first copies): computed components from
    the rules, and the supplied values when the form sent them.

    Columns: submission_id, ``computed`` (struct of the seven components and
    both computed scores) and the supplied component and score columns.
    """
    first = first_copies(submissions)
    supplied = list(STRATEGIC_COMPONENTS) + ["Score_1"] + list(EPISTEMIC_COMPONENTS) + ["Score_2"]
    items = first.select("submission_id", *supplied,
                         F.explode_outer(_answer_items()).alias("item"))
    items = items.select("submission_id", *supplied, F.col("item.question").alias("question"),
                         F.col("item.option").alias("option"))
    components = {**STRATEGIC_COMPONENTS, **EPISTEMIC_COMPONENTS}
    wanted = None
    for comp, q in components.items():
        c = (F.col("_rq") == F.lit(q)) & (F.col("_rc") == F.lit(comp))
        wanted = c if wanted is None else (wanted | c)
    weights = scoring_weights(rules).where(wanted)
    joined = join_on(items, weights, ["question", "option"], ["_rq", "_ro"], how="left")
    zero = F.lit(0).cast("decimal(28,18)")
    sums = [F.coalesce(F.sum(F.when(F.col("_rc") == F.lit(comp), F.col("_rw"))), zero).alias(comp)
            for comp in components]
    g = joined.groupBy("submission_id").agg(*[F.first(c).alias(f"supplied_{c}") for c in supplied], *sums)
    s1 = F.least(sum([F.col(c) for c in STRATEGIC_COMPONENTS], zero),
                 F.lit(STRATEGIC_TENSION.high).cast("decimal(28,18)"))
    s2 = F.least(sum([F.col(c) for c in EPISTEMIC_COMPONENTS], zero),
                 F.lit(EPISTEMIC_MATURITY.high).cast("decimal(28,18)"))
    computed = F.struct(*[F.col(c).cast("double").alias(c) for c in components],
                        s1.cast("double").alias("Score_1"), s2.cast("double").alias("Score_2"))
    return g.select("submission_id", computed.alias("computed"),
                    *[f"supplied_{c}" for c in supplied])


def _scored(scores: DataFrame, components: dict[str, str], scale: ScoreScale) -> DataFrame:
    supplied = F.col(f"supplied_{scale.name}").isNotNull()
    cols = [F.when(supplied, F.col(f"supplied_{c}")).otherwise(F.col(f"computed.{c}")).alias(c)
            for c in list(components) + [scale.name]]
    source = F.when(supplied, F.lit("supplied")).otherwise(F.lit("computed"))
    return scores.select("submission_id", *cols, source.alias("score_source"))


def score_strategic_tension(scores: DataFrame) -> DataFrame:
    """Score_1 (0-60) and its components: as supplied by the form, else
    computed from the rules and capped at 60."""
    return _scored(scores, STRATEGIC_COMPONENTS, STRATEGIC_TENSION)


def score_epistemic_maturity(scores: DataFrame) -> DataFrame:
    """Score_2 (0-12) and its components: as supplied, else computed and
    capped at 12."""
    return _scored(scores, EPISTEMIC_COMPONENTS, EPISTEMIC_MATURITY)


def _band(scored: DataFrame, bands: DataFrame, scale: ScoreScale, prefix: str) -> DataFrame:
    """Band of one score: lo <= score < hi, the largest lo when several, then the smallest hi."""
    b = (bands.where(F.col("score_name") == F.lit(scale.name))
         .distinct()
         .select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                 F.col("title").alias("_title"), F.col("description").alias("_desc"),
                 F.lit(scale.name).alias("_name")))
    s = scored.withColumn("_score_name", F.lit(scale.name))
    score = s[scale.name]
    extra = (b["_lo"] <= score) & (score < b["_hi"])
    j = join_on(s, b, ["_score_name"], ["_name"], how="left", extra=extra)
    best = F.max_by(F.struct(F.col("_title").alias("title"), F.col("_desc").alias("desc")),
                    F.struct("_lo", -F.col("_hi")))
    return j.groupBy("submission_id").agg(
        F.first(scale.name).alias(scale.name),
        best.alias(prefix))


def assign_feedback_bands(submissions: DataFrame, rules: DataFrame, bands: DataFrame) -> DataFrame:
    """Fixed feedback title and description, and the band text of each score.

    Feedback_title/Feedback_desc are the submission's own when it has a
    title, else the Score_1 band's; score_2_title/score_2_desc are the
    Score_2 band's. A score outside every band gets nulls.
    """
    scores = survey_scores(submissions, rules)
    s1 = _band(score_strategic_tension(scores), bands, STRATEGIC_TENSION, "b1")
    s2 = _band(score_epistemic_maturity(scores), bands, EPISTEMIC_MATURITY, "b2")
    own = first_copies(submissions).select("submission_id", "Feedback_title", "Feedback_desc")
    j = s1.join(s2, "submission_id").join(own, "submission_id")
    has_own = F.col("Feedback_title").isNotNull()
    return j.select(
        "submission_id", "Score_1", "Score_2",
        F.when(has_own, F.col("Feedback_title")).otherwise(F.col("b1.title")).alias("Feedback_title"),
        F.when(has_own, F.col("Feedback_desc")).otherwise(F.col("b1.desc")).alias("Feedback_desc"),
        F.col("b2.title").alias("score_2_title"),
        F.col("b2.desc").alias("score_2_desc"))
