"""Feedback messages: reflections, prompts, HTML emails and the outbox.

Templates are filled in one pass by concatenating literal pieces with
column values, so an answer that itself contains ``{{name}}`` stays literal.
Answers and model output are HTML-escaped before they enter an email.

Side effects are made idempotent with keys: generated reflections are stored
by submission_id before any email uses them, and the outbox is appended
with a left-anti join on submission_id, so a rerun or a retried task never
sends a submission twice.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions import html_escape, strip_whitespace
from feedwright.operators.survey import first_copies

# The model-calling helpers below run on executors; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BCC = "controllo@feedback.example"

# Openings and closings that a reflection must not contain (case ignored).
GREETINGS: tuple[str, ...] = ("Gentile", "Buongiorno", "Buonasera", "Caro", "Cara", "Salve", "Egregio")
CLOSINGS: tuple[str, ...] = ("Cordiali saluti", "Distinti saluti", "Un saluto", "Restiamo a disposizione")

PARAGRAPH_BREAK = r"\n\s*\n"


def usable_reflections(reflections: DataFrame, submissions: DataFrame) -> DataFrame:
    """Complete reflections (finish_reason stop, text present) of known
    submissions."""
    known = submissions.select("submission_id").distinct()
    return (reflections.where((F.col("finish_reason") == "stop") & F.col("text").isNotNull())
            .join(known, "submission_id", "left_semi"))


def select_reflections(reflections: DataFrame, submissions: DataFrame) -> DataFrame:
    """The stored reflection each submission's email uses: the latest
    usable one (ties: larger reflection_id). Columns: submission_id,
    reflection_id, text."""
    latest = F.max_by(F.struct("reflection_id", "text"), F.struct("created_at", "reflection_id"))
    return (usable_reflections(reflections, submissions)
            .groupBy("submission_id").agg(latest.alias("r"))
            .select("submission_id", "r.reflection_id", "r.text"))


def _paragraphs(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_BREAK),
                    lambda p: strip_whitespace(p) != F.lit(""))


def _starts_with_any(text: Column, words: tuple[str, ...]) -> Column:
    pattern = "^(" + "|".join(re.escape(w.lower()) for w in words) + ")"
    return F.coalesce(F.lower(strip_whitespace(text)).rlike(pattern), F.lit(False))


def check_reflections(reflections: DataFrame, feedback: DataFrame) -> DataFrame:
    """Flag reflections that break the rules a reflection must follow.

    paragraphs: blocks separated by blank lines, white-space-only blocks
    ignored; greeting/closing: the first/last paragraph opens with a
    salutation; repeats_feedback: the text contains the submission's fixed
    feedback description. breach: paragraphs outside 2..3 or any flag.
    ``feedback`` holds submission_id and Feedback_desc.
    """
    desc = feedback.select("submission_id", "Feedback_desc")
    r = reflections.join(desc, "submission_id", "left").withColumn("_p", _paragraphs(F.col("text")))
    n = F.size("_p")
    greeting = F.when(n > 0, _starts_with_any(F.element_at("_p", 1), GREETINGS)).otherwise(F.lit(False))
    closing = F.when(n > 0, _starts_with_any(F.element_at("_p", -1), CLOSINGS)).otherwise(F.lit(False))
    repeats = F.coalesce(F.col("text").contains(F.col("Feedback_desc")), F.lit(False))
    out = r.select("reflection_id", "submission_id", n.cast("int").alias("paragraphs"),
                   greeting.alias("greeting"), closing.alias("closing"),
                   repeats.alias("repeats_feedback"))
    breach = (~F.col("paragraphs").between(2, 3) | F.col("greeting") | F.col("closing")
              | F.col("repeats_feedback"))
    return out.withColumn("breach", breach)


# ------------------------------------------------------------------ templates

_PLACEHOLDER = re.compile(r"\{\{\s*([A-Za-z0-9_]+)\s*\}\}")


def render(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{{name}}`` placeholders in one pass; null fills as empty text.

    Only the template is scanned for placeholders, never the values, so a
    value containing ``{{x}}`` is copied literally.
    """
    pieces: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        if name not in values:
            raise KeyError(f"template placeholder without a value: {name}")
        pieces.append(F.coalesce(values[name].cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")


# Message templates of our own wording (Italian, the respondents' language).
SYSTEM_TEMPLATE = (
    "Sei un consulente di strategia e organizzazione. Scrivi in italiano una riflessione "
    "di due o tre paragrafi per l'azienda {{company_name}}, separati da una riga vuota. "
    "Non usare saluti iniziali o finali e non ripetere il feedback standard che segue.\n\n"
    "Feedback standard sulla tensione strategica: {{core_feedback_strategic_tension}}\n"
    "Feedback standard sulla maturità epistemica: {{core_feedback_epistemic_maturity}}"
)
USER_TEMPLATE = (
    "Tensione strategica (da 0 a 60): {{score_1}}\n"
    "Maturità epistemica (da 0 a 12): {{score_2}}\n"
    "Sfide scelte, con ostacoli o segnali: {{challenges}}\n"
    "Ostacoli scelti: {{blockers}}\n"
    "Basi delle decisioni: {{decision_basis}}\n"
    "Accesso alle informazioni: {{information_access}}\n"
    "Dipendenza da esperti: {{tacit_experts}}\n"
    "Note sulle sfide strategiche: {{strategic_challenges_notes}}\n"
    "Note sugli ostacoli: {{blockers_notes}}\n"
    "Criticità per area: {{area_criticalities}}\n"
    "Domande decisionali ricorrenti: {{recurring_decision_questions}}\n"
    "Orientamento su analytics e IA: {{analytics_ai_strategy_orientation}}\n"
    "Rischi legati ad analytics e IA: {{analytics_ai_risks}}\n"
    "Profilo aziendale: {{company_profile}}"
)


def area_summary() -> Column:
    """'area: criticality' per affected area, one per line."""
    return F.array_join(F.transform(
        F.coalesce(F.col("areas"), F.array().cast("array<struct<area:string,criticality:string,"
                                                  "owner_name:string,owner_email:string>>")),
        lambda a: F.concat_ws(": ", a["area"], a["criticality"])), "\n")


def _challenge_summary() -> Column:
    """'challenge (blocker, ...)' per selected challenge, separated by semicolons."""
    def with_blockers(challenge: Column) -> Column:
        listed = F.array_join(F.array_distinct(F.try_element_at("challenge_blockers", challenge)), ", ")
        return F.concat(challenge, F.when(listed != "", F.concat(F.lit(" ("), listed, F.lit(")"))).otherwise(""))
    return F.array_join(F.transform("challenges", with_blockers), "; ")


def render_prompts(submissions: DataFrame, bands: DataFrame,
                   system_template: str = SYSTEM_TEMPLATE, user_template: str = USER_TEMPLATE) -> DataFrame:
    """System and user messages per submission, with its scores, selected answers,
    notes and company profile. ``bands`` is the output of assign_feedback_bands
    (submission_id, both scores and their texts). What wasn't answered fills as empty."""
    from feedwright.operators.survey import profile_text
    first = first_copies(submissions).drop("Feedback_title", "Feedback_desc", "Score_1", "Score_2")
    j = first.join(bands, "submission_id", "left")
    values = {
        "score_1": F.col("Score_1"),
        "score_2": F.col("Score_2"),
        "challenges": _challenge_summary(),
        "blockers": F.array_join("blockers", "; "),
        "decision_basis": F.array_join("decision_basis", "; "),
        "information_access": F.col("information_access"),
        "tacit_experts": F.col("tacit_experts"),
        "company_name": strip_whitespace(F.col("company_name")),
        "core_feedback_strategic_tension": F.concat_ws(" - ", "Feedback_title", "Feedback_desc"),
        "core_feedback_epistemic_maturity": F.concat_ws(" - ", "score_2_title", "score_2_desc"),
        "strategic_challenges_notes": F.col("strategic_challenges_notes"),
        "blockers_notes": F.col("blockers_notes"),
        "area_criticalities": area_summary(),
        "recurring_decision_questions": F.col("recurring_decision_questions"),
        "analytics_ai_strategy_orientation": F.col("analytics_ai_strategy_orientation"),
        "analytics_ai_risks": F.array_join(F.col("analytics_ai_risks"), "; "),
        "company_profile": profile_text(),
    }
    return j.select("submission_id", render(system_template, values).alias("system_message"),
                    render(user_template, values).alias("user_message"))


# ------------------------------------------------------------------ emails

EMAIL_TEMPLATE = (
    "<html><body>"
    "<p>Gentile referente di {{company}},<br>grazie per aver completato il questionario "
    "diagnostico. Di seguito trova il suo riscontro personalizzato.</p>"
    "<h2>Che cosa misurano i punteggi</h2>"
    "<p>La <b>tensione strategica</b> (da 0 a 60) misura quanto le sfide dichiarate premono "
    "sulle risorse e sui processi. La <b>maturità epistemica</b> (da 0 a 12) misura quanto "
    "informazioni e conoscenze sostengono le decisioni ricorrenti.</p>"
    "<h2>I suoi punteggi</h2>"
    "<ul><li>Tensione strategica: {{score_1}}</li><li>Maturità epistemica: {{score_2}}</li></ul>"
    "<h2>{{feedback_title}}</h2>"
    "<p>{{feedback_desc}}</p>"
    "<h2>Riflessione</h2>"
    "<div style=\"white-space: pre-line\">{{reflection}}</div>"
    "<p>Cordiali saluti.</p>"
    "<p><small>La riflessione è stata redatta con l'aiuto di un modello di intelligenza "
    "artificiale; i punteggi sono calcolati dal questionario."
    "</small></p>"
    "</body></html>"
)
SUBJECT_TEMPLATE = "Il suo riscontro sul questionario diagnostico - {{company}}"


def compose_emails(submissions: DataFrame, selected: DataFrame, bands: DataFrame,
                   bcc: str = DEFAULT_BCC) -> DataFrame:
    """One HTML email per submission with a selected reflection.

    to: the respondent email trimmed; bcc: the control address; subject:
    with the trimmed company name; body: score definitions, both scores,
    the fixed feedback, the escaped reflection (paragraphs kept) and an
    AI-use disclosure. Columns: submission_id, to, bcc, subject, html_body.
    """
    first = first_copies(submissions).select("submission_id", "respondent_email", "company_name")
    j = first.join(selected.select("submission_id", "text"), "submission_id").join(
        bands, "submission_id", "left")
    company = strip_whitespace(F.col("company_name"))
    body_values = {
        "company": html_escape(company),
        "score_1": F.col("Score_1").cast("string"),
        "score_2": F.col("Score_2").cast("string"),
        "feedback_title": F.col("Feedback_title"),
        "feedback_desc": F.col("Feedback_desc"),
        "reflection": html_escape(F.col("text")),
    }
    return j.select(
        "submission_id",
        strip_whitespace(F.col("respondent_email")).alias("to"),
        F.lit(bcc).alias("bcc"),
        render(SUBJECT_TEMPLATE, {"company": company}).alias("subject"),
        render(EMAIL_TEMPLATE, body_values).alias("html_body"))


OUTBOX_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("bcc", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("html_body", T.StringType()),
])


def pending_emails(emails: DataFrame, sent: DataFrame) -> DataFrame:
    """Emails with a recipient that were not already sent successfully."""
    delivered = sent.where(F.col("status") == "sent").select("submission_id")
    return (emails.where(F.col("to").isNotNull())
            .join(delivered, "submission_id", "left_anti"))


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    """The outbox table, or an empty one with the outbox layout before the first append."""
    from feedwright.session import path_exists
    if not path_exists(spark, outbox_path):
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)


def append_to_outbox(spark: SparkSession, emails: DataFrame, outbox_path: str) -> int:
    """Append emails whose submission_id is not in the outbox yet.

    Idempotent: rerunning with the same input appends nothing. Returns the
    number of rows appended (observed during the write).
    """
    from pyspark.sql import Observation
    existing = read_outbox(spark, outbox_path).select("submission_id")
    new = emails.select(*OUTBOX_SCHEMA.fieldNames()).join(existing, "submission_id", "left_anti")
    obs = Observation("outbox_appended")
    new.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(outbox_path)
    return int(obs.get["rows"])


# ------------------------------------------------------------------ generation

@dataclass(frozen=True)
class GenerationConfig:
    """Settings passed to the language model for each reflection."""

    model: str = "o3-mini"
    temperature: float = 0.7
    top_p: float = 1.0
    reasoning_effort: str = "medium"


REFLECTION_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("finish_reason", T.StringType()),
])

# A client factory is called once per task on the executor and returns a
# function (system_message, user_message, config) -> (text, finish_reason).
ClientFactory = Callable[[], Callable[[str, str, GenerationConfig], tuple[str, str]]]


def _generator(factory: ClientFactory, config: GenerationConfig):
    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        complete = factory()
        for batch in batches:
            rows = []
            for sid, system, user in zip(batch["submission_id"], batch["system_message"],
                                         batch["user_message"]):
                text, reason = complete(system, user, config)
                rows.append((sid, config.model, text, reason))
            yield pd.DataFrame(rows, columns=REFLECTION_SCHEMA.fieldNames())
    return generate


def generate_reflections(prompts: DataFrame, factory: ClientFactory,
                         config: GenerationConfig = GenerationConfig()) -> DataFrame:
    """One model completion per prompt row, called from executors in Arrow
    batches. Columns: submission_id, model, text, finish_reason.

    Calls are at-least-once (a retried task calls again); store the result
    with ``store_reflections`` before any email uses it.
    """
    return prompts.select("submission_id", "system_message", "user_message").mapInPandas(
        _generator(factory, config), REFLECTION_SCHEMA)
