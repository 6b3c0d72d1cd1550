"""Survey jobs: first copies, scoring from rules, bands, encoding, reflections,
templates and the outbox. Submissions, names and emails here are made up for
the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedwright.operators import feedback as FB
from feedwright.operators import survey as SV

SCHEMA = ("submission_id string, received_at timestamp, submitted_at timestamp, company_name string, "
          "respondent_email string, challenges array<string>, blockers array<string>, "
          "challenge_blockers map<string,array<string>>, "
          "areas array<struct<area:string,criticality:string,owner_name:string,owner_email:string>>, "
          "information_access string, decision_basis array<string>, tacit_experts string, "
          "strategic_challenges_notes string, Strat_objective double, Block_severity double, "
          "Strat_tension double, Functional_load double, Score_1 double, Info_access double, "
          "Decision_make double, Know_transfer double, Score_2 double, Feedback_title string, "
          "Feedback_desc string, location string, employees string, revenue string, sector string, "
          "market string, production_strategy string, analytics_ai_risks array<string>")

T = dt.datetime(2026, 3, 1, 10, 0)


def _subs(spark):
    area = ("Sales, and growth", "alta", "Ada", "ada@example.test")
    rows = [
        ("s1", T, T, " Acme {{company_name}} ", " ADA@Example.test ", ["Cut costs, waste", "Grow"], ["Silos"],
         {"Grow": ["Silos", "high", "Silos"], "Cut costs, waste": None}, [area], "Often", ["Data", "Gut"],
         "Yes", "note <b>", None, None, None, None, None, None, None, None, None, None, None,
         "  Nord ", "", None, "Food", "EU", " MTO ", ["Bias, drift"]),
        ("s1", T + dt.timedelta(hours=5), T, "Acme late copy", "x@example.test", None, None, None, None,
         None, None, None, None, None, None, None, None, None, None, None, None, None, None, None,
         None, None, None, None, None, None, None),
        ("s2", T, T, "Beta", None, None, [], {}, [], "Never", None, "No", None,
         1.0, 2.0, 3.0, 4.0, 75.0, 1.0, 1.0, 1.0, -1.0, "Own title", "Own desc",
         None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _rules(spark):
    rows = [("challenges", "Cut costs, waste", "Strat_objective", 1.3),
            ("challenges", "Grow", "Strat_objective", 1.6),
            ("blockers", "Silos", "Block_severity", 2.0), ("blockers", "Silos", "Block_severity", 2.5),
            ("challenge_blockers", "Silos", "Strat_tension", 0.4),
            ("challenge_blockers", "high", "Strat_tension", 1.4),
            ("areas", "Sales, and growth", "Functional_load", 2.2),
            ("information_access", "Often", "Info_access", 2.4),
            ("decision_basis", "Data", "Decision_make", 0.2),
            ("tacit_experts", "Yes", "Know_transfer", 1.7)]
    return spark.createDataFrame(rows, "question string, option string, component string, weight double")


def _bands(spark):
    rows = [("Score_1", 0.0, 20.0, "Low", "Low tension"), ("Score_1", 5.0, 30.0, "Mid", "Mid tension"),
            ("Score_2", 0.0, 12.000001, "Any", "Any maturity"), ("Score_2", 0.0, 12.000001, "Any", "Any maturity")]
    return spark.createDataFrame(rows, "score_name string, lo double, hi double, title string, description string")


def test_first_copies(spark):
    first = {r["submission_id"]: r for r in SV.first_copies(_subs(spark)).collect()}
    assert first["s1"]["company_name"] == " Acme {{company_name}} " and len(first) == 2


def test_scores_brute_force(spark):
    scores = SV.survey_scores(_subs(spark), _rules(spark))
    s1 = {r["submission_id"]: r for r in SV.score_strategic_tension(scores).collect()}
    # s1: challenges 1.3 + 1.6; blockers max(2.0, 2.5); every item of the lists
    # (Silos twice, high once); one area.
    assert s1["s1"]["Strat_objective"] == 2.9 and s1["s1"]["Block_severity"] == 2.5
    assert s1["s1"]["Strat_tension"] == 0.4 * 2 + 1.4 and s1["s1"]["Functional_load"] == 2.2
    assert s1["s1"]["Score_1"] == 2.9 + 2.5 + 2.2 + 2.2 and s1["s1"]["score_source"] == "computed"
    assert (s1["s2"]["Score_1"], s1["s2"]["Strat_objective"], s1["s2"]["score_source"]) == (75.0, 1.0, "supplied")
    s2 = {r["submission_id"]: r for r in SV.score_epistemic_maturity(scores).collect()}
    assert (s2["s1"]["Info_access"], s2["s1"]["Decision_make"], s2["s1"]["Know_transfer"]) == (2.4, 0.2, 1.7)
    assert s2["s1"]["Score_2"] == 4.3
    assert (s2["s2"]["Score_2"], s2["s2"]["score_source"]) == (-1.0, "supplied")


def test_bands_and_ranges(spark):
    b = {r["submission_id"]: r for r in SV.assign_feedback_bands(_subs(spark), _rules(spark), _bands(spark)).collect()}
    assert (b["s1"]["Feedback_title"], b["s1"]["score_2_title"]) == ("Mid", "Any")
    assert (b["s2"]["Feedback_title"], b["s2"]["Feedback_desc"]) == ("Own title", "Own desc")
    assert b["s2"]["score_2_title"] is None
    ranges = {r["submission_id"]: r["reasons"] for r in SV.check_score_ranges(_subs(spark)).collect()}
    assert ranges == {"s2": ["score_1_out_of_range", "score_2_out_of_range"]}


def test_encode_and_explode(spark):
    enc = {(r[0], r[1], r[2]): r[3] for r in SV.encode_multiselect(_subs(spark)).collect()}
    assert enc[("s1", "challenges", "Cut costs, waste")] is True
    assert enc[("s2", "challenges", "Grow")] is False
    assert ("s1", "challenges", "Cut costs") not in enc
    cb = sorted(tuple(r) for r in SV.challenge_blockers(_subs(spark)).collect())
    assert cb == [("s1", "Grow", "Silos"), ("s1", "Grow", "high")]
    areas = SV.area_criticalities(_subs(spark)).collect()
    assert [tuple(r) for r in areas] == [("s1", "Sales, and growth", "alta", "Ada", "ada@example.test")]
    prof = {r[0]: r[1] for r in SV.company_profile(_subs(spark)).collect()}
    assert prof == {"s1": "Location: Nord; Sector: Food; Market: EU; Production strategy: MTO", "s2": ""}


def test_reflection_checks(spark):
    refl = spark.createDataFrame([
        (1, "s1", "Gentile cliente,\n\nuno.\n\ndue.", "stop"),
        (2, "s1", "Uno.\n\n   \n\nDue.\n\nTre.\n\n  Cordiali saluti", "stop"),
        (3, "s1", "Uno.\n\nDue contiene Low tension qui.", "stop"),
        (4, "s2", None, "length"),
        (5, "s2", "Solo uno.", "stop")],
        "reflection_id long, submission_id string, text string, finish_reason string"
    ).withColumn("created_at", F.current_timestamp())
    fb = spark.createDataFrame([("s1", "Low tension"), ("s2", None)], "submission_id string, Feedback_desc string")
    got = {r[0]: tuple(r[2:]) for r in FB.check_reflections(refl, fb).collect()}
    assert got == {1: (3, True, False, False, True), 2: (4, False, True, False, True),
                   3: (2, False, False, True, True), 4: (0, False, False, False, True),
                   5: (1, False, False, False, True)}


def test_emails_escape_and_keep_placeholders_literal(spark, scratch):
    subs = _subs(spark)
    refl = spark.createDataFrame([("s1", 1, "Primo <i>paragrafo</i> & {{company_name}}.\n\nSecondo \"x\".")],
                                 "submission_id string, reflection_id long, text string")
    bands = SV.assign_feedback_bands(subs, _rules(spark), _bands(spark))
    mail = FB.compose_emails(subs, refl, bands).collect()[0]
    assert mail["to"] == "ADA@Example.test" and mail["bcc"] == FB.DEFAULT_BCC
    assert "Acme {{company_name}}" in mail["subject"]
    body = mail["html_body"]
    assert "Primo &lt;i&gt;paragrafo&lt;/i&gt; &amp; {{company_name}}.\n\nSecondo &quot;x&quot;." in body
    assert "Mid tension" in body and "Tensione strategica: 9.8" in body
    sent = spark.createDataFrame([], "submission_id string, sent_at timestamp, status string")
    outbox = f"{scratch}/outbox"
    emails = FB.pending_emails(FB.compose_emails(subs, refl, bands), sent)
    assert FB.append_to_outbox(spark, emails, outbox) == 1
    assert FB.append_to_outbox(spark, emails, outbox) == 0
    assert FB.read_outbox(spark, outbox).count() == 1


def test_prompts_render_in_one_pass(spark):
    subs = _subs(spark)
    for col in ("blockers_notes", "recurring_decision_questions", "analytics_ai_strategy_orientation"):
        subs = subs.withColumn(col, F.lit(None).cast("string"))
    bands = SV.assign_feedback_bands(subs, _rules(spark), _bands(spark))
    p = {r[0]: r for r in FB.render_prompts(subs, bands).collect()}
    assert "Acme {{company_name}}" in p["s1"]["system_message"]
    assert "note <b>" in p["s1"]["user_message"] and "Note sugli ostacoli: \n" in p["s2"]["user_message"]
    assert "Criticità per area: Sales, and growth: alta" in p["s1"]["user_message"]
    assert "Tensione strategica (da 0 a 60): 9.8\n" in p["s1"]["user_message"]
    assert "segnali: Cut costs, waste; Grow (Silos, high)\nOstacoli scelti: Silos\n" in p["s1"]["user_message"]


def test_generation_stores_before_use(spark):
    prompts = spark.createDataFrame([("s1", "sys", "user")], "submission_id string, system_message string, user_message string")

    def factory():
        def complete(system, user, config):
            return f"{system}/{user}/{config.model}", "stop"
        return complete
    out = FB.generate_reflections(prompts, factory).collect()
    assert [tuple(r) for r in out] == [("s1", "o3-mini", "sys/user/o3-mini", "stop")]


def test_first_copies_deals_rows_out_before_sorting_them(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [("a", t + dt.timedelta(hours=1), "late"), ("a", t, "first"), ("b", t, "only")]
    found = SV.first_copies(spark.createDataFrame(rows, "submission_id string, received_at timestamp, company_name string"))
    assert sorted(r.company_name for r in found.collect()) == ["first", "only"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.rsplit("Exchange", 1)[1]
