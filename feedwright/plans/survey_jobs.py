"""Survey feedback jobs over a folder of input tables.

Scores supplied by the form take precedence; the caller's rule table
(``scoring_rules``) and band table (``feedback_bands``) fill the gaps.
The outbox and the reflection store live under the session's shared work
folder, one per input dataset, and are only ever appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import feedback as FB
from feedwright.operators import survey as SV
from feedwright.operators import survey_reports as REP
from feedwright.operators.interviews import interview_plan as plan_interviews
from feedwright.operators.themes import note_themes as find_themes
from feedwright.session import dataset_key, read_table, work_dir


def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_submissions")


def scan_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed submissions, one per submission_id (the first copy received)."""
    return SV.first_copies(_subs(spark, tables_dir))


def encode_multiselect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One selected flag per offered option of each multi-select question and submission."""
    return SV.encode_multiselect(_subs(spark, tables_dir))


def challenge_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each selected challenge with the distinct blockers or severity items listed for it."""
    return SV.challenge_blockers(_subs(spark, tables_dir))


def area_criticalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Criticality text and contact per affected area of each submission."""
    return SV.area_criticalities(_subs(spark, tables_dir))


def company_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile text per submission to ground the generated feedback."""
    return SV.company_profile(_subs(spark, tables_dir))


def redact_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishable survey answers without names, contacts, free text or identifiers."""
    return SV.redact_submissions(_subs(spark, tables_dir))


def late_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submission copies received more than an hour after they were submitted."""
    return SV.late_submissions(_subs(spark, tables_dir))


def check_score_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions whose supplied scores fall outside the documented scales."""
    return SV.check_score_ranges(_subs(spark, tables_dir))


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SV.survey_scores(_subs(spark, tables_dir), read_table(spark, tables_dir, "scoring_rules"))


def score_strategic_tension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strategic tension score per submission: supplied, else computed from the rules."""
    return SV.score_strategic_tension(_scores(spark, tables_dir))


def score_epistemic_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epistemic maturity score per submission: supplied, else computed from the rules."""
    return SV.score_epistemic_maturity(_scores(spark, tables_dir))


def interview_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Criticalities, contacts and tension per company and affected area, for the follow-up interviews."""
    return plan_interviews(_subs(spark, tables_dir), score_strategic_tension(spark, tables_dir))


def survey_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each answer was chosen, overall and by company profile, and how those who chose it score."""
    return REP.survey_report(_subs(spark, tables_dir), read_table(spark, tables_dir, "scoring_rules"))


def company_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each surveyed company stands against its sector, and how its scores moved."""
    return REP.company_benchmark(_subs(spark, tables_dir), read_table(spark, tables_dir, "scoring_rules"))


def note_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes of the free-text notes of all submissions, and the companies that raise them."""
    return find_themes(_subs(spark, tables_dir))


def _bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SV.assign_feedback_bands(_subs(spark, tables_dir),
                                    read_table(spark, tables_dir, "scoring_rules"),
                                    read_table(spark, tables_dir, "feedback_bands"))


def assign_feedback_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed feedback texts and the Score_2 band text per submission."""
    return _bands(spark, tables_dir)


def select_reflections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reflection each submission's email will use."""
    return FB.select_reflections(read_table(spark, tables_dir, "reflections"),
                                 _subs(spark, tables_dir)).select("submission_id", "reflection_id")


def check_reflections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reflections flagged against the rules a reflection must follow."""
    return FB.check_reflections(read_table(spark, tables_dir, "reflections"), _bands(spark, tables_dir))


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System and user messages for the language model, per submission."""
    return FB.render_prompts(_subs(spark, tables_dir), _bands(spark, tables_dir))


def compose_emails(spark: SparkSession, tables_dir: str, bcc: str = FB.DEFAULT_BCC) -> DataFrame:
    """The HTML feedback email of each submission with a usable stored reflection."""
    subs = _subs(spark, tables_dir)
    selected = FB.select_reflections(read_table(spark, tables_dir, "reflections"), subs)
    return FB.compose_emails(subs, selected, _bands(spark, tables_dir), bcc)


def outbox_path(spark: SparkSession, tables_dir: str) -> str:
    """The outbox folder of one input dataset under the shared work folder."""
    return f"{work_dir(spark)}/outbox/{dataset_key(tables_dir)}"


def feedback_emails(spark: SparkSession, tables_dir: str, submissions: DataFrame | None = None,
                    bcc: str = FB.DEFAULT_BCC) -> DataFrame:
    """Emails due for new submissions: a usable stored reflection, a
    recipient, and no successful send yet."""
    subs = submissions if submissions is not None else _subs(spark, tables_dir)
    rules = read_table(spark, tables_dir, "scoring_rules")
    bands = SV.assign_feedback_bands(subs, rules, read_table(spark, tables_dir, "feedback_bands"))
    selected = FB.select_reflections(read_table(spark, tables_dir, "reflections"), subs)
    emails = FB.compose_emails(subs, selected, bands, bcc)
    return FB.pending_emails(emails, read_table(spark, tables_dir, "sent_messages"))


def feedback_outbox(spark: SparkSession, tables_dir: str, outbox: str | None = None,
                    bcc: str = FB.DEFAULT_BCC) -> DataFrame:
    """Survey feedback job: append one email per new submission to the
    outbox (never twice across reruns) and return the outbox."""
    path = outbox or outbox_path(spark, tables_dir)
    FB.append_to_outbox(spark, feedback_emails(spark, tables_dir, bcc=bcc), path)
    return FB.read_outbox(spark, path)


def prompts_to_generate(spark: SparkSession, tables_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Prompts of submissions that have no usable stored reflection yet."""
    subs = _subs(spark, tables_dir)
    stored = read_table(spark, tables_dir, "reflections")
    if store is not None:
        stored = stored.unionByName(store, allowMissingColumns=True)
    have = FB.usable_reflections(stored, subs).select("submission_id")
    prompts = FB.render_prompts(subs, _bands(spark, tables_dir))
    return prompts.join(have, "submission_id", "left_anti")


def generate_and_store_reflections(spark: SparkSession, tables_dir: str, factory: FB.ClientFactory,
                                   store_path: str | None = None,
                                   config: FB.GenerationConfig = FB.GenerationConfig()) -> DataFrame:
    """Generate reflections for submissions without a usable one and append
    them to the reflection store before anything uses them.

    Returns the store as read back. Each completion is stored with its
    created_at and a 64-bit reflection_id hashed from submission and time.
    """
    from feedwright.session import path_exists
    path = store_path or f"{work_dir(spark)}/reflections/{dataset_key(tables_dir)}"
    store = spark.read.parquet(path) if path_exists(spark, path) else None
    prompts = prompts_to_generate(spark, tables_dir, store)
    generated = FB.generate_reflections(prompts, factory, config)
    created = F.current_timestamp()
    stamped = generated.select(
        F.xxhash64("submission_id", created).alias("reflection_id"),
        "submission_id", created.alias("created_at"), "model", "text", "finish_reason")
    stamped.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# Reference statements (DuckDB, input tables as views) for some survey jobs.

LATE_SUBMISSIONS_SQL = """
SELECT DISTINCT submission_id, submitted_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM survey_submissions
WHERE epoch_us(received_at) - epoch_us(submitted_at) > CAST(3600000000 AS BIGINT)
"""

SELECT_REFLECTIONS_SQL = """
SELECT submission_id, arg_max(reflection_id, (created_at, reflection_id)) AS reflection_id
FROM reflections
WHERE finish_reason = 'stop' AND text IS NOT NULL
  AND submission_id IN (SELECT submission_id FROM survey_submissions)
GROUP BY submission_id
"""

CHECK_SCORE_RANGES_SQL = """
WITH first AS (
  SELECT submission_id, arg_min(Score_1, received_at) AS Score_1, arg_min(Score_2, received_at) AS Score_2
  FROM survey_submissions GROUP BY submission_id),
r AS (
  SELECT submission_id, Score_1, Score_2,
         list_filter([CASE WHEN Score_1 < 0 OR Score_1 > 60 THEN 'score_1_out_of_range' END,
                      CASE WHEN Score_2 < 0 OR Score_2 > 12 THEN 'score_2_out_of_range' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM first)
SELECT * FROM r WHERE len(reasons) > 0
"""

_FIRST_COPIES_CTE = """first AS (
  SELECT * FROM survey_submissions
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at) = 1)"""

_SCORES_CTES = _FIRST_COPIES_CTE + """,
w AS (SELECT question, option, component, max(weight) AS weight FROM scoring_rules GROUP BY ALL),
wanted(question, component) AS (VALUES ('challenges', 'Strat_objective'), ('blockers', 'Block_severity'),
  ('challenge_blockers', 'Strat_tension'), ('areas', 'Functional_load'),
  ('information_access', 'Info_access'), ('decision_basis', 'Decision_make'), ('tacit_experts', 'Know_transfer')),
answers AS (
  SELECT submission_id, 'challenges' AS question, unnest(challenges) AS option FROM first
  UNION ALL SELECT submission_id, 'blockers', unnest(blockers) FROM first
  UNION ALL SELECT submission_id, 'challenge_blockers', unnest(flatten(map_values(challenge_blockers))) FROM first
  UNION ALL SELECT submission_id, 'areas', unnest(list_transform(areas, lambda x: x.area)) FROM first
  UNION ALL SELECT submission_id, 'decision_basis', unnest(decision_basis) FROM first
  UNION ALL SELECT submission_id, 'information_access', information_access FROM first
  UNION ALL SELECT submission_id, 'tacit_experts', tacit_experts FROM first),
weighted AS (
  SELECT a.submission_id, w.component, CAST(w.weight AS DECIMAL(20,6)) AS weight
  FROM answers a JOIN w ON a.question = w.question AND a.option = w.option
  JOIN wanted ON wanted.question = w.question AND wanted.component = w.component),
sums AS (
  SELECT f.submission_id,
         coalesce(sum(weight) FILTER (WHERE component = 'Strat_objective'), 0) AS so,
         coalesce(sum(weight) FILTER (WHERE component = 'Block_severity'), 0) AS bs,
         coalesce(sum(weight) FILTER (WHERE component = 'Strat_tension'), 0) AS st,
         coalesce(sum(weight) FILTER (WHERE component = 'Functional_load'), 0) AS fl,
         coalesce(sum(weight) FILTER (WHERE component = 'Info_access'), 0) AS ia,
         coalesce(sum(weight) FILTER (WHERE component = 'Decision_make'), 0) AS dm,
         coalesce(sum(weight) FILTER (WHERE component = 'Know_transfer'), 0) AS kt
  FROM first f LEFT JOIN weighted x ON f.submission_id = x.submission_id GROUP BY f.submission_id),
scores AS (
  SELECT f.submission_id,
         CASE WHEN f.Score_1 IS NOT NULL THEN f.Strat_objective ELSE CAST(so AS DOUBLE) END AS Strat_objective,
         CASE WHEN f.Score_1 IS NOT NULL THEN f.Block_severity ELSE CAST(bs AS DOUBLE) END AS Block_severity,
         CASE WHEN f.Score_1 IS NOT NULL THEN f.Strat_tension ELSE CAST(st AS DOUBLE) END AS Strat_tension,
         CASE WHEN f.Score_1 IS NOT NULL THEN f.Functional_load ELSE CAST(fl AS DOUBLE) END AS Functional_load,
         coalesce(f.Score_1, CAST(least(so + bs + st + fl, 60) AS DOUBLE)) AS Score_1,
         CASE WHEN f.Score_1 IS NOT NULL THEN 'supplied' ELSE 'computed' END AS source_1,
         CASE WHEN f.Score_2 IS NOT NULL THEN f.Info_access ELSE CAST(ia AS DOUBLE) END AS Info_access,
         CASE WHEN f.Score_2 IS NOT NULL THEN f.Decision_make ELSE CAST(dm AS DOUBLE) END AS Decision_make,
         CASE WHEN f.Score_2 IS NOT NULL THEN f.Know_transfer ELSE CAST(kt AS DOUBLE) END AS Know_transfer,
         coalesce(f.Score_2, CAST(least(ia + dm + kt, 12) AS DOUBLE)) AS Score_2,
         CASE WHEN f.Score_2 IS NOT NULL THEN 'supplied' ELSE 'computed' END AS source_2,
         f.Feedback_title, f.Feedback_desc
  FROM first f JOIN sums USING (submission_id))"""

SCORE_STRATEGIC_TENSION_SQL = f"""
WITH {_SCORES_CTES}
SELECT submission_id, Strat_objective, Block_severity, Strat_tension, Functional_load, Score_1,
       source_1 AS score_source FROM scores
"""

SCORE_EPISTEMIC_MATURITY_SQL = f"""
WITH {_SCORES_CTES}
SELECT submission_id, Info_access, Decision_make, Know_transfer, Score_2, source_2 AS score_source FROM scores
"""

ASSIGN_FEEDBACK_BANDS_SQL = f"""
WITH {_SCORES_CTES},
bands AS (SELECT DISTINCT ON (score_name, lo) * FROM feedback_bands),
b1 AS (SELECT s.submission_id, arg_max(b.title, b.lo) AS title, arg_max(b.description, b.lo) AS description
       FROM scores s JOIN bands b ON b.score_name = 'Score_1' AND b.lo <= s.Score_1 AND s.Score_1 < b.hi
       GROUP BY s.submission_id),
b2 AS (SELECT s.submission_id, arg_max(b.title, b.lo) AS title, arg_max(b.description, b.lo) AS description
       FROM scores s JOIN bands b ON b.score_name = 'Score_2' AND b.lo <= s.Score_2 AND s.Score_2 < b.hi
       GROUP BY s.submission_id)
SELECT s.submission_id, s.Score_1, s.Score_2,
       CASE WHEN s.Feedback_title IS NOT NULL THEN s.Feedback_title ELSE b1.title END AS Feedback_title,
       CASE WHEN s.Feedback_title IS NOT NULL THEN s.Feedback_desc ELSE b1.description END AS Feedback_desc,
       b2.title AS score_2_title, b2.description AS score_2_desc
FROM scores s LEFT JOIN b1 USING (submission_id) LEFT JOIN b2 USING (submission_id)
"""

CHALLENGE_BLOCKERS_SQL = f"""
WITH {_FIRST_COPIES_CTE},
pairs AS (SELECT submission_id, unnest(map_keys(challenge_blockers)) AS challenge,
                 unnest(map_values(challenge_blockers)) AS items FROM first)
SELECT DISTINCT submission_id, challenge, unnest(items) AS item FROM pairs
"""

AREA_CRITICALITIES_SQL = f"""
WITH {_FIRST_COPIES_CTE}
SELECT submission_id, a.area, a.criticality, a.owner_name, a.owner_email
FROM (SELECT submission_id, unnest(areas) AS a FROM first)
"""


def _ws_sql() -> str:
    from feedwright.functions import WHITESPACE
    return " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def _profile_sql() -> str:
    from feedwright.operators.survey import PROFILE_PARTS
    parts = ", ".join(
        f"CASE WHEN trim({col}, {_ws_sql()}) <> '' THEN '{label}' || trim({col}, {_ws_sql()}) END"
        for label, col in PROFILE_PARTS)
    return f"""
WITH {_FIRST_COPIES_CTE}
SELECT submission_id, concat_ws('; ', {parts}) AS profile FROM first
"""


COMPANY_PROFILE_SQL = _profile_sql()

SCAN_SUBMISSIONS_SQL = f"""
WITH {_FIRST_COPIES_CTE}
SELECT * FROM first
"""

REDACT_SUBMISSIONS_SQL = f"""
WITH {_FIRST_COPIES_CTE}
SELECT submitted_at, challenges, blockers, challenge_blockers,
       list_transform(areas, lambda x: {{'area': x.area}}) AS areas,
       information_access, decision_basis, tacit_experts, analytics_ai_strategy_orientation,
       analytics_ai_risks, location, employees, revenue, sector, market, production_strategy, Score_1, Score_2
FROM first
"""

ENCODE_MULTISELECT_SQL = f"""
WITH {_FIRST_COPIES_CTE},
lists AS (
  SELECT submission_id, 'challenges' AS question, challenges AS selected FROM survey_submissions
  UNION ALL SELECT submission_id, 'blockers', blockers FROM survey_submissions
  UNION ALL SELECT submission_id, 'decision_basis', decision_basis FROM survey_submissions
  UNION ALL SELECT submission_id, 'analytics_ai_risks', analytics_ai_risks FROM survey_submissions
  UNION ALL SELECT submission_id, 'areas', list_transform(areas, lambda x: x.area) FROM survey_submissions),
options AS (
  SELECT DISTINCT question, option FROM (SELECT question, unnest(selected) AS option FROM lists)
  WHERE option IS NOT NULL),
first_lists AS (
  SELECT submission_id, 'challenges' AS question, challenges AS selected FROM first
  UNION ALL SELECT submission_id, 'blockers', blockers FROM first
  UNION ALL SELECT submission_id, 'decision_basis', decision_basis FROM first
  UNION ALL SELECT submission_id, 'analytics_ai_risks', analytics_ai_risks FROM first
  UNION ALL SELECT submission_id, 'areas', list_transform(areas, lambda x: x.area) FROM first)
SELECT f.submission_id, f.question, o.option, coalesce(list_contains(f.selected, o.option), false) AS selected
FROM first_lists f JOIN options o ON f.question = o.question
"""

CHECK_REFLECTIONS_SQL = f"""
WITH {_SCORES_CTES},
bands AS (SELECT DISTINCT ON (score_name, lo) * FROM feedback_bands),
b1 AS (SELECT s.submission_id, arg_max(b.description, b.lo) AS description
       FROM scores s JOIN bands b ON b.score_name = 'Score_1' AND b.lo <= s.Score_1 AND s.Score_1 < b.hi
       GROUP BY s.submission_id),
fb AS (SELECT s.submission_id,
              CASE WHEN s.Feedback_title IS NOT NULL THEN s.Feedback_desc ELSE b1.description END AS desc_
       FROM scores s LEFT JOIN b1 USING (submission_id)),
p AS (
  SELECT r.reflection_id, r.submission_id, r.text, fb.desc_,
         list_filter(regexp_split_to_array(coalesce(r.text, ''), '\\n\\s*\\n'),
                     lambda x: trim(x, {_ws_sql()}) <> '') AS paras
  FROM reflections r LEFT JOIN fb ON r.submission_id = fb.submission_id),
flags AS (
  SELECT reflection_id, submission_id, CAST(len(paras) AS INTEGER) AS paragraphs,
         coalesce(len(paras) > 0 AND regexp_matches(lower(trim(paras[1], {_ws_sql()})),
                  '^(gentile|buongiorno|buonasera|caro|cara|salve|egregio)'), false) AS greeting,
         coalesce(len(paras) > 0 AND regexp_matches(lower(trim(paras[-1], {_ws_sql()})),
                  '^(cordiali saluti|distinti saluti|un saluto|restiamo a disposizione)'), false) AS closing,
         coalesce(contains(text, desc_), false) AS repeats_feedback
  FROM p)
SELECT *, (paragraphs NOT BETWEEN 2 AND 3) OR greeting OR closing OR repeats_feedback AS breach FROM flags
"""

# What the submission stream holds after the whole stream: the first copies.
STREAM_SUBMISSIONS_SQL = f"""
WITH {_FIRST_COPIES_CTE}
SELECT submission_id, received_at, submitted_at, company_name, respondent_email, Score_1, Score_2 FROM first
"""

INTERVIEW_PLAN_SQL = f"""
WITH {_SCORES_CTES},
named AS (
  SELECT submission_id, NULLIF(trim(company_name, {_ws_sql()}), '') AS company, unnest(areas) AS a
  FROM (SELECT DISTINCT ON (submission_id) * FROM survey_submissions ORDER BY submission_id, received_at)),
parts AS (
  SELECT submission_id, company, a.area AS area, a.criticality AS criticality,
         lower(NULLIF(trim(a.owner_email, {_ws_sql()}), '')) AS email, NULLIF(trim(a.owner_name, {_ws_sql()}), '') AS name,
         -- false sorts before true, so nulls come first
         {{'has_email': email IS NOT NULL, 'email': email, 'has_name': name IS NOT NULL, 'name': name}} AS contact
  FROM named WHERE a IS NOT NULL)
SELECT company, area, count(DISTINCT submission_id) AS submissions,
       coalesce(list_sort(list(DISTINCT criticality) FILTER (criticality IS NOT NULL)), []) AS criticalities,
       coalesce(list_transform(list_sort(list(DISTINCT contact) FILTER (email IS NOT NULL OR name IS NOT NULL)),
                               lambda x: {{'email': x.email, 'name': x.name}}), []) AS contacts,
       max(Score_1) AS max_tension
FROM parts LEFT JOIN scores USING (submission_id) GROUP BY company, area
"""

SURVEY_REPORT_SQL = f"""
WITH {_SCORES_CTES},
answers_of AS (
  SELECT submission_id, 'challenges' AS question, unnest(challenges) AS option FROM first
  UNION SELECT submission_id, 'blockers', unnest(blockers) FROM first
  UNION SELECT submission_id, 'decision_basis', unnest(decision_basis) FROM first
  UNION SELECT submission_id, 'analytics_ai_risks', unnest(analytics_ai_risks) FROM first
  UNION SELECT submission_id, 'areas', unnest(list_transform(areas, lambda x: x.area)) FROM first
  UNION SELECT submission_id, 'information_access', information_access FROM first
  UNION SELECT submission_id, 'tacit_experts', tacit_experts FROM first
  UNION SELECT submission_id, 'analytics_ai_strategy_orientation', analytics_ai_strategy_orientation FROM first),
segments AS (
  SELECT submission_id, 'total' AS dimension, CAST(NULL AS VARCHAR) AS segment FROM first
  {" ".join(f"UNION ALL SELECT submission_id, '{d}', {d} FROM first" for d in REP.PROFILE_DIMENSIONS)}),
sizes AS (SELECT dimension, segment, count(*) AS segment_size FROM segments GROUP BY ALL),
counted AS (
  SELECT dimension, segment, question, option, count(*) AS submissions, avg(Score_1) AS avg_tension, avg(Score_2) AS avg_maturity
  FROM segments JOIN answers_of USING (submission_id) JOIN scores USING (submission_id) WHERE option IS NOT NULL GROUP BY ALL)
SELECT c.dimension, c.segment, question, option, submissions, segment_size, submissions / segment_size, avg_tension, avg_maturity
FROM counted c JOIN sizes s ON c.dimension = s.dimension AND c.segment IS NOT DISTINCT FROM s.segment
"""

COMPANY_BENCHMARK_SQL = f"""
WITH {_SCORES_CTES},
ordered AS (
  SELECT trim(company_name, {_ws_sql()}) AS company, submission_id, sector, round(s.Score_1, 6) AS tension,
         round(s.Score_2, 6) AS maturity, count(*) OVER (PARTITION BY company) AS submissions,
         tension - lag(tension) OVER w AS tension_change, maturity - lag(maturity) OVER w AS maturity_change,
         lead(submission_id) OVER w IS NULL AS is_latest
  FROM first JOIN scores s USING (submission_id) WHERE company <> ''
  WINDOW w AS (PARTITION BY trim(company_name, {_ws_sql()}) ORDER BY submitted_at, submission_id)),
latest AS (SELECT * FROM ordered WHERE is_latest)
SELECT l.company, any_value(l.submission_id), any_value(l.submissions), any_value(l.sector), any_value(l.tension),
       any_value(l.maturity), count(o.company), count(*) FILTER (o.tension < l.tension) / nullif(count(o.company), 0),
       count(*) FILTER (o.maturity < l.maturity) / nullif(count(o.company), 0),
       any_value(l.tension_change), any_value(l.maturity_change)
FROM latest l LEFT JOIN latest o ON o.sector IS NOT DISTINCT FROM l.sector AND o.company <> l.company
GROUP BY l.company
"""
