"""Wide survey exports: one CSV file per form, with a true/false column for every option.

Forms offer different options, so their files have different columns. All files
are read by one scan as plain cells. Each file's first line then says what its
cells are, so any number of forms makes one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.sources.feeds import canonical_path

TEXT_COLUMNS = ("submission_id", "company_name", "strategic_challenges_notes", "blockers_notes")
SCORE_COLUMNS = ("Score_1", "Score_2")
MULTISELECT_COLUMNS = ("challenges", "blockers", "decision_basis", "analytics_ai_risks")


def option_header(question: str, option: str) -> str:
    """Header of the column that says whether an option was chosen."""
    return f"{question} ({option})"


def _chosen(question: str) -> Column:
    """Options of a question whose cell is true. Labels come from the headers and are never split."""
    start, own = f"{question} (", F.filter("cells", lambda c: c["name"].startswith(f"{question} (") & (F.lower(c["text"]) == "true"))
    return F.array_sort(F.array_distinct(F.transform(
        own, lambda c: F.substring(c["name"], F.lit(len(start) + 1), F.length(c["name"]) - len(start) - 1))))


def _cell(name: str) -> Column:
    return F.get(F.filter("cells", lambda c: c["name"] == name), F.lit(0))["text"]


def read_survey_exports(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Typed submissions of all exports in ``files`` (path, form_id).

    Text keeps its white space, quotes and line breaks; an empty text is null, and
    so is a column that a file lacks. The four multi-select answers are lists of
    the labels marked true, sorted, empty if there are none. The combined answer
    column is not read, as labels contain its separator.
    """
    options = dict(sep=",", quote='"', escape='"', header="false", multiLine="true", encoding="UTF-8", mode="PERMISSIVE",
                   ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    paths = [r["path"] for r in files.select("path").distinct().collect()]
    width = max((len(spark.read.options(**options).csv(path).columns) for path in paths), default=1)  # reads first lines
    schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(width)])
    raw = spark.read.schema(schema).options(**options).csv(paths) if paths else spark.createDataFrame([], schema)
    file = F.col("_metadata.file_path") if paths else F.lit("")
    lines = raw.select(canonical_path(file).alias("file"), F.monotonically_increasing_id().alias("line"),
                       F.array(*schema.fieldNames()).alias("texts"))
    # One short row per file, so that no line is shuffled or sorted: a file of millions of lines would be one task's.
    first = F.broadcast(lines.groupBy("file").agg(F.min("line").alias("first_line")))
    headers = lines.join(first, "file").where("line = first_line").select("file", "first_line", F.col("texts").alias("names"))
    cells = F.zip_with("names", "texts", lambda name, text: F.struct(name.alias("name"), text.alias("text")))
    listing = files.select(canonical_path(F.col("path")).alias("file"), "form_id")
    forms = F.broadcast(headers.join(F.broadcast(listing), "file"))
    rows = lines.join(forms, "file").where("line > first_line").select("form_id", cells.alias("cells"))
    plain = {name: F.nullif(_cell(name), F.lit("")) for name in (*TEXT_COLUMNS, "submitted_at", *SCORE_COLUMNS)}
    return rows.select(
        plain["submission_id"].alias("submission_id"), "form_id", plain["submitted_at"].cast("timestamp").alias("submitted_at"),
        plain["company_name"].alias("company_name"), _chosen("challenges").alias("challenges"),
        plain["strategic_challenges_notes"].alias("strategic_challenges_notes"), _chosen("blockers").alias("blockers"),
        plain["blockers_notes"].alias("blockers_notes"), _chosen("decision_basis").alias("decision_basis"),
        _chosen("analytics_ai_risks").alias("analytics_ai_risks"),
        *[plain[name].cast("double").alias(name) for name in SCORE_COLUMNS])
