"""Intermediate tables in the folder that all executors share, and names for their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedwright.session import new_run_folder, work_dir


_ROWS_AT_ONCE = 1000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to a new folder and read it back.

    This cuts its lineage: later steps neither compute it again nor depend on
    an executor that may be lost.
    """
    spark = frame.sparkSession
    path = f"{new_run_folder(f'{work_dir(spark)}/llm')}/{name}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def pass_few_rows(frame: DataFrame) -> DataFrame:
    """``frame``, after telling its session to pass at most 1,000 rows at a time to Python.

    Whole texts are large: Spark's usual 10,000 rows of them fill tens of
    megabytes several times over, in each task. A smaller setting stays.
    """
    session, name = frame.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(session.conf.get(name)) <= _ROWS_AT_ONCE:
        session.conf.set(name, str(_ROWS_AT_ONCE))
    return frame
