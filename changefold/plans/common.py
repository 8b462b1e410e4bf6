"""Shared plumbing for the jobs: inputs, output folders and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.config import new_work_dir
from changefold.sources.captures import read_table


def topics(spark: SparkSession, input_dir: str, file_format: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """The users and page-view captures of ``input_dir``."""
    return tuple(read_table(spark, input_dir, name, file_format) for name in ("user_changes", "view_events"))


def output_dir(spark: SparkSession, output: str | None, job: str) -> str:
    """``output`` if given, else a fresh folder for this run under the shared root."""
    return output.rstrip("/") if output else new_work_dir(spark, job)


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None, append: bool = False,
                file_format: str = "parquet") -> str:
    """Writes ``df`` at ``path`` and returns it: a new folder, or with
    ``append`` new files added to an append-only one (a topic or update log).
    Existing files are never overwritten."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("append" if append else "errorifexists").format(file_format).save(path)
    return path
