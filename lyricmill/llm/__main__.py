"""Command-line interface: `python -m lyricmill.llm JOB --input FOLDER --output FOLDER [options]`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lyricmill import cli
from lyricmill.llm import queries
from lyricmill.sources.outputs import Output

JOBS = {name: getattr(queries, name) for name in queries.__all__}


def run_and_report(
    spark: SparkSession,
    job: cli.Job,
    input_dir: str,
    output_dir: str,
    **options: object,
) -> DataFrame:
    """Run a job and publish its report under the job's name, alongside any files it writes."""
    if cli.writes_output(job):
        options["output_dir"] = output_dir
    report_df = job(spark, input_dir, **options)
    return (Output(spark, output_dir) / job.__name__).publish_table(report_df)


if __name__ == "__main__":
    cli.main(jobs=JOBS, run=run_and_report)
