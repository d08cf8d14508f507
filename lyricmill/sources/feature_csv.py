"""Read and write feature files as RFC 4180 CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.csv_fields import (
    parse_double,
    parse_int,
    split_record,
    unquote,
)
from lyricmill.operators.columns import with_column_evaluated_once
from lyricmill.sources.tables import FEATURE_COLUMNS

# Maps table column names to CSV header names, where they differ.
HEADER_NAMES = {"group_no": "group", "is_training": "isTraining"}

# By default, Spark trims values, escapes quotes with a backslash (which other tools cannot
# parse), and treats NUL as a second escape character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_NUMBER_PARSERS = {"int": parse_int, "double": parse_double}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as a folder of CSV files, each with a header. Null and "" become empty fields."""
    writer = rows.withColumnsRenamed(HEADER_NAMES).write
    writer.options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read well-formed CSV files by column position, failing on records that violate the schema.

    Quoted fields may contain line breaks. Use `parse_feature_lines` for possibly malformed files.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def parse_feature_lines(lines: DataFrame) -> DataFrame:
    """Parse the raw CSV `line` column, adding a `status` and the twelve feature columns.

    The status is the first match among "malformed", "header", "bad_number" and "ok". The
    feature columns are null unless it is "ok".
    """
    record = split_record(F.col("line"), len(FEATURE_COLUMNS))
    fields = F.col("_fields")
    raw_values = {name: fields[index] for index, name in enumerate(FEATURE_COLUMNS)}
    numeric_cols = [
        name for name, dtype in FEATURE_COLUMNS.items() if dtype in _NUMBER_PARSERS
    ]
    numbers = [
        _NUMBER_PARSERS[FEATURE_COLUMNS[name]](raw_values[name]).alias(name)
        for name in numeric_cols
    ]
    parsed_values = raw_values | {
        name: F.col("_numbers")[name] for name in numeric_cols
    }

    def count_non_null(columns: dict[str, Column]) -> Column:
        return sum(columns[name].isNotNull().cast("int") for name in numeric_cols)

    status = (
        F.when(fields.isNull(), "malformed")
        .when(
            (raw_values["genre"] == "genre") & (raw_values["song"] == "song"), "header"
        )
        .when(count_non_null(parsed_values) < count_non_null(raw_values), "bad_number")
        .otherwise("ok")
    )
    parsed = with_column_evaluated_once(lines, "_fields", F.transform(record, unquote))
    parsed = with_column_evaluated_once(
        parsed, "_numbers", F.struct(*numbers)
    ).withColumn("status", status)
    is_valid = F.col("status") == "ok"
    features = [
        F.when(is_valid, value).alias(name) for name, value in parsed_values.items()
    ]
    return parsed.select(*lines.columns, "status", *features)
