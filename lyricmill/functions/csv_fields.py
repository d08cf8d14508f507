"""Strict parsing of a single CSV record.

`from_csv` tolerates stray quotes and casts tolerate padding and suffixes, so a corrupt line could
be accepted as valid. These expressions return null for any malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyricmill.functions.arrays import let

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INT_DIGITS = 10


def split_record(line: Column, num_fields: int) -> Column:
    """Split a line into fields, keeping quotes; null unless it is `num_fields` valid fields."""
    terminated = F.concat(line, F.lit(","))

    def validate_fields(fields: Column) -> Column:
        is_full_match = F.octet_length(F.array_join(fields, ",")) == F.octet_length(
            line
        )
        return F.when((F.size(fields) == num_fields) & is_full_match, fields)

    return let(
        F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD}),"), 1), validate_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Return null if it is empty."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def parse_double(value: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent; null if invalid."""
    number = value.try_cast("double")
    return F.when(value.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_int(value: Column) -> Column:
    """Parse a decimal that equals a 32-bit integer, such as 2, 2.0 or 2e1; null otherwise."""
    # A double rounds 2.00000000000000000001 and 1e-999 to integers, so check the digit count too.
    mantissa = F.regexp_replace(value, r"[eE].*|[^0-9]", "")
    num_digits = F.length(F.btrim(mantissa, F.lit("0")))

    def cast_if_integral(number: Column) -> Column:
        int_value = number.try_cast("int")
        is_exact = (num_digits <= _INT_DIGITS) & ((int_value != 0) | (num_digits == 0))
        return F.when((int_value == number) & is_exact, int_value)

    return let(parse_double(value), cast_if_integral)
