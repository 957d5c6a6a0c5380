"""Locale-independent formatting and parsing of numbers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for integer, decimal and timestamp fields in a text dump.
INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
DOUBLE_PATTERN = r"\A-?[0-9]++([.,][0-9]++)?([eE][+-]?[0-9]++)?\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def format_fixed_point(value: Column, decimals: int = 2) -> Column:
    """Format a number like `1,204.50`, rounding half away from zero and never producing `-0.00`.

    The decimal cast rounds the printed digits rather than the binary value, so 2.675 becomes 2.68.
    """
    rounded = F.format_number(value.try_cast(f"decimal(38, {decimals})"), decimals)
    large_formatted = F.concat(
        _format_large_double(value.cast("double")), F.lit(f"{0:.{decimals}f}"[1:])
    )
    return F.when(F.abs(value.cast("double")) >= 2**53, large_formatted).otherwise(
        rounded
    )


def _format_large_double(value: Column) -> Column:
    """Format a double too large to have a fraction, using the shortest round-trip digits and thousands separators.

    Java prints extra digits for some values, such as 1.9999999999999998E23 for 2E23.
    """
    candidates = (
        F.format_string(f"%.{precision}e", F.abs(value))
        for precision in (14, 15, 16, 17)
    )
    shortest = F.coalesce(
        *(
            F.when(candidate.try_cast("double") == F.abs(value), candidate)
            for candidate in candidates
        )
    )
    n_digits = F.substring_index(shortest, "e", -1).try_cast("int") + 1
    digits = F.rpad(F.regexp_replace(shortest, r"\.|e.*", ""), n_digits, "0")
    return F.concat(
        F.when(value < 0, "-").otherwise(""),
        F.regexp_replace(digits, r"\B(?=(\d{3})+$)", ","),
    )


def to_decimal_comma(value: Column) -> Column:
    """Format a double with a decimal comma and enough digits to round-trip."""
    return F.replace(value.cast("string"), F.lit("."), F.lit(","))


def from_decimal_comma(text: Column) -> Column:
    """Parse a double with a decimal comma or point, returning null if invalid."""
    return F.replace(text, F.lit(","), F.lit(".")).try_cast("double")


def parse_double(text: Column) -> Column:
    """Parse a finite numeric literal, returning null for anything else, such as `NaN` or `57 %`."""
    value = from_decimal_comma(text)
    return F.when(text.rlike(DOUBLE_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column) -> Column:
    """Parse an integer of up to nine digits, returning null for anything else."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid wall-clock timestamp with second precision, returning null for anything else."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def report_name(kind: Column | str, day: Column) -> Column:
    """A report's name, such as `Prediction_2025-10-30`."""
    return F.concat(F.lit(kind), F.lit("_"), day.cast("string"))
