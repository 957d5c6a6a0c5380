"""Parse semicolon-delimited text dumps of the view, with one row per line."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.columns import POWER
from solarcast.functions.energy import total_kwh
from solarcast.functions.text import parse_double, parse_integer, parse_timestamp
from solarcast.sources.schemas import DOUBLE, INTEGER, TIMESTAMP, VIEW_SCHEMA

# Each line contains the view's columns from `ts` onwards.
FIELDS = VIEW_SCHEMA[VIEW_SCHEMA.names.index("ts") :]
PARSERS = {TIMESTAMP: parse_timestamp, DOUBLE: parse_double, INTEGER: parse_integer}

SKIPPED_STATUSES = ("blank", "header")
REJECTED_STATUSES = ("bad_field_count", "bad_number", "bad_timestamp")
FILE_KEY = ("site_id", "file_name")


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line on semicolons into `fields`, stripping any leading BOM and trailing carriage return."""
    return lines.withColumn(
        "fields", F.split(F.regexp_replace("line", r"\A\x{FEFF}|\r\z", ""), ";")
    )


def field_text(name: str) -> Column:
    """Return the trimmed text of the named field, or null if the line has too few fields."""
    return F.trim(F.get("fields", FIELDS.names.index(name)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parse `status` and typed values.

    A line whose only error is its timestamp keeps its numeric values; other non-`ok` lines get nulls.
    """
    raw_values = {name: field_text(name) for name in FIELDS.names}
    parsed_values = {
        field.name: PARSERS[field.dataType](raw_values[field.name]) for field in FIELDS
    }
    parse_failures = (
        (raw_values[name] != "") & F.col(name).isNull()
        for name in raw_values
        if name != "ts"
    )
    status = (
        F.when((F.size("fields") == 1) & (raw_values["ts"] == ""), "blank")
        .when(raw_values["ts"] == "ts", "header")
        .when(F.size("fields") != len(FIELDS), "bad_field_count")
        .when(reduce(or_, parse_failures), "bad_number")
        .when(F.col("ts").isNull(), "bad_timestamp")
        .otherwise("ok")
    )
    has_values = F.col("status").isin("ok", "bad_timestamp")
    return (
        with_fields(lines)
        .withColumns(parsed_values)
        .withColumn("status", status)
        .withColumns({name: F.when(has_values, F.col(name)) for name in parsed_values})
        .drop("fields")
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows of successfully parsed lines."""
    return parsed.where(F.col("status") == "ok").select(
        "line_id", "site_id", *FIELDS.names
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location, raw text and rejection reason."""
    return parsed.where(F.col("status").isin(*REJECTED_STATUSES)).select(
        "line_id", *FILE_KEY, "line_no", "line", F.col("status").alias("reason")
    )


def file_accounts(parsed: DataFrame) -> DataFrame:
    """Summarise each file: line counts by outcome, and the time range and total energy of its valid lines."""
    status = F.col("status")
    is_valid = status == "ok"
    return parsed.groupBy(*FILE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_valid).alias("ok_lines"),
        F.count_if(status.isin(*SKIPPED_STATUSES)).alias("skipped_lines"),
        F.count_if(status.isin(*REJECTED_STATUSES)).alias("rejected_lines"),
        F.min(F.when(is_valid, F.col("ts"))).alias("first_ts"),
        F.max(F.when(is_valid, F.col("ts"))).alias("last_ts"),
        total_kwh(F.when(is_valid, F.col(POWER))).alias("energy_kwh"),
    )
