"""Skew-aware joins using broadcasting and hot-key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from solarcast.functions.nulls import all_not_null

# Target rows per salt bucket. A key gets one more bucket for each multiple of this.
ROWS_PER_SALT = 10_000

# Bounds the size of the broadcast hot-key list. Any key outside the top N holds less than
# 1/N of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

# Size of a fixed-width value, or of the pointer to a variable-width one, in a broadcast row.
SLOT_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a stored or staged table, an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark the much smaller side of a join as the hash build side, to avoid sorting the larger side."""
    return (
        df
        if estimate_size_bytes(df) <= _get_broadcast_threshold(df)
        else df.hint("shuffle_hash")
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` fits within the session's broadcast threshold.

    Parquet can compress millions of repetitive rows into a few kilobytes, so a small estimate is
    verified by computing the in-memory size.
    """
    threshold = _get_broadcast_threshold(df)
    if estimate_size_bytes(df) > threshold:
        return False
    size_exprs = (
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (
        df.selectExpr(f"sum({SLOT_BYTES} + {' + '.join(size_exprs)})").collect()[0][0]
        or 0
    ) <= threshold


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression for the in-memory size of `value` in bytes."""
    match kind:
        case StringType() | BinaryType():
            size_sql = f"octet_length({value})"
        case StructType():
            size_sql = " + ".join(
                _byte_size_sql(f"{value}.`{field.name}`", field.dataType)
                for field in kind
            )
        case MapType():
            keys_type = ArrayType(kind.keyType)
            values_type = ArrayType(kind.valueType)
            size_sql = (
                _byte_size_sql(f"map_keys({value})", keys_type)
                + " + "
                + _byte_size_sql(f"map_values({value})", values_type)
            )
        case ArrayType():
            size_sql = f"aggregate({value}, 0L, (bytes, item) -> bytes + {_byte_size_sql('item', kind.elementType)})"
        case _:
            return f"{SLOT_BYTES}L"
    return f"{SLOT_BYTES}L + coalesce({size_sql}, 0)"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `lookup`, which has few rows per key, to `rows`, which may be skewed.

    A small lookup table is broadcast. Otherwise the hot keys of `rows` are salted, and only the
    lookup rows for those keys are replicated. `how` is inner, left, left_semi or left_anti.

    Detecting hot keys requires a scan of the join keys. If `rows` is expensive to compute, pass a
    cheaper `key_source` with a similar key distribution, or `key_counts` with a `count` per key.
    These only affect partition balance, never the result.
    """
    on = list(on)
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    salted, replicated = salt_join_inputs(rows, lookup, on, key_source, key_counts)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def salt_join_inputs(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    key_source: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides, splitting the hot keys of `rows` and replicating their `lookup` rows per salt."""
    if key_counts is None:
        key_counts = (rows if key_source is None else key_source).groupBy(*on).count()
    hot_keys = F.broadcast(_find_hot_keys(key_counts, on))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so those rows can go to any partition.
    salt = F.when(all_not_null(on), F.pmod(_row_hash(rows), num_salts)).otherwise(
        _row_hash(rows)
    )
    salted = rows.join(hot_keys, on, "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.drop("_salts"), replicated.drop("_salts")


def _find_hot_keys(key_counts: DataFrame, on: list[str]) -> DataFrame:
    """Return the most frequent keys with the number of salt buckets for each."""
    max_salts = 4 * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(max_salts))
    return (
        key_counts.where(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *on)
        .limit(MAX_HOT_KEYS)
        .select(*on, num_salts.alias("_salts"))
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash rows by content so that salts are deterministic across task retries.

    Double columns are excluded because a recomputed sum may differ in its last digit.
    """
    if "row_id" in rows.columns:
        return F.xxhash64("row_id")
    return F.xxhash64(*(name for name, dtype in rows.dtypes if "double" not in dtype))
