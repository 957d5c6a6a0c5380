"""Synthetic corpus generators and shared test helpers."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)

SYLLABLES = "ba be bo da de di ka ke ku la li lo ma me mi na no ra ri ro sa se ta ti to va".split()

# Column names that the operators use internally or in their output.
COLLIDING_COLUMN_NAMES = """
    a.b batch bits block cell chunk class_id count distance document fingerprint fold grade holder item_id key
    label line n_dropped n_lines n_links numbers piece_ids row score shard span spans text_hash weight word
""".split()

Rows = list[tuple[int | None, str | None]]


def prose(seed: int, words: int = 60, syllables: list[str] = SYLLABLES) -> str:
    """Generate deterministic text from random syllables, with a few sentences per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


# Nulls, blank texts, duplicate rows, a duplicate ID, control characters and two very long texts.
EDGE_CASE_ROWS: Rows = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-4, "twice the same row"),
    (-4, "twice the same row"),
    (-5, "one id"),
    (-5, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (-6, "\x00É İ ß 😀 x y ▁z\u0085"),
    (-7, prose(7, 60_000)),
    (-8, "z" * 200_000),
]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame with three partitions and extra columns that expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def has_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan of `df` contains a shuffle."""
    return "partitioning(" in df._jdf.queryExecution().executedPlan().toString()


def load_sample_rows(
    sample_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> Rows:
    """Read the given columns of a sample Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(sql: str, data_dir: str, table: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table and return the result as an Arrow table."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).to_arrow_table()
