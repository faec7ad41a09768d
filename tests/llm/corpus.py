"""Synthetic documents and pure-Python reference implementations of word splitting and shingling."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.llm.tables import SCHEMAS
from outskirts.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\x00b \xa0   \x1c \x85",
    "Ünï 😀 字 ▁ İß",
    "\n\nx\n\nx\r\nx\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "size",
    "set",
    "digest",
    "token",
    "row",
    "draw",
    "block",
    "start",
    "lines",
    "license",
    "hash",
    "n_bytes",
    "weight",
    "rank",
    "salt",
    "component_id",
    "is_head",
    "tree_id",
    "table_doc_id",
    "verdict",
    "token_ids",
)

_SYLLABLES = "ta re on si lu ma de ko ne pi vor sen ath ing".split()
_STOP_WORDS = "the of and a to in is".split()


def make_prose(n_words, seed):
    """Generate lines of sentences from random pseudo-words and stop words."""
    rng = random.Random(seed)
    parts = []
    at_boundary = True
    for position in range(1, n_words + 1):
        is_stop_word = rng.random() < 0.35
        word = (
            rng.choice(_STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        word = word.capitalize() if at_boundary else word
        at_boundary = rng.random() < 0.08 or position == n_words
        parts.append(word + (rng.choice([". ", ". ", ".\n"]) if at_boundary else " "))
    return "".join(parts).rstrip()


def table(spark, rows, schema=DOCUMENT_SCHEMA, n_partitions=3):
    """Build a DataFrame from `rows`, adding `CONFLICTING_COLUMN_NAMES` to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.repartition(n_partitions).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_sorted(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return sort_rows(connection.sql(statement).fetchall())


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    lowered = [word.encode().lower() for word in words(text)]
    return frozenset(
        tuple(lowered[i : i + width])
        for i in range(max(len(lowered) - width + 1, bool(lowered)))
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
