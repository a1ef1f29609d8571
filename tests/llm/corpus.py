"""Helpers for building small test corpora. All words, sites and people are synthetic."""

import random
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.comparing import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
WORDS = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(WORDS) + 3)))

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = ["_spare", "_SPARE_"]
COLLIDING_COLUMNS += (
    "key line position count term word row first group fingerprint has".split()
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_colliding_columns(df):
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def write_tables(data_dir, **tables):
    """Write each table, given as a dict of columns, to a Parquet file in the data directory."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(df, query, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        expected = connection.sql(query)
        assert_rows(df.select(expected.columns), expected.fetchall())
