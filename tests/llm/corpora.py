"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pulselake.llm.corpus import SCHEMAS

_SYLLABLES = "ka lo mi ne ru sa te vo wi zu é ßa ño".split()
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "_record",
    "_key",
    "_rank",
    "_entry",
    "_group",
    "_result",
    "key",
    "value",
    "block",
    "others",
    "a.b",
)


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    text = "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return text.rstrip(" ,.\n") + "."


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\n ",
        "x",
        "İ ǅ ſ 𝒳 ▁ \x00",
        prose(901, 30_000),
        "y" * 20_000,
        prose(902, 60),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], prose(903, 60)),
        (None, prose(904, 60)),
        (None, None),
    ]


def to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.table(
        [[row[i] for row in rows] for i in range(len(fields))], pa.schema(fields)
    )


def make_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
    *extra_columns: str,
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding ``INTERNAL_COLUMN_NAMES`` and ``extra_columns`` set to "mine"."""
    table = to_arrow_table(rows, schema)
    for name in (*INTERNAL_COLUMN_NAMES, *extra_columns):
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(2)


def documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string", *extra_columns)


def collect_and_check_passthrough(result_df: DataFrame) -> list[dict]:
    """Collect an operator's result, asserting that the ``INTERNAL_COLUMN_NAMES`` added by ``make_df`` are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return rows


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(table_name, []), schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
