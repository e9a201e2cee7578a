"""Test helpers for building small tables and collecting results."""

import io
import math
import random
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signfold.sources.tables import ASSIGNMENT_SCHEMA, EDGE_SCHEMA

NAN = math.nan
SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1

# Two triangles joined by one edge.
BRIDGED_TRIANGLES = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


def make_arrow_table(values, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in values]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, values, schema):
    return spark.createDataFrame(make_arrow_table(values, schema), schema)


def make_edges_df(spark, edges):
    """Build an edge DataFrame; ``(src, dst)`` tuples get a null weight, which is treated as 1."""
    return make_df(spark, edges, EDGE_SCHEMA)


def make_labels_df(spark, labels):
    """Build an assignment DataFrame from ``{id: label}`` or from ``(id, label)`` rows."""
    return make_df(
        spark, labels.items() if isinstance(labels, dict) else labels, ASSIGNMENT_SCHEMA
    )


def make_ids_df(spark, ids):
    return make_df(spark, [(vertex,) for vertex in ids], "id bigint")


def enumerate_labels(labels):
    """Return the labels keyed by consecutive vertex ids, starting at 1."""
    return dict(enumerate(labels, start=1))


def rows(df):
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_single_row(df):
    (row,) = df.collect()
    return tuple(row)


def collect_as_dict(df):
    """Collect ``{first column: second column}``, asserting that the keys are unique."""
    pairs = [(row[0], row[1]) for row in df.collect()]
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def rounded(value):
    """Format a float to ten significant digits; return other values unchanged."""
    return f"{value + 0.0:.10g}" if isinstance(value, float) else value


def row_multiset(table):
    """Return the rows of an Arrow table as a multiset, applying `rounded` to each value."""
    return Counter(
        zip(*[map(rounded, column) for column in table.to_pydict().values()])
    )


@contextmanager
def recorded_writes():
    """Record ``(folder, row count, plan)`` for every Parquet table written inside the context."""
    writes = []
    original_parquet = DataFrameWriter.parquet
    original_save_as_table = DataFrameWriter.saveAsTable

    def parquet_spy(writer, path, **options):
        plan = get_physical_plan(writer._df)
        original_parquet(writer, path, **options)
        record_write(path, plan)

    def save_as_table_spy(writer, name, path, **options):
        plan = get_physical_plan(writer._df)
        original_save_as_table(writer, name, path=path, **options)
        record_write(path, plan)

    def record_write(path, plan):
        folder = Path(path.removeprefix("file:"))
        n_rows = sum(
            pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")
        )
        writes.append((folder, n_rows, plan))

    with mock.patch.multiple(
        DataFrameWriter, parquet=parquet_spy, saveAsTable=save_as_table_spy
    ):
        yield writes


def shuffled_columns(*plans):
    """Return the set of input column names for each shuffle in the given plans."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_parquet_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def write_files(folder, files):
    """Write ``{relative path: text}`` exactly as given, and return the folder's path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for relative_path, text in files.items():
        path = Path(folder) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def to_csv_text(values):
    return "".join(",".join(map(str, row)) + "\n" for row in values)


def part_files(folder):
    return sorted(Path(folder).glob("part-*"))


def read_written_pairs(folder):
    lines = [
        line for file in part_files(folder) for line in file.read_text().splitlines()
    ]
    return sorted(tuple(map(int, line.split(","))) for line in lines)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def edge_case_ids(count):
    """Return vertex ids including the int64 bounds, zero, and two that collide when cast to double."""
    return [SMALLEST_ID, LARGEST_ID, 0, -7, 2**53, 2**53 + 1, *range(1, count - 5)]


def edge_case_graph(seed, n_vertices=48, n_edges=260):
    """Generate signed edges with six-vertex clusters, a hub, duplicates, self-loops, nulls, zeros and NaNs."""
    rng = random.Random(seed)
    ids = edge_case_ids(n_vertices)
    edges = []
    for _ in range(n_edges):
        src_index = rng.randrange(n_vertices)
        if rng.random() < 0.7:
            dst = rng.choice(ids[src_index - src_index % 6 :][:6])
            weight = rng.choice([1.0, 2.5, 0.5, None, math.inf, 0.0, -0.0, -1.0])
        else:
            dst = rng.choice([0, rng.choice(ids), rng.choice(ids)])
            weight = rng.choice([-1.0, -3.0, NAN, 1.0])
        edges.append((ids[src_index], dst, weight))
    degenerate_edges = [
        (900, 900, 1.0),
        (901, 901, -1.0),
        (902, None, 1.0),
        (None, 903, 1.0),
    ]
    return [*edges, *edges[:15], *degenerate_edges, (None, None, None)]


def graph_with_hubs(seed):
    """Return an `edge_case_graph` in which vertex 0 has high out-degree and in-degree."""
    return (
        edge_case_graph(seed)
        + [(0, v) for v in range(40)]
        + [(v, 0) for v in range(100, 160)]
    )
