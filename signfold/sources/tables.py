"""Schemas and reader for the Parquet tables in a data directory, stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

PAIR_SCHEMA = "src bigint, dst bigint"
EDGE_SCHEMA = f"{PAIR_SCHEMA}, weight double"
ASSIGNMENT_SCHEMA = "id bigint, cluster_id bigint"
EDGE_CHANGE_SCHEMA = (
    f"change_id bigint, {EDGE_SCHEMA}, removed boolean, "
    "changed_at timestamp_ntz, arrived_at timestamp_ntz"
)
FILE_LINE_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "signed_edges": EDGE_SCHEMA,
    "friend_edges": PAIR_SCHEMA,
    "vertices": "id bigint, watched boolean, priority int",
    "cluster_labels": ASSIGNMENT_SCHEMA,
    "candidate_labels": ASSIGNMENT_SCHEMA,
    "clusterings": f"solution string, {ASSIGNMENT_SCHEMA}",
    "matchings": f"solution string, {PAIR_SCHEMA}",
    "edge_changes": EDGE_CHANGE_SCHEMA,
    "judged_pairs": f"{PAIR_SCHEMA}, same_group boolean",
    "edge_lines": FILE_LINE_SCHEMA,
    "result_lines": f"folder string, {FILE_LINE_SCHEMA}",
    "result_folders": "folder string, kind string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
