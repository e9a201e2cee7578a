"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.operators.labelings import labeling_names
from signfold.operators.labels import resolve_labels
from signfold.plans.scratch import scratch_path
from signfold.sources.archive import restore_edge_files, restore_folders
from signfold.sources.tables import read_table


def read_signed_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directed, weighted edges from ``signed_edges``."""
    return read_table(spark, data_dir, "signed_edges")


def read_social_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unweighted edges from ``friend_edges``."""
    return read_table(spark, data_dir, "friend_edges")


def read_current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current clustering from ``cluster_labels``, keeping the minimum label per vertex."""
    return resolve_labels(read_table(spark, data_dir, "cluster_labels"))


def edge_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived ``edge_lines`` as text files in a scratch folder and return its path."""
    path = scratch_path(spark, "edge-files")
    restore_edge_files(read_table(spark, data_dir, "edge_lines"), path)
    return path


def result_folders(spark: SparkSession, data_dir: str, kind: str) -> dict[str, str]:
    """Restore archived output folders matching ``kind`` to scratch and return ``{folder: path}``."""
    folders = read_table(spark, data_dir, "result_folders").filter(
        F.col("kind") == kind
    )
    return restore_folders(
        read_table(spark, data_dir, "result_lines"),
        labeling_names(folders, "folder"),
        scratch_path(spark, "results"),
    )
