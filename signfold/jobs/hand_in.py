"""Resumable pipeline that clusters edge files into a single verified result file."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.functions.counts import total
from signfold.functions.ranks import (
    DEFAULT_SEED,
    DEFAULT_TRIALS,
    DEFAULT_WIDTH,
    murmur_rank,
)
from signfold.operators.bucket import best_bucket_trial
from signfold.operators.sizes import cluster_sizes
from signfold.operators.validation import verify_clustering
from signfold.sources.filesystem import SUCCESS_MARKER, HadoopPath
from signfold.sources.lines import hash_file_listing
from signfold.sources.parts import merge_parts
from signfold.sources.sinks import write_assignment, write_table
from signfold.sources.text import read_assignment, read_weighted_edges

logger = logging.getLogger(__name__)

MERGED_FILE = "clustering.csv"


class SubmissionJob:
    """Cluster edge files by rank buckets, merge the output into one file, and verify that file.

    Each stage writes one output to ``folder``: ``edges`` (along with ``rejected``), ``parts``,
    ``clustering.csv`` and ``report``. Rerunning with the same arguments resumes from the first
    incomplete stage. Reusing a directory after the arguments or edge files have changed raises
    ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        edge_path: str,
        folder: str,
        *,
        trials: int = DEFAULT_TRIALS,
        width: float = DEFAULT_WIDTH,
        seed: int = DEFAULT_SEED,
        strict: bool = False,
    ):
        self._spark = spark
        self._edge_path = edge_path
        self._folder = HadoopPath(spark, folder)
        self._sweep = {"trials": trials, "width": width, "seed": seed}
        self._strict = strict

    def run(self) -> DataFrame:
        """Run the remaining stages and return a single-row report.

        Its columns are ``n_edges``, ``n_rejected``, ``n_vertices``, ``n_clusters``,
        ``best_trial``, ``signed_cost``, ``valid`` and ``complete_cost``.
        """
        self._claim_folder()
        stages: dict[str, Callable[[str], None]] = {
            "edges": self._parse,
            "parts": self._cluster,
            MERGED_FILE: self._merge,
            "report": self._verify,
        }
        can_skip = True
        for output_name, stage in stages.items():
            can_skip = can_skip and self._is_complete(output_name)
            if can_skip:
                logger.info("%s is kept from an earlier run", output_name)
            else:
                stage(self._path(output_name))
        return self._read("report")

    def _claim_folder(self) -> None:
        edge_path = HadoopPath(self._spark, self._edge_path).path
        inputs = {
            "edge_path": edge_path,
            "files": hash_file_listing(self._spark, self._edge_path),
        }
        run_config = json.dumps({**inputs, "strict": self._strict, **self._sweep})
        if not self._is_complete("request"):
            self._note("request", request=run_config)
        elif (saved_config := self._read("request").first().request) != run_config:
            raise ValueError(
                f"{self._folder} was begun with other arguments or files: {saved_config}"
            )

    def _parse(self, output: str) -> None:
        edges = read_weighted_edges(
            self._spark,
            self._edge_path,
            strict=self._strict,
            quarantine=self._path("rejected"),
        )
        write_table(edges, output)

    def _cluster(self, output: str) -> None:
        best = best_bucket_trial(self._read("edges"), **self._sweep, rank=murmur_rank)
        self._note("winner", trial=best.trial, cost=best.cost)
        write_assignment(best.assignment, output)

    def _merge(self, output: str) -> None:
        merge_parts(self._spark, {self._path("parts"): output})

    def _verify(self, output: str) -> None:
        edges = self._read("edges")
        best = self._read("winner").first()
        assignment = read_assignment(
            self._spark, (self._folder / MERGED_FILE).literal, strict=True
        )
        n_vertices, n_clusters = (
            cluster_sizes(assignment).agg(total("size"), F.count("*")).first()
        )
        report = verify_clustering(edges, assignment).select(
            F.lit(edges.count()).cast("bigint").alias("n_edges"),
            F.lit(self._read("rejected").count()).cast("bigint").alias("n_rejected"),
            F.lit(n_vertices).cast("bigint").alias("n_vertices"),
            F.lit(n_clusters).cast("bigint").alias("n_clusters"),
            F.lit(best.trial).alias("best_trial"),
            F.lit(best.cost).cast("bigint").alias("signed_cost"),
            "valid",
            F.col("cost").alias("complete_cost"),
        )
        write_table(report, output)

    def _note(self, name: str, **metadata: str | int) -> None:
        columns = [F.lit(value).alias(column) for column, value in metadata.items()]
        write_table(
            self._spark.range(1, numPartitions=1).select(*columns), self._path(name)
        )

    def _is_complete(self, name: str) -> bool:
        output = self._folder / name
        return (
            (output / SUCCESS_MARKER).exists()
            if output.is_folder()
            else output.exists()
        )

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet((self._folder / name).literal)

    def _path(self, name: str) -> str:
        return (self._folder / name).path
