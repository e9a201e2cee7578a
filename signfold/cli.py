"""Command-line interface, run as ``python -m signfold COMMAND ...`` or through ``spark-submit``.

Reports are written to stdout as JSON Lines. Progress is logged to stderr.
"""

import argparse
import json
import logging
import sys
import traceback
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from signfold.functions.ranks import DEFAULT_SEED, DEFAULT_TRIALS, DEFAULT_WIDTH
from signfold.jobs.audit import audit_edge_files
from signfold.jobs.clustering import run_bucket_job, run_pivot_job
from signfold.jobs.export import export_maximal_matching, export_simple_graph
from signfold.jobs.hand_in import SubmissionJob
from signfold.jobs.suite import run_suite
from signfold.jobs.verification import verify_clustering_files, verify_matching_files
from signfold.queries import find_queries
from signfold.session import build_session
from signfold.sources.parts import compact_parts, merge_parts
from signfold.sources.sinks import write_table
from signfold.sources.text import read_pairs, read_weighted_edges
from signfold.streaming.feeds import EDGE_FILE_SOURCE
from signfold.streaming.ingest import EdgeFileIngest

EXIT_OK = 0
EXIT_INVALID = 1
EXIT_ERROR = 2

Handler = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if validation fails, 2 on error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("signfold").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"signfold {args.command}")
    try:
        return args.handler(spark, args) or EXIT_OK
    except (ValueError, OSError, AnalysisException) as error:
        print(f"signfold {args.command}: {error}", file=sys.stderr)
    except Exception:
        # An uncaught exception would exit with code 1, which is reserved for invalid solutions.
        traceback.print_exc()
    return EXIT_ERROR


def _cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster signed edge files by rank buckets and write the assignment as part files."""
    result = run_bucket_job(
        spark, args.edges, args.output, **_sweep(args), **_reader_options(args)
    )
    print(json.dumps(asdict(result)))


def _run_pivot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster unweighted edge files around random pivots, write the assignment and report on it."""
    options = {
        "seed": args.seed,
        "single_file": not args.many_files,
        **_reader_options(args),
    }
    _print_rows(run_pivot_job(spark, args.edges, args.output, **options))


def _verify_clustering(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that a clustering lists each vertex of the graph once, and report its complete cost."""
    solution_paths = {args.solution: args.solution}
    return _report_verification(
        verify_clustering_files(
            spark, args.edges, solution_paths, **_reader_options(args)
        )
    )


def _verify_matching(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that a list of pairs is a matching of the graph, and report its size."""
    solution_paths = {args.solution: args.solution}
    return _report_verification(
        verify_matching_files(
            spark, args.edges, solution_paths, **_reader_options(args)
        )
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a directory's part files into a single file, preserving order."""
    merge_parts(spark, {args.folder: args.output})


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a directory's part files into fewer files, preserving order."""
    compact_parts(spark, args.folder, args.output, args.files)


def _run_submission(spark: SparkSession, args: argparse.Namespace) -> int:
    """Cluster, merge and verify in a single resumable job."""
    job = SubmissionJob(
        spark, args.edges, args.output, strict=args.strict, **_sweep(args)
    )
    return _report_verification(job.run())


def _run_suite(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster several graphs and tabulate their sizes, costs and run times."""
    graphs = {name: read_weighted_edges(spark, path) for name, path in args.graph}
    _print_rows(run_suite(spark, graphs, args.output).toLocalIterator())


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the malformed lines in each edge file and write them to a quarantine table."""
    file_stats = audit_edge_files(spark, args.edges, args.output)
    _print_rows(file_stats.orderBy("file_name").toLocalIterator())


def _simplify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the graph without duplicate edges or self-loops."""
    export_simple_graph(
        read_pairs(spark, args.edges, **_reader_options(args)), args.output
    )


def _match(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a verified maximal matching of the graph."""
    export_maximal_matching(
        read_pairs(spark, args.edges, **_reader_options(args)), args.output
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest new edge files from a directory into tables."""
    stream = EDGE_FILE_SOURCE.stream(
        spark, args.folder, maxBytesPerTrigger=args.batch_bytes
    )
    EdgeFileIngest(spark, args.output).start(stream, args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables and write the result as Parquet."""
    write_table(find_queries()[args.name](spark, args.folder), args.output)


def _sweep(args: argparse.Namespace) -> dict:
    return {"trials": args.trials, "width": float(args.width), "seed": args.seed}


def _reader_options(args: argparse.Namespace) -> dict:
    return {"strict": args.strict, "quarantine": args.quarantine}


def _print_rows(rows: Iterable[Row]) -> None:
    for row in rows:
        print(json.dumps(row.asDict()))


def _report_verification(report: DataFrame) -> int:
    row = report.first()
    _print_rows([row])
    return EXIT_OK if row.valid else EXIT_INVALID


def _format_query_list() -> str:
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in find_queries().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}\n    {text}" for name, text in summaries.items()
    )


_ARGUMENTS = {
    "edges": {"help": "edge file, folder or glob pattern"},
    "solution": {"help": "result file or output folder"},
    "folder": {"help": "input folder"},
    "output": {"help": "path to write to"},
    "name": {
        "choices": sorted(find_queries()),
        "metavar": "name",
        "help": "a query, see below",
    },
    "--trials": {
        "type": int,
        "default": DEFAULT_TRIALS,
        "help": "sweeps to try (%(default)s)",
    },
    "--width": {
        "type": Fraction,
        "default": DEFAULT_WIDTH,
        "help": "rank bucket width (2/13)",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the ranks (%(default)s)",
    },
    "--strict": {"action": "store_true", "help": "fail on a malformed edge line"},
    "--quarantine": {
        "metavar": "PATH",
        "help": "write malformed edge lines to this table",
    },
    "--many-files": {
        "action": "store_true",
        "help": "write with many tasks, not as one part",
    },
    "--files": {
        "type": int,
        "default": 1,
        "help": "number of parts to write (%(default)s)",
    },
    "--batch-bytes": {
        "type": int,
        "default": 1 << 36,
        "help": "the most input for one batch",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute', say",
    },
    "--graph": {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("NAME", "EDGES"),
        "help": "a graph of the suite; can be repeated",
    },
}

_COMMANDS: dict[str, tuple[Handler, str]] = {
    "cluster": (_cluster, "edges output --trials --width --seed --strict --quarantine"),
    "pivot": (_run_pivot, "edges output --seed --many-files --strict --quarantine"),
    "verify-clustering": (_verify_clustering, "edges solution --strict --quarantine"),
    "verify-matching": (_verify_matching, "edges solution --strict --quarantine"),
    "merge": (_merge, "folder output"),
    "compact": (_compact, "folder output --files"),
    "hand-in": (_run_submission, "edges output --trials --width --seed --strict"),
    "suite": (_run_suite, "output --graph"),
    "audit": (_audit, "edges output"),
    "simplify": (_simplify, "edges output --strict --quarantine"),
    "match": (_match, "edges output --strict --quarantine"),
    "ingest": (_ingest, "folder output --every --batch-bytes"),
    "query": (_query, "name folder output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="signfold", description="Correlation clustering of signed graphs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if handler is _query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
