"""A full set of small synthetic tables covering every edge case the library must handle."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from signfold.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    LARGEST_ID,
    NAN,
    SMALLEST_ID,
    make_arrow_table,
    edge_case_graph,
)

# Intentionally malformed lines, mixed with valid lines that only look malformed.
EDGE_CASE_LINES = [
    *[
        "",
        " \t",
        "\r",
        "src,dst",
        "# note",
        "7",
        "7,",
        ",7",
        "1;2",
        '"1","2"',
        "1.5,2",
        "1e3,2",
    ],
    *[f"{LARGEST_ID + 1},2", f"{SMALLEST_ID - 1},2", "١,2", "1 ,2", "\x0b1,2", "1,2 "],
    *[
        "+7,007",
        " 3 ,\t4 , -2 \r",
        "3,4,",
        "3,4, ,x",
        "5,6,.5",
        "5,6,3.",
        "5,6,-1E-3,é,ü",
        "-0,1",
    ],
    *[
        "8,9,NaN",
        "8,9,-NaN",
        "8,9,+Infinity",
        "8,9,-Infinity",
        "8,9,nan",
        "8,9,inf",
        "8,9,1d",
    ],
    *["8,9,0x1p3", "8,9,.", "8,9,1e", "8,9,bad", "8,9,1 2"],
]

# Daylight saving time starts that night in New York, the test session's time zone.
START_TIME = datetime(2025, 3, 8, 23, 30)


def edge_case_changes(edges, seed, count=150):
    """Return changes in arrival order, with late events, timestamp ties, duplicates and null endpoints."""
    rng = random.Random(seed)
    pairs = [edge[:2] for edge in edges[:25]] + [
        (950, 1),
        (2, 951),
        (900, 900),
        (None, 1),
    ]
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        timedelta(minutes=3),
        -timedelta(days=3),
        day,
        day + microsecond,
        4 * day,
    ]
    changes = []
    for change_id in rng.sample(range(-count, count), count):
        changed_at = START_TIME + timedelta(hours=3 * rng.randrange(40))
        weight = rng.choice([1.0, -1.0, -2.0, 0.0, NAN, None])
        arrived_at = changed_at + rng.choice(delays)
        removed = rng.random() < 0.2
        changes.append(
            (change_id, *rng.choice(pairs), weight, removed, changed_at, arrived_at)
        )
    changes.append((count, 901, 901, None, True, START_TIME, START_TIME))
    return sorted(changes + changes[:20], key=lambda change: change[6])


def edge_case_tables():
    rng = random.Random(5)
    signed_edges = edge_case_graph(1)
    friend_edges = [edge[:2] for edge in edge_case_graph(2)]
    pivot_labels = brute_force.pivot_labels(friend_edges)
    ids = sorted(pivot_labels)
    file_edges = brute_force.clean_edges(edge_case_graph(3))
    edge_lines = [f"{a},{b},{'NaN' if w != w else min(w, 9)}" for a, b, w in file_edges]

    labels = [(v, pivot_labels[v]) for v in ids[3:]] + [
        (ids[5], 0),
        (ids[6], None),
        (None, 1),
        (77, 1),
    ]
    judged_pairs = [
        (a, b, pivot_labels.get(a) == pivot_labels.get(b)) for a, b in friend_edges
    ]
    line_items = [
        (rng.randrange(25), rng.choice([None, *range(14)])) for _ in range(110)
    ]
    result_lines, result_folders = _make_results(file_edges)
    return {
        "signed_edges": signed_edges,
        "friend_edges": friend_edges,
        "vertices": [
            (
                v,
                rng.choice([True, False, None]),
                rng.choice([None, -1, 1, 2, 2**31 - 1]),
            )
            for v in [*ids[4:], 800, 801]
        ],
        "cluster_labels": labels,
        "candidate_labels": sorted(pivot_labels.items()),
        "clusterings": _flatten_solutions(_make_clusterings(pivot_labels))
        + [("void", None, 1), ("void", 1, None)],
        "matchings": _flatten_solutions(_make_matchings(friend_edges))
        + [("void", None, 1), ("good", 1, None)],
        "edge_changes": edge_case_changes(signed_edges, 4),
        "judged_pairs": judged_pairs + [(1, 2, None), (700, 701, True)],
        "edge_lines": _make_file_rows("_first.csv", edge_lines)
        + _make_file_rows("sub dir/ödd [1].csv.gz", EDGE_CASE_LINES),
        "result_lines": result_lines,
        "result_folders": result_folders,
        "lineitem": line_items
        + [(order, part) for order in (98, 99) for part in range(10, 30)],
    }


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet; any missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def _make_clusterings(labels):
    valid_assignment = sorted(labels.items())
    return {
        "good": valid_assignment,
        "Good": [(v, ~label) for v, label in valid_assignment],
        "álone": [(v, v) for v in labels],
        "_one [*]": [(v, 5) for v in labels],
        "twice=100%": valid_assignment + valid_assignment[:1],
        "gappy": valid_assignment[2:] + [(777, 1)],
    }


def _make_matchings(edges):
    pairs = sorted(brute_force.simple_pairs(edges))
    valid_matching = []
    for pair in pairs:
        if all(set(pair).isdisjoint(matched_pair) for matched_pair in valid_matching):
            valid_matching.append(pair)
    return {
        "good": valid_matching,
        "reversed": [(b, a) for a, b in valid_matching],
        "short": valid_matching[:3],
        "twice": valid_matching + [valid_matching[0][::-1]],
        "foreign": valid_matching + [(777, 778)],
        "crowded": pairs[:12],
        "loop": [(900, 900)],
    }


def _make_results(edges):
    clusterings = _make_clusterings(brute_force.pivot_labels(edges))
    results = {
        f"{name} c": ("clustering", entries) for name, entries in clusterings.items()
    }
    results |= {
        f"{name} m": ("matching", entries)
        for name, entries in _make_matchings(edges).items()
    }
    # Intentionally malformed results.
    results |= {
        f"broken {kind}": (kind, [(1, "x")]) for kind in ("clustering", "matching")
    }
    results["other kind"] = ("Clustering", [(1, 1)])

    result_lines = [("only notes", "notes.txt", 1, "1,1")]
    for folder, (_, entries) in results.items():
        lines = [f"{a}, {b}" for a, b in entries]
        file_rows = _make_file_rows("part-10", lines[:2] + [""])
        file_rows += _make_file_rows("part-9 é+%", [f"{line}\r" for line in lines[2:]])
        if folder.startswith("good"):
            for ignored_path in (
                "part-10.crc",
                "_temporary/0/part-10",
                "part-x/part-1",
                "Part-1",
            ):
                file_rows += _make_file_rows(ignored_path, lines[:1])
        result_lines += [(folder, *row) for row in file_rows]
    result_folders = [(folder, kind) for folder, (kind, _) in results.items()]
    return result_lines, result_folders + [
        ("only notes", "clustering"),
        ("no lines", "matching"),
    ]


def _make_file_rows(file_name, lines):
    return [(file_name, 10 * index - 25, line) for index, line in enumerate(lines)]


def _flatten_solutions(solutions):
    return [(name, *row) for name, entries in solutions.items() for row in entries]
