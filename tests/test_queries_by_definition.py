"""Compare query results on the edge-case tables with pure Python reference implementations."""

import itertools
import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from signfold.queries import find_queries
from tests import brute_force as bf
from tests.odd_tables import edge_case_tables, write_tables
from tests.support import row_multiset, rounded

TABLES = edge_case_tables()
SIGNED = bf.clean_edges(TABLES["signed_edges"])
SOCIAL = bf.clean_edges(TABLES["friend_edges"])
PAIRS = bf.simple_pairs(SOCIAL)
NEIGHBORS = bf.neighbors(PAIRS)
REFERENCE_IMPLEMENTATIONS = {}


def defines(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def group_by_solution(table_name):
    solutions = {name: [] for name, *_ in TABLES[table_name] if name is not None}
    for name, *entry in TABLES[table_name]:
        if None not in (name, *entry):
            solutions[name].append(tuple(entry))
    return solutions


def resolved(entries):
    return dict(sorted((entry for entry in entries if None not in entry), reverse=True))


def current_labels_for(edges):
    return {v: resolved(TABLES["cluster_labels"]).get(v, v) for v in bf.vertices(edges)}


def group_by_cluster(labels):
    members = defaultdict(set)
    for vertex, label in labels.items():
        members[label].add(vertex)
    return members


def multigraph_cost(edges, labels):
    """Return the complete-graph cost, counting every duplicate edge and self-loop."""
    n_intra_cluster = sum(labels[a] == labels[b] for a, b, _ in edges)
    return (
        sum(math.comb(len(c), 2) for c in group_by_cluster(labels).values())
        + len(edges)
        - 2 * n_intra_cluster
    )


def overlap(a, b):
    return len((NEIGHBORS[a] | {a}) & (NEIGHBORS[b] | {b})) / len(
        NEIGHBORS[a] | NEIGHBORS[b]
    )


def expected_clustering_validation(entries):
    if len(entries) > len(dict(entries)):
        return False, "duplicate_assignments", None
    if dict(entries).keys() != bf.vertices(SOCIAL):
        return False, "coverage_gaps", None
    return True, None, multigraph_cost(SOCIAL, dict(entries))


@defines
def positive_neighbors():
    watched = {v: is_watched for v, is_watched, _ in TABLES["vertices"]}
    positive_edges = {(a, b) for a, b, weight in SIGNED if weight > 0 and a != b}
    positive_edges |= {(b, a) for a, b in positive_edges}
    return [(a, b) for a, b in positive_edges if watched.get(a) and b in watched]


@defines
def graph_size():
    return [(len(bf.vertices(SIGNED)), len(SIGNED))]


@defines
def graph_profile():
    weights = [weight for *_, weight in SIGNED]
    directed_edges = {edge[:2] for edge in SIGNED}
    sign_counts = map(
        sum, zip(*[(w > 0, w == 0, w < 0, math.isnan(w)) for w in weights])
    )
    pairs = bf.simple_pairs(SIGNED)
    sizes = (
        len(TABLES["signed_edges"]) - len(SIGNED),
        len(SIGNED),
        len(bf.vertices(SIGNED)),
    )
    n_mutual = sum({pair, pair[::-1]} <= directed_edges for pair in pairs)
    return [
        (*sizes, sum(a == b for a, b, _ in SIGNED), *sign_counts, len(pairs), n_mutual)
    ]


@defines
def cluster_graph():
    labels = current_labels_for(SIGNED)
    signs_by_pair = defaultdict(list)
    for a, b, weight in SIGNED:
        signs_by_pair[tuple(sorted((labels[a], labels[b])))].append(weight >= 0)
    return [
        (*pair, signs.count(True), signs.count(False))
        for pair, signs in signs_by_pair.items()
    ]


@defines
def undirected_bucket_clustering():
    symmetric_edges = SIGNED + [(b, a, weight) for a, b, weight in SIGNED if a != b]
    trial_labels = [bf.sweep(symmetric_edges, seed) for seed in range(42, 47)]
    return min(trial_labels, key=lambda labels: bf.signed_cost(SIGNED, labels)).items()


@defines
def bucket_width_sweep():
    for width in (1, 1 / 2, 1 / 4, 2 / 13, 1 / 16):
        labels = bf.sweep(SIGNED, 42, width)
        sizes = Counter(labels.values()).values()
        yield math.ceil(1 / width), len(sizes), max(sizes), bf.signed_cost(
            SIGNED, labels
        )


@defines
def pivot_best_of_trials():
    trial_labels = [
        bf.pivot_labels(SOCIAL, lambda v, seed=seed: bf.md5_rank(v, seed))
        for seed in range(42, 47)
    ]
    best_trial = min(range(5), key=lambda k: multigraph_cost(SOCIAL, trial_labels[k]))
    return [(*entry, best_trial) for entry in trial_labels[best_trial].items()]


@defines
def cluster_quality():
    for label, members in group_by_cluster(current_labels_for(SOCIAL)).items():
        endpoint_counts = Counter(len(members & set(pair)) for pair in PAIRS)
        max_edges = math.comb(len(members), 2)
        density = endpoint_counts[2] / max_edges if max_edges else None
        yield label, len(members), endpoint_counts[2], endpoint_counts[
            1
        ], max_edges - endpoint_counts[2], density


@defines
def profitable_cluster_merges():
    labels = current_labels_for(SOCIAL)
    for a, b in itertools.combinations(sorted(group_by_cluster(labels)), 2):
        merged_labels = {v: a if label == b else label for v, label in labels.items()}
        cost_reduction = bf.complete_cost(SOCIAL, labels) - bf.complete_cost(
            SOCIAL, merged_labels
        )
        if cost_reduction > 0:
            yield a, b, sum(
                {labels[u], labels[v]} == {a, b} for u, v in PAIRS
            ), cost_reduction


@defines
def best_vertex_moves():
    labels = current_labels_for(SOCIAL)
    members = group_by_cluster(labels)
    for vertex, current_label in labels.items():
        candidates = {None: set(), **dict(sorted(members.items()))}
        costs = {
            label: len((c - {vertex}) ^ NEIGHBORS[vertex])
            for label, c in candidates.items()
        }
        best_label = min(costs, key=costs.get)
        if costs[best_label] < costs[current_label]:
            yield vertex, current_label, best_label, costs[current_label] - costs[
                best_label
            ]


@defines
def compare_clusterings():
    solutions = {
        name: resolved(entries)
        for name, entries in group_by_solution("clusterings").items()
    }
    for names in itertools.combinations(sorted(solutions), 2):
        common_vertices = sorted(
            solutions[names[0]].keys() & solutions[names[1]].keys()
        )
        pairs = list(itertools.combinations(common_vertices, 2))
        a, b = (
            {(u, v) for u, v in pairs if solutions[n][u] == solutions[n][v]}
            for n in names
        )
        if pairs:
            expected = len(a) * len(b) / len(pairs)
            maximum = (len(a) + len(b)) / 2
            adjusted_rand = (
                (len(a & b) - expected) / (maximum - expected)
                if maximum != expected
                else 1.0
            )
            yield *names, len(common_vertices), len(a), len(b), len(
                a & b
            ), adjusted_rand


@defines
def cluster_lineage():
    old_clusters = group_by_cluster(resolved(TABLES["cluster_labels"]))
    for name, entries in group_by_solution("clusterings").items():
        for label, members in group_by_cluster(resolved(entries)).items():
            best_match = max(
                sorted(old_clusters), key=lambda old: len(old_clusters[old] & members)
            )
            n_shared = len(old_clusters[best_match] & members)
            previous_label = best_match if n_shared else None
            yield name, label, len(members), previous_label, n_shared, old_clusters[
                best_match
            ] == members


@defines
def method_comparison():
    methods = {
        "bucket": bf.best_sweep(SIGNED),
        "pivot": bf.pivot_labels(SIGNED),
        "current": current_labels_for(SIGNED),
        "singletons": {v: v for v in bf.vertices(SIGNED)},
        "one_cluster": dict.fromkeys(bf.vertices(SIGNED), 0),
    }
    for name, labels in methods.items():
        n_agree = sum(w > 0 if labels[a] == labels[b] else w < 0 for a, b, w in SIGNED)
        signed_cost = bf.signed_cost(SIGNED, labels)
        complete_cost = multigraph_cost(SIGNED, labels)
        yield name, len(group_by_cluster(labels)), signed_cost, n_agree / len(
            SIGNED
        ), complete_cost


@defines
def verify_clustering():
    for name in ("cluster_labels", "candidate_labels"):
        yield name, *expected_clustering_validation(
            [entry for entry in TABLES[name] if None not in entry]
        )


@defines
def clustering_leaderboard():
    validations = {
        n: expected_clustering_validation(rows)
        for n, rows in group_by_solution("clusterings").items()
    }
    costs = sorted(cost for is_valid, _, cost in validations.values() if is_valid)
    return [
        (n, *v, costs.index(v[2]) + 1 if v[0] else None) for n, v in validations.items()
    ]


@defines
def matching_leaderboard():
    valid_matchings = {}
    for name, entries in group_by_solution("matchings").items():
        pairs = set(map(frozenset, entries))
        endpoints = set(itertools.chain(*entries))
        failures = {
            "duplicate_matches": len(pairs) < len(entries),
            "foreign_matches": not pairs <= {frozenset(edge[:2]) for edge in SOCIAL},
            "overmatched_vertices": len(endpoints) < 2 * len(entries),
        }
        if any(failures.values()):
            yield name, False, max(failures, key=failures.get), None, None, None
        else:
            valid_matchings[name] = len(pairs), sum(map(endpoints.isdisjoint, PAIRS))
    for name, (size, n_addable) in valid_matchings.items():
        yield name, True, None, size, n_addable, 1 + sum(
            n > size for n, _ in valid_matchings.values()
        )


@defines
def repair_clusterings():
    for name, entries in group_by_solution("clusterings").items():
        labels = resolved(entries)
        assignment_counts = Counter(vertex for vertex, _ in entries)
        for v in bf.vertices(SOCIAL):
            members = (
                group_by_cluster(labels)[labels[v]] & bf.vertices(SOCIAL)
                if v in labels
                else {v}
            )
            yield name, v, min(members), ("added", "kept", "deduplicated")[
                min(assignment_counts[v], 2)
            ]


@defines
def split_disconnected_clusters():
    labels = current_labels_for(SOCIAL)
    return social_components(
        pair for pair in PAIRS if labels[pair[0]] == labels[pair[1]]
    )


@defines
def consensus_clustering():
    solutions = list(map(resolved, group_by_solution("clusterings").values()))
    votes = {
        (a, b): sum(a in s and s[a] == s.get(b) for s in solutions) for a, b in PAIRS
    }
    return social_components(pair for pair in PAIRS if 2 * votes[pair] > len(solutions))


@defines
def neighborhood_overlap():
    return [(a, b, len(NEIGHBORS[a] & NEIGHBORS[b]), overlap(a, b)) for a, b in PAIRS]


@defines
def overlap_clustering():
    return social_components(pair for pair in PAIRS if overlap(*pair) >= 0.4)


@defines
def signed_triangle_census():
    signs = bf.majority_signs(SIGNED)
    triangle_counts = Counter(
        sum(not signs[edge] for edge in bf.sides(t)) for t in bf.triangles(signs)
    )
    return [(n_negative, triangle_counts[n_negative]) for n_negative in range(4)]


def social_components(pairs):
    return bf.components([*pairs, *[(v, v) for v in bf.vertices(SOCIAL)]]).items()


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected queries, run concurrently because each leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("odd"), TABLES)

    def run_query(name):
        return find_queries()[name](spark, data_dir).toArrow()

    items = request.session.items
    query_names = [
        item.callspec.params["name"] for item in items if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(name, results):
    expected = Counter(
        tuple(map(rounded, row)) for row in REFERENCE_IMPLEMENTATIONS[name]()
    )
    assert expected
    assert row_multiset(results[name].result()) == expected
