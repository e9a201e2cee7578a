"""Check that a sweep partitions its votes once, regardless of the number of steps."""

from signfold.functions.ranks import murmur_rank
from signfold.operators.bucket import bucket_clustering
from tests import brute_force
from tests.support import (
    collect_as_dict,
    make_edges_df,
    graph_with_hubs,
    recorded_writes,
    shuffled_columns,
)


def test_votes_are_shuffled_once_per_endpoint(spark, several_parts):
    edges = [(v, (v * k + 1) % 50) for v in range(50) for k in (3, 7, 11)]
    with recorded_writes() as writes:
        labels_df = bucket_clustering(
            make_edges_df(spark, edges), width=1 / 3, rank=murmur_rank
        )

    shuffles = shuffled_columns(*[plan for *_, plan in writes])
    assert sum(bool(columns & {"net", "sum"}) for columns in shuffles) == 2
    expected = brute_force.best_sweep(edges, width=1 / 3, rank=brute_force.murmur_rank)
    assert collect_as_dict(labels_df) == expected
    assert sum(path.exists() for path, *_ in writes) == 1
    assert not spark.catalog.listTables(pattern="signfold_*")


def test_hub_votes_are_aggregated_across_partitions(spark, several_parts):
    edges = graph_with_hubs(3)
    labels_df = bucket_clustering(make_edges_df(spark, edges), width=1 / 3)
    assert collect_as_dict(labels_df) == brute_force.best_sweep(edges, width=1 / 3)
