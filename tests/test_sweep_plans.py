"""Check that the bucket sweep avoids unnecessary scans."""

import re
from unittest import mock

from signfold.operators import graph
from signfold.operators.bucket import bucket_clustering
from tests import brute_force
from tests.support import (
    collect_as_dict,
    make_edges_df,
    edge_case_graph,
    recorded_writes,
)


def test_sweep_prunes_bucket_partitions_and_samples_hot_keys_once(spark):
    edges = edge_case_graph(8)
    with (
        recorded_writes() as writes,
        mock.patch.object(graph, "hot_keys", wraps=graph.hot_keys) as hot_keys_spy,
    ):
        labels_df = bucket_clustering(
            make_edges_df(spark, edges), trials=2, width=1 / 4
        )

    plans = "\n".join(plan for *_, plan in writes)
    assert set(re.findall(r"PartitionFilters: .*bucket#\d+ = (\d+)", plans)) == set(
        "0123"
    )
    assert hot_keys_spy.call_count == 1
    assert collect_as_dict(labels_df) == brute_force.best_sweep(
        edges, trials=2, width=1 / 4
    )
