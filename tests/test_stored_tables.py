"""Tests for stored tables and their maintenance jobs."""

from datetime import datetime

import pytest
from signfold.sources import stored_table
from tests.support import (
    make_ids_df,
    rows,
)

NOON = datetime(2025, 3, 3, 12)
CHANGES = [
    (2, 1, 2, -1.0, False, NOON, NOON),
    (1, 1, 2, None, True, NOON, NOON),
    (3, 4, 6, None, True, NOON, NOON),
    (4, 5, 6, None, True, NOON, NOON),
    (5, 7, 1, None, False, NOON, NOON),
]


def test_compacts_appends_and_drops_only_own_superseded_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_DELTAS", 2)
    previous_writer, table = (
        stored_table.VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    previous_writer.append(make_ids_df(spark, [0]))
    for step in range(1, 5):
        table.append(make_ids_df(spark, [step, step]))
    assert len(table.superseded()) == 3

    table.drop_superseded()

    assert len(table.superseded()) == 1
    assert rows(table.read()) == [(step,) for step in (0, 1, 1, 2, 2, 3, 3, 4, 4)]
