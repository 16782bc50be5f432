"""Tests for versioning listings whose snapshots span multiple partitions."""

import re

from bistrolake.operators import history
from bistrolake.plans.inputs import Inputs
from bistrolake.primitives import parallel
from tests.builders import snapshot, write_tables
from tests.support import assert_rows, final_plan


def test_partitions_scale_with_snapshots_without_splitting_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parallel, "_ROWS_PER_PARTITION", 2)
    raw = [
        snapshot("a", f"2025-01-{n + 1:02}", rating=float(n // 10 % 2))
        for n in range(30)
    ]
    versions = history.listing_versions(
        Inputs(spark, write_tables(tmp_path, raw_listings=raw)).raw
    )
    assert re.search(
        r"hashpartitioning\(id#\d+, _slice#\d+, 15\)", final_plan(versions)
    )
    expected = [(1, 10, 0.0), (2, 10, 1.0), (3, 10, 0.0)]
    assert_rows(versions.select("version_no", "n_snapshots", "rating"), expected)
