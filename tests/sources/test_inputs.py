import pytest

from claimloom.sources import raw
from tests.oracle import executed_plan


@pytest.mark.parametrize(
    ("limit", "join"), [(10**9, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_dimension_is_broadcast_only_when_source_is_within_size_limit(
    spark, input_dir, settings, monkeypatch, limit, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(raw, "BROADCAST_SOURCE_BYTES", limit)
    raw_tables = raw.RawTables(spark, input_dir)
    assert join in executed_plan(
        raw_tables["crm_accounts"].join(
            raw_tables.broadcast_if_small(raw_tables["providers"], "providers"), "npi"
        )
    )
