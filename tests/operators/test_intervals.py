from datetime import date, timedelta
from random import Random

import pytest

from claimloom.operators.intervals import nearest_date_join
from tests.builders import to_sorted_rows


def generate_dated_rows(num_rows: int, seed: int) -> list[tuple]:
    """Generate (id, drug, day) rows skewed toward one drug, with some null drugs and days."""
    rng = Random(seed)
    drugs = rng.choices(
        ["hot", "a", "b", "c", None, f"only {seed}"], [20, 2, 2, 1, 1, 1], k=num_rows
    )
    days = [
        date(2026, 1, 1) + timedelta(rng.randrange(90)) if i % 25 else None
        for i in range(num_rows)
    ]
    return list(zip(rng.sample(range(num_rows), num_rows), drugs, days))


@pytest.mark.parametrize(
    "max_gap", [7, (10, 0), (0, 3)], ids=["either way", "back", "ahead"]
)
def test_nearest_date_join_matches_brute_force_across_keys(spark, max_gap):
    dispenses = generate_dated_rows(400, 1)
    fills = generate_dated_rows(150, 2)
    days_before, days_after = (
        (max_gap, max_gap) if isinstance(max_gap, int) else max_gap
    )
    expected = []
    for dispense_id, drug, day in dispenses:
        offsets = [
            ((fill_day - day).days, fill_id)
            for fill_id, fill_drug, fill_day in fills
            if drug and day and fill_day and fill_drug == drug
        ]
        candidates = [
            (abs(offset), fill_id)
            for offset, fill_id in offsets
            if -days_before <= offset <= days_after
        ]
        expected.append((dispense_id, *min(candidates, default=(None, None))))

    dispenses_df = spark.createDataFrame(
        dispenses, "dispense INT, drug STRING, day DATE"
    )
    fills_df = spark.createDataFrame(fills, "fill INT, drug STRING, filled DATE")
    joined_df = nearest_date_join(
        dispenses_df,
        "day",
        fills_df,
        "filled",
        max_gap,
        ["fill"],
        on="drug",
        how="left",
    )
    assert to_sorted_rows(joined_df, "dispense", "gap_days", "fill") == sorted(
        expected, key=repr
    )


def test_nearest_date_join_avoids_cartesian_product_on_hot_key(spark):
    dispenses_df = spark.range(300_000).selectExpr(
        "'hot' AS drug", "DATE '2026-01-01' + INT(id % 5) AS day"
    )
    fills_df = spark.range(300_000).selectExpr(
        "'hot' AS drug", "DATE '2026-01-03' AS filled", "id"
    )
    joined_df = nearest_date_join(
        dispenses_df, "day", fills_df, "filled", 1, ["id"], on="drug"
    )
    assert to_sorted_rows(joined_df.groupBy("id", "gap_days").count()) == [
        (0, 0, 60_000),
        (0, 1, 120_000),
    ]
