"""Test that code lists of any size give the same results as inlined literals and as joined lookup tables."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from claimloom.operators.shaping import build_grid
from claimloom.plans.claims.jobs import study_claims
from claimloom.plans.cohorts.jobs import cohort_current
from claimloom.plans.matching.jobs import standardize_organizations
from claimloom.plans.run import Run
from claimloom.sources import code_lists as lists
from tests.builders import (
    as_dict,
    code_lists,
    parse_date,
    make_cutoff_event,
    make_organization,
    to_sorted_rows,
    make_medical_event,
)

ENTRIES = [
    ("st", "street"),
    ("st", "saint"),
    ("a b", "pair"),
    ("", "anything"),
    ("rd", "road"),
]
CASES = {
    "flag": {"st": True, "s": False, None: False},
    "flag_any": {
        "|x|rd|": True,
        "st": True,
        "rds|ard": False,
        "||": False,
        None: False,
    },
    "label": {"st": "street", "rd": "road", "x": None, None: None},
    "label_by_keyword": {
        "a bstx": "street",
        "a b": "pair",
        "a": "anything",
        "rd": "anything",
        None: None,
    },
    "expand_words": {" st  rd x st": "street road x street", "sts": "sts", "": ""},
}


@pytest.mark.parametrize("method", CASES)
def test_inlined_and_joined_code_lists_give_same_results(spark, tables, method):
    entries = code_lists(
        *[("street_word", code, "TEXT", label) for code, label in ENTRIES]
    )
    inlined_list = Run(spark, tables(code_lists=entries[::-1])).lists["street_word"]
    value_col = "value" if method == "flag_any" else col("value")
    for code_list in (inlined_list, replace(inlined_list, entries=None)):
        result_df = getattr(code_list, method)(
            build_grid(spark, value=CASES[method]), "found", value_col
        )
        assert (
            result_df.columns == ["value", "found"]
            and as_dict(result_df, "value", "found") == CASES[method]
        )


def test_large_code_lists_are_joined_while_small_lists_stay_inlined(spark, tables):
    entries = [("street_word", f"w{i}", "TEXT", f"way{i}") for i in range(50_000)]
    entries += [("study", f"X{i}", "DX", "specific") for i in range(0, 50_000, 2)]
    entries += [("study", f"X{i}", "PROC", "support") for i in range(1, 50_000, 2)]
    medical_events = [
        make_medical_event(1, "2024-01-01", "|Z1|X49998|"),
        make_medical_event(1, "2024-01-02", "X0", "X49999", npi="A"),
    ]
    input_dir = tables(
        code_lists=code_lists(*entries, ("name_word", "hosp", "TEXT", "hospital")),
        medical_events=[
            *medical_events,
            make_medical_event(2, "2024-01-01", "X1|X50000", "X2"),
            make_cutoff_event(),
        ],
        providers=[make_organization("9", "Oak Hosp", "1 W49999 w50000")],
    )
    assert to_sorted_rows(cohort_current(spark, input_dir)) == [
        (1, 2, False, parse_date("2024-01-02"))
    ]
    assert to_sorted_rows(
        study_claims(spark, input_dir), "patient_id", "label", "npi"
    ) == [
        (1, "specific", "A"),
        (1, "specific", None),
        (1, "support", "A"),
    ]
    standardized_df = standardize_organizations(spark, input_dir)
    assert to_sorted_rows(standardized_df, "clean_name", "clean_address") == [
        ("oak hospital", "1 way49999 w50000")
    ]
    loaded_lists = Run(spark, input_dir).lists
    assert (
        loaded_lists["study"].entries is None
        and len(loaded_lists["name_word"].entries) == 1
    )
