"""Test the provider master refresh and source labels, using providers that cover every label."""

import pytest

from claimloom.plans.providers.jobs import target_sources
from claimloom.plans.refresh.jobs import provider_master_refresh
from claimloom.plans.statements import load_statement
from tests import oracle
from tests.builders import make_clinician, to_sorted_rows

STORED_TABLES = (
    "npi_crosswalk",
    "organization_master",
    "provider_reference",
    "organization_360",
    "reference_quality",
)


@pytest.fixture
def folder(tables) -> str:
    """Write input tables where hospital H has the secondary NPI H2 and clinics K and L are not in the registry."""
    npis = [{"npi": "H", "is_displayed": True}, {"npi": "H2", "is_displayed": False}]
    hospital_affiliations = [
        {
            "parent_id": "EH",
            "hierarchy_type": "HCP_HCO",
            "relationship_type": "7356",
            "status": "A",
        }
    ]
    accounts = [
        (1, "HCP", "remapped", "H2", True, True),
        (2, "HCP", "kept", "K", None, None),
        (3, "HCP", "kept", "L", False, True),
        (4, "HCP", "unconfirmed", "L", False, False),
        (5, "HCP", "filled", "-", None, None),
        (6, "HCO", "H2", None, True, None),
        (7, "SP", "K", None, True, None),
        (8, "HCO", "K", None, True, None),
        (9, "HCO", "L", None, False, None),
    ]
    columns = "account_id account_type npi hco_npi is_target is_leader".split()
    employers = {"kept": "K", "filled": "H2", "alone": None}
    return tables(
        crm_accounts=[dict(zip(columns, account)) for account in accounts],
        providers=[
            make_clinician(npi, hco_primary_npi=employer)
            for npi, employer in employers.items()
        ]
        * 2,
        registry_entities=[
            {"entity_id": "EH", "entity_type": "HCO", "npi": "H2", "npis": npis},
            {
                "entity_id": "E1",
                "entity_type": "HCP",
                "npi": "remapped",
                "affiliations": hospital_affiliations,
            },
            {
                "entity_id": "E2",
                "entity_type": "HCP",
                "npi": "kept",
                "affiliations": hospital_affiliations,
            },
        ],
    )


def test_refresh_labels_changes_and_confirmations_idempotently(spark, folder, store):
    for _ in range(2):
        assert to_sorted_rows(provider_master_refresh(spark, folder, store.root)) == [
            ("alone", None, None, None, None, "NONE", None),
            ("filled", None, "H", None, "H", "FILLED", "CLAIMS"),
            ("kept", "K", "K", "H", "K", "KEPT", "CLAIMS"),
            ("remapped", "H2", "H", "H", None, "REMAPPED", "REGISTRY"),
            ("unconfirmed", "L", "L", None, None, "KEPT", "PREVIOUS"),
        ]
    assert store.read("provider_changes").count() == 5
    for name in STORED_TABLES:
        oracle.assert_same_table(
            store.read(name), oracle.run_duckdb_query(load_statement(name), folder)
        )


def test_target_sources_assigns_source_list_and_listing_type(spark, folder):
    assert to_sorted_rows(target_sources(spark, folder)) == [
        ("alone", None, "BROAD_LIST", "NONE"),
        ("filled", "H", "BROAD_LIST", "SECONDARY"),
        ("kept", "K", "PRIORITY_LIST", "DIRECT"),
        ("remapped", "H", "TARGET_LIST", "SECONDARY"),
        ("unconfirmed", "L", "BROAD_LIST", "NONE"),
    ]
