"""Tests for the matching jobs against brute-force results, and on blocks too large for all-pairs comparison."""

import logging
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimloom.operators import pairs
from claimloom.operators.staging import stage
from claimloom.plans.matching import jobs as matching
from claimloom.plans.matching.comparison import (
    EditComparison,
    TokenSetComparison,
    alias_right_side,
)
from claimloom.plans.statements import load_statement
from claimloom.sources.files import read_text_csv
from tests import oracle
from tests.brute_force import add_typos, token_set_score
from tests.builders import (
    make_clinician,
    code_lists,
    make_organization,
    to_sorted_rows,
    write_rows,
    write_tables,
)


def cleaned_records(folder: str) -> dict[str, list[dict]]:
    by_source = defaultdict(list)
    for row in oracle.run_duckdb_query(
        load_statement("cleaned_records"), folder
    ).to_pylist():
        by_source[row["source"]].append(row)
    return by_source


@pytest.fixture(scope="module")
def cleaned(input_dir) -> dict[str, list[dict]]:
    return cleaned_records(input_dir)


@pytest.fixture(scope="module")
def registered(input_dir) -> dict[str, dict]:
    return {
        row["entity_id"]: row
        for row in oracle.run_duckdb_query(
            load_statement("organization_master"), input_dir
        ).to_pylist()
    }


@pytest.fixture(scope="module")
def systems(input_dir, cleaned) -> list[dict]:
    parent_entries = oracle.run_duckdb_query(
        "SELECT entry_id, code FROM code_lists WHERE list_name = 'parent' ORDER BY 1",
        input_dir,
    ).to_pylist()
    by_id = {int(row["source_id"]): row for row in cleaned["parent"]}
    return [entry | by_id[entry["entry_id"]] for entry in parent_entries]


def score(left: dict, right: dict, name_weight: float) -> float:
    address_score = (
        token_set_score(left["clean_address"], right["clean_address"])
        if name_weight < 1
        else 0
    )
    return (
        name_weight * token_set_score(left["clean_name"], right["clean_name"])
        + (1 - name_weight) * address_score
    )


def reference_token_set_matches(cleaned: dict[str, list[dict]]) -> list[tuple]:
    matches = []
    for account in cleaned["crm"]:
        candidates = [
            entity
            for entity in cleaned["registry"]
            if entity["zip"] and entity["zip"] == account["zip"]
        ]
        scores = {
            entity["source_id"]: score(account, entity, 0.6) for entity in candidates
        }
        best_id = min(
            scores,
            key=lambda entity_id: (-round(scores[entity_id], 9), entity_id),
            default=None,
        )
        if best_id and round(scores[best_id], 9) >= 85:
            matches.append((int(account["source_id"]), best_id, scores[best_id]))
    return matches


def test_token_set_matches_equal_brute_force_and_are_exported(
    spark, input_dir, store, cleaned, registered, caplog
):
    expected = [
        (*match, registered[match[1]]["parent_npi"])
        for match in reference_token_set_matches(cleaned)
    ]
    with caplog.at_level(logging.INFO, "claimloom"):
        oracle.assert_same_rows(
            matching.match_token_set(spark, input_dir, store.root).collect(), expected
        )
    assert (
        read_text_csv(spark, *store.paths("token_set_matches.csv")).count()
        == len(expected)
        > 100
    )
    assert f"unmatched={len(cleaned['crm']) - len(expected)}" in caplog.text


def test_two_stage_matches_equal_brute_force(spark, input_dir, cleaned, systems):
    expected = []
    for provider in cleaned["claims"]:
        shortlist = sorted(
            systems, key=lambda system: -round(score(provider, system, 1), 9)
        )[:5]
        best_match = max(
            shortlist, key=lambda system: round(score(provider, system, 0.65), 9)
        )
        if round(score(provider, best_match, 0.65), 9) >= 85:
            expected.append(
                (
                    provider["source_id"],
                    best_match["code"],
                    score(provider, best_match, 0.65),
                )
            )
    assert len(expected) > 20
    oracle.assert_same_rows(
        matching.match_two_stage(spark, input_dir).collect(), expected
    )


def test_name_lookups_equal_brute_force(spark, input_dir, cleaned, registered, systems):
    def get_most_common_value(clean_name: str, column: str) -> str | None:
        counts = Counter(
            registered[row["source_id"]][column]
            for row in cleaned["registry"]
            if row["clean_name"] == clean_name
        )
        return min(
            (value for value in counts if value is not None),
            key=lambda value: (-counts[value], value),
            default=None,
        )

    candidate_names = sorted({row["clean_name"] for row in cleaned["registry"]} - {""})
    best_matches = {}
    for system in systems:
        best_name = max(
            candidate_names,
            key=lambda name: token_set_score(name, system["clean_name"]),
        )
        best_matches[system["entry_id"]] = (
            best_name,
            token_set_score(best_name, system["clean_name"]),
        )
    expected = []
    for system in systems:
        best_name, best_score = best_matches[system["entry_id"]]
        top_entry_id = max(
            (
                entry_id
                for entry_id in best_matches
                if best_matches[entry_id][0] == best_name
            ),
            key=lambda entry_id: best_matches[entry_id][1],
        )
        match_fields = (
            get_most_common_value(best_name, "name"),
            get_most_common_value(best_name, "npi"),
            best_score,
            top_entry_id == system["entry_id"],
        )
        expected.append(
            (
                system["entry_id"],
                system["code"],
                *(match_fields if best_score >= 85 else (None, None, None, False)),
            )
        )
    oracle.assert_same_rows(matching.match_names(spark, input_dir).collect(), expected)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write synthetic organizations with deliberate typos, skewed toward a single address and ZIP."""
    rng = Random(11)
    stems = [
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(1, 12)))
        for _ in range(80)
    ]
    names = [stem + rng.choice([" clinic", " medical center", ""]) for stem in stems]

    def generate_variants() -> list[tuple[int, str, str]]:
        spellings = [
            add_typos(name, edits, rng) for name in names for edits in (0, 2, 5)
        ] + [names[0]] * 50
        return [
            (i, name, "1 Main St" if i % 9 else "2 Side St")
            for i, name in enumerate(spellings)
        ]

    active_address = {
        "postal_code": "11111",
        "record_state": "VALID",
        "address_status": "A",
        "verification_status": "V",
    }
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        providers=[
            make_organization(str(i), name, street, zip="11111")
            for i, name, street in generate_variants()
        ],
        registry_entities=[
            {"entity_id": str(i), "entity_type": "HCO", "org_name": name}
            | {"addresses": [active_address | {"line_1": street}]}
            for i, name, street in generate_variants()
        ],
        crm_accounts=[
            {
                "account_id": i,
                "account_type": "HCO",
                "account_name": name,
                "address": street,
            }
            | {"zip": "11111" if i % 7 else None}
            for i, name, street in generate_variants()
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_names",
        "duplicate_org_clusters",
        "match_weighted",
        "match_edit_distance",
    ],
)
def test_finds_all_edit_distance_matches_in_skewed_address_or_zip(
    spark, crowded_dir, name
):
    oracle.assert_same_table(
        getattr(matching, name)(spark, crowded_dir),
        oracle.run_duckdb_query(load_statement(name), crowded_dir),
    )


def test_finds_all_token_set_matches_in_skewed_zip(spark, crowded_dir):
    matches_df = matching.match_token_set(spark, crowded_dir).drop("parent_npi")
    oracle.assert_same_rows(
        matches_df.collect(), reference_token_set_matches(cleaned_records(crowded_dir))
    )


@pytest.fixture
def pairs_formed(monkeypatch) -> list[int]:
    """Record the total number of candidate pairs each search generates, before filtering."""
    counts = []
    original_candidate_pairs = pairs.candidate_pairs

    def spy_candidate_pairs(*args):
        candidates_df = stage(original_candidate_pairs(*args))
        counts.append(candidates_df.count())
        return candidates_df

    def spy_similar_pairs(left, right, block, search, crowded):
        return spy_candidate_pairs(left, right, block, search, crowded).filter(
            search.keep
        )

    monkeypatch.setattr(
        "claimloom.operators.best_pairs.candidate_pairs", spy_candidate_pairs
    )
    monkeypatch.setattr(
        "claimloom.plans.matching.systems.similar_pairs", spy_similar_pairs
    )
    return counts


@pytest.fixture
def small_tiles(monkeypatch) -> None:
    """Reduce the tile size so that blocks of a few hundred rows use the prefix index."""
    monkeypatch.setattr("claimloom.plans.matching.comparison.SIGNATURE_TILE_ROWS", 256)


def generate_sites(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate synthetic (name, street) pairs whose names share a common prefix."""
    rng = Random(seed)

    def random_word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 9)))

    return [
        (
            f"childrens {random_word()} {random_word()}",
            f"{rng.randrange(9999)} {random_word()} road",
        )
        for _ in range(count)
    ]


def make_accounts(sites: list[tuple[str, str]], zip_code: str | None) -> list[dict]:
    return [
        {
            "account_id": i,
            "account_type": "HCO",
            "account_name": name,
            "address": street,
            "zip": zip_code,
        }
        for i, (name, street) in enumerate(sites)
    ]


def write_single_zip_tables(
    tables, reference_sites: list[tuple[str, str]], account_sites: list[tuple[str, str]]
) -> str:
    active_address = {
        "postal_code": "11111",
        "record_state": "VALID",
        "address_status": "A",
        "verification_status": "V",
    }
    return tables(
        providers=[
            make_organization(str(i), *site, zip="11111")
            for i, site in enumerate(reference_sites)
        ],
        registry_entities=[
            {"entity_id": str(i), "entity_type": "HCO", "org_name": name}
            | {"addresses": [active_address | {"line_1": street}]}
            for i, (name, street) in enumerate(reference_sites)
        ],
        crm_accounts=make_accounts(account_sites, "11111"),
    )


def test_block_sharing_only_a_name_prefix_generates_few_candidate_pairs(
    spark, tables, pairs_formed, small_tiles
):
    providers = [
        make_organization(str(i), *site, zip=str(i))
        for i, site in enumerate(generate_sites(600, 1))
    ]
    folder = tables(
        providers=providers, crm_accounts=make_accounts(generate_sites(600, 2), None)
    )
    assert matching.match_weighted(spark, folder).isEmpty()
    assert pairs_formed[0] == 0 and pairs_formed[1] < 0.01 * 600**2


@pytest.mark.parametrize("job", [matching.match_weighted, matching.match_token_set])
def test_misspelled_accounts_in_skewed_zip_generate_few_candidate_pairs(
    spark, tables, pairs_formed, small_tiles, job
):
    reference_sites = generate_sites(600, 1)
    rng = Random(4)
    account_sites = [
        (add_typos(name, 1, rng), street) for name, street in reference_sites
    ]
    folder = write_single_zip_tables(tables, reference_sites, account_sites)
    # Deleting a space merges two tokens, which can push the token-set score below the threshold.
    token_set_match_ids = [
        i
        for i in range(600)
        if 0.6 * token_set_score(account_sites[i][0], reference_sites[i][0]) >= 45
    ]
    expected = token_set_match_ids if job is matching.match_token_set else range(600)
    assert {row[:2] for row in job(spark, folder).collect()} == {
        (i, str(i)) for i in expected
    }
    assert sum(pairs_formed) < 0.1 * 600**2


def cross_join_sites(
    spark, comparison, left: list[tuple[str, str]], right: list[tuple[str, str]]
) -> DataFrame:
    """Cross join the left and right sites, using each site's list index as its `id`."""
    schema = "id LONG, clean_name STRING, clean_address STRING"
    indexed_rows = (
        [(i, *site) for i, site in enumerate(side)] for side in (left, right)
    )
    left, right = (
        stage(comparison.prepare(spark.createDataFrame(rows, schema)))
        for rows in indexed_rows
    )
    return left.crossJoin(alias_right_side(right))


@pytest.mark.parametrize("job", [matching.match_weighted, matching.match_token_set])
def test_unmatched_accounts_in_skewed_zip_generate_few_candidate_pairs(
    spark, tables, pairs_formed, job
):
    reference_sites = generate_sites(1000, 1)
    rng = Random(5)
    # Add enough typos that scores fall on both sides of the match thresholds.
    borderline_sites = [
        tuple(
            " ".join(add_typos(text, i % 30, rng, "qxz").split())
            for text in reference_sites[i]
        )
        for i in range(90)
    ]
    account_sites = borderline_sites + generate_sites(1000, 2)
    if job is matching.match_weighted:
        comparison = EditComparison({"clean_name": 0.5, "clean_address": 0.3})
        scores_df = cross_join_sites(
            spark, comparison, account_sites, reference_sites
        ).select("id", (comparison.score() + 0.2).alias("score"))
        matches_df = scores_df.filter("round(score, 9) > 0.7")
    else:
        comparison = TokenSetComparison({"clean_name": 0.6, "clean_address": 0.4})
        candidates_df = stage(
            cross_join_sites(spark, comparison, account_sites, reference_sites).filter(
                comparison.may_reach(lit(85))
            )
        )
        matches_df = candidates_df.select(
            "id", comparison.score().alias("score")
        ).filter("round(score, 9) >= 85")
    expected = matches_df.groupBy("id").max("score").collect()

    oracle.assert_same_rows(
        to_sorted_rows(
            job(spark, write_single_zip_tables(tables, reference_sites, account_sites)),
            "account_id",
            "score",
        ),
        expected,
    )
    assert 10 < len(expected) < 80 and sum(pairs_formed) < 0.02 * 1000**2


def test_large_system_list_matches_brute_force_with_few_candidate_pairs(
    spark, tables, pairs_formed
):
    rng = Random(6)
    suffixes = ["health", "care", "alliance", "medical group"]
    system_sites = [
        (f"{name.split()[1]} {rng.choice(suffixes)}", street)
        for name, street in generate_sites(20_000, 3)
    ]
    # Repeat names at other addresses often enough that some shortlists exclude the correct system.
    system_sites[100:160] = [
        (system_sites[i % 6][0] + " x" * (i % 2), system_sites[100 + i][1])
        for i in range(60)
    ]
    provider_sites = [
        (" ".join(add_typos(name, 1, rng).split()), street)
        for name, street in system_sites[:9] + system_sites[100:160:4]
    ]
    folder = write_single_zip_tables(tables, provider_sites, [])
    entries = code_lists(
        *[("parent", name, "TEXT", street) for name, street in system_sites]
    )
    write_rows(Path(folder) / "code_lists.parquet", "code_lists", entries)

    comparison = TokenSetComparison({"clean_name": 1.0})
    scores_df = cross_join_sites(
        spark, comparison, system_sites, provider_sites
    ).select("other_id", "id", comparison.score().alias("score"))
    candidates = sorted(
        stage(scores_df).filter("score >= 70").collect(),
        key=lambda row: (-round(row.score, 9), row.id),
    )
    expected_two_stage, best_name_matches = [], {}
    for i, (_, street) in enumerate(provider_sites):
        shortlist = [
            (system_sites[row.id], row.score) for row in candidates if row.other_id == i
        ][:5]
        rescored = [
            (name, 0.65 * name_score + 0.35 * token_set_score(street, system_street))
            for (name, system_street), name_score in shortlist
        ]
        best_match = max(
            rescored, key=lambda candidate: round(candidate[1], 9), default=(None, 0)
        )
        expected_two_stage += [(str(i), *best_match)] * (best_match[1] >= 85)
    for row in sorted(
        candidates,
        key=lambda row: (-round(row.score, 9), provider_sites[row.other_id][0]),
    ):
        best_name_matches.setdefault(
            row.id,
            (system_sites[row.id][0], provider_sites[row.other_id][0], row.score),
        )

    oracle.assert_same_rows(
        matching.match_two_stage(spark, folder).collect(), expected_two_stage
    )
    name_matches_df = (
        matching.match_names(spark, folder)
        .select("query_name", "matched_name", "score")
        .dropna()
    )
    oracle.assert_same_rows(
        name_matches_df.collect(),
        [row for row in best_name_matches.values() if row[2] >= 85],
    )
    assert 9 < len(expected_two_stage) < len(provider_sites) and sum(
        pairs_formed
    ) < 0.01 * len(system_sites) * len(provider_sites)


def test_csv_name_suggestions_break_ties_by_lowest_npi(spark, tables, store, tmp_path):
    providers = [
        make_clinician(
            f"{n:03d}", first_name="Ana" if n == 250 else "Bo", last_name="Lee"
        )
        for n in range(300)
    ]
    (tmp_path / "names.csv").write_text(
        "account_id,account_name\n007, ANA  lee\n008,\n"
    )
    suggestions_df = matching.match_people(
        spark,
        tables(providers=providers),
        store.root,
        str(tmp_path / "names.csv"),
        top=3,
    )
    assert to_sorted_rows(suggestions_df) == [
        ("007", 1, "250", 3),
        ("007", 2, "000", 2),
        ("007", 3, "001", 2),
    ]
    assert store.exists("npi_suggestions.csv") and store.exists("npi_suggestions.json")
