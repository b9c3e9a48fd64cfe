"""Synthetic tables sampled from small value domains, so ties, nulls, duplicates and boundary dates are common.

Only the source feed guarantees hold: keys are non-null, and rows with the same key are exact duplicates.
Keys do not collide with those of the sample tables, so both datasets can be read together.
"""

import json
from datetime import timedelta
from random import Random

from tests.builders import LEGACY_NDC, NEW_NDC, code_lists, parse_date, parse_timestamp

BOUNDARY_DATES = [
    "2020-08-01",
    "2022-08-01",
    "2023-01-01",
    "2023-08-01",
    "2025-08-01",
    "2025-12-01",
    "2026-01-01",
]
LAUNCH_BOUNDARY_DATES = [
    "2026-03-01",
    "2026-05-31",
    "2026-07-01",
    "2026-07-31",
    "2026-09-01",
    "2026-09-06",
    "2026-09-12",
]
LAUNCH_DATES = [
    parse_date(text) + timedelta(offset)
    for text in LAUNCH_BOUNDARY_DATES
    for offset in (-1, 0, 1)
]
DATES = [
    parse_date(text) + timedelta(offset)
    for text in BOUNDARY_DATES
    for offset in (-91, -1, 0)
] + LAUNCH_DATES
TIMESTAMPS = [parse_timestamp(f"2026-0{month}-15T08:00") for month in (2, 3, 5, 8)]
INDIVIDUAL_NPIS = [f"10000000{i:02d}" for i in range(24)]
ORGANIZATION_NPIS = [f"20000000{i:02d}" for i in range(60)]
ACCOUNT_IDS = range(90_000, 90_140)
ZIPS = ["01234", "1234", "01234-5678", "022229999", "33333", " 44444", "55555", "-", ""]
SPECIALTIES = [
    "Medical Genetics",
    "Psychiatry & Neurology",
    "Pediatrics",
    "Pediatrics",
    "Family Medicine",
    "Radiology",
    "Nurse Practitioner",
    "Dermatology",
    "Neurodevelopmental Disabilities",
    "genetics",
]
FIRST_NAMES = ["Ana", " ana", "Anna", "Annna", "Bo", "José", "Mary  Jo", "Lee", "-", ""]
LAST_NAMES = ["Lee", "LEE ", "van  Dam", "Bo", "Núñez", ""]
ORG_NAME_PREFIXES = [
    "Alder",
    "Álder Hill",
    "Alders",
    "Birch & Co",
    "St. Olaf's",
    "Cedar  North",
    "Bjørk",
    "Cedars",
]
ORG_NAME_SUFFIXES = [
    " Clinic",
    " Clinc",
    " Med Ctr",
    " Medical Center, Inc.",
    " HOSP",
    " Hospital LLC",
    "",
]
STREETS = [
    "1 Oak St",
    "1 oak st ",
    "1 Oak Street Suite 4",
    "12 Oak St.",
    "9 Elm Ave Ste Unit 3",
    "7 Stern Rd Bldg",
    " ",
    "",
]
PAYERS = [
    "Acme Health",
    "ACME of Ohio",
    "Pinacmer",
    "Bolt Rx",
    "Bolt Acme",
    "Zed Mutual",
    "zed mutual",
]
DIAGNOSES = [
    "E761",
    "E761",
    "e76.1",
    "E763",
    " E76-3",
    "E7622",
    "E7611",
    "F1",
    "F2",
    "H9",
    "G4",
    "R1",
    "",
    "77001",
]

CODE_LIST_ENTRIES = [
    ("study", "S9357", "PROC", "support"),
    ("study", "96365", "PROC", "support"),
    ("study", "555", "NDC", "retired"),
    ("condition", "F1", "DX", "developmental_delay", "neurological"),
    ("condition", "F2", "DX", "anxiety", "neurological"),
    ("condition", "F2", "DX", "behavioral", "neurological"),
    ("condition", "H9", "DX", "hearing_loss", "ear"),
    ("condition", "H9", "DX", "hearing_loss", "ear"),
    ("condition", "77001", "PROC", "hearing_loss", "sensory"),
    ("condition", "G4", "DX", "migraine", "neurological"),
    ("severity", "G4", "DX", "severe"),
    ("procedure", "J2000", "PROC", "Injection, first"),
    ("procedure", "J2000", "PROC", "Injection, second"),
    ("routing", "phone", "TEXT", "Auto_Approve", "HCP"),
    ("routing", "phone", "TEXT", "Steward_Review", "HCP"),
    ("routing", "npi", "TEXT", "Steward_Review", "HCP"),
    ("routing", "npi", "TEXT", "Steward_Review", "HCO"),
    ("routing", "phone", "TEXT", "Hold", "HCO"),
]
TEXT_LISTS = {
    "place": [("11", "Office"), ("12", "Home"), ("12", "House"), ("02", "Remote")],
    "denied_specialty": [("Radiology", "deny")],
    "allowed_specialty": [("Pediatrics", "allow")],
    "screening_state": [("OH", "screens")],
    "payer_rule": [("BOLT", "Bolt"), ("ACME", "Acme")],
    "payer_account": [
        ("acme east", "director1"),
        ("ACME", "director2"),
        ("Nobody Care", "director3"),
    ],
    "npi_override": [
        ("2999999999", ORGANIZATION_NPIS[1]),
        (ORGANIZATION_NPIS[2], ORGANIZATION_NPIS[3]),
        (ORGANIZATION_NPIS[2], ORGANIZATION_NPIS[4]),
    ],
    "org_type": [("K1", "Hospital"), ("K1", "Ward")],
    "specialty_code": [("PH", "Clinical Pharmacy"), ("GEN", "Genetics")],
    "entity_type": [("T1", "HCP"), ("T2", "HCO"), ("T1", "ADDRESS")],
    "name_word": [
        ("med", "medical"),
        ("ctr", "center"),
        ("hosp", "hospital"),
        ("hosp", "hospice"),
    ],
    "street_word": [("st", "street"), ("ave", "avenue")],
    "alias": [
        ("Alder", "Alder"),
        ("ALDER ", "Other"),
        ("alder hill", "Hill"),
        ("Olaf's", "Olaf"),
        ("co", "Co"),
        ("&", "None"),
    ],
    "parent": [
        (prefix + suffix, "1 Oak St")
        for prefix in ORG_NAME_PREFIXES[:4]
        for suffix in ORG_NAME_SUFFIXES[:3]
    ]
    + [
        ("Inc", "-"),
        ("Zeta", "3 Ash Rd"),
    ],
}


class _RandomDataGenerator(Random):
    def pick(self, values, null_rate: float = 0.12):
        return None if self.random() < null_rate else self.choice(list(values))

    def row(self, **domains) -> dict:
        return {name: self.pick(values) for name, values in domains.items()}

    def rows(self, max_rows: int, **domains) -> list[dict] | None:
        return self.pick(
            [[self.row(**domains) for _ in range(self.randint(0, max_rows))]]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)

    def patient(self) -> int:
        """Sample a skewed patient ID: one patient gets a third of the claims, and many get very few."""
        return 1 if self.random() < 1 / 3 else int(self.expovariate(1 / 45)) + 2

    def org_names(self) -> list[str]:
        return [
            prefix + suffix
            for prefix in ORG_NAME_PREFIXES
            for suffix in ORG_NAME_SUFFIXES
        ] + ["", "LLC", "Clinic Alder"]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    text_entries = [
        (name, code, "TEXT", label)
        for name, entries in TEXT_LISTS.items()
        for code, label in entries
    ]
    return {
        "medical_events": rng.with_copies(_generate_medical_events(rng)),
        "pharmacy_events": rng.with_copies(_generate_pharmacy_events(rng)),
        "patients": rng.with_copies(_generate_patients(rng)),
        "providers": rng.with_copies(_generate_providers(rng)),
        "registry_entities": _generate_registry_entities(rng),
        "crm_accounts": _generate_accounts(rng),
        "channel_feed": rng.with_copies(_generate_channel_records(rng)),
        "change_requests": rng.with_copies(_generate_requests(rng)),
        "web_snapshots": rng.with_copies(_generate_web_events(rng)),
        "plans": rng.with_copies(_generate_plans(rng)),
        "zip_territory": rng.with_copies(_generate_alignment(rng)),
        "code_lists": [
            entry | {"entry_id": entry["entry_id"] - 1000}
            for entry in code_lists(*CODE_LIST_ENTRIES, *text_entries)
        ],
    }


def _generate_medical_events(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "medical_event_id": event_id,
            "patient_id": rng.patient(),
            "ingestion_date": rng.choice(DATES),
        }
        | rng.row(
            service_date=DATES,
            diagnosis_codes=["|".join(rng.choices(DIAGNOSES, k=rng.randint(0, 4)))],
            procedure_code=[
                "J1743",
                " j17-43",
                "96365",
                "S9357",
                "J3490",
                "J2000",
                "77001",
                "F1",
                " - ",
                "10000",
                None,
            ],
            ndc11=[LEGACY_NDC, "99002-0001-01", "", *[None] * 12],
            rendering_npi=[
                *INDIVIDUAL_NPIS,
                ORGANIZATION_NPIS[0],
                "1999999999",
                None,
                None,
            ],
            referring_npi=INDIVIDUAL_NPIS[:6],
            billing_npi=[*ORGANIZATION_NPIS[:25], INDIVIDUAL_NPIS[0], "2888888888"],
            billing_npi_confidence=["HIGH", "LOW", "", "medium"],
            plan_id=range(1, 14),
            place_of_service=[
                "11",
                "012",
                " 12 ",
                "2",
                "-5",
                "1e1",
                "1234567890",
                "12\n",
            ],
        )
        for event_id in range(2500)
    ]


def _generate_pharmacy_events(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "pharmacy_event_id": event_id,
            "patient_id": rng.patient(),
            "ingestion_date": rng.choice(DATES),
        }
        | rng.row(
            fill_date=DATES,
            diagnosis_code=DIAGNOSES,
            ndc11=[LEGACY_NDC, NEW_NDC, "99002 0001-01", "99002.000101", "555", "777"],
            prescriber_npi=INDIVIDUAL_NPIS,
            pharmacy_npi=[*ORGANIZATION_NPIS[20:28], "2777777777"],
            primary_plan_id=[*range(1, 14), None, None],
            secondary_plan_id=range(1, 14),
            transaction_result=["PAID", " paid ", "REJECTED", "Reversed", ""],
            pharmacy_channel=["RETAIL", "MAIL", ""],
        )
        for event_id in range(900)
    ]


def _generate_patients(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "patient_id": rng.randint(1, 130),
            "geography": rng.rows(
                3,
                patient_state=["OH", "TX"],
                patient_zip=["012", "750"],
                valid_to_date=DATES[:2],
            ),
            "enrollment": rng.rows(6, start_date=DATES + DATES[:6] * 3, end_date=DATES),
        }
        | rng.row(
            patient_yob=[
                parse_date(f"{2026 - age}-01-01")
                for age in (-1, 0, 4, 5, 6, 10, 11, 16, 17, 18, 20, 21)
            ],
            patient_gender=["M", "M", " m", "F", "U", "X", ""],
        )
        for _ in range(220)
    ]


def _generate_public_record(rng: _RandomDataGenerator) -> str:
    document = {
        "basic": rng.row(
            first_name=FIRST_NAMES, last_name=LAST_NAMES, credential=['M."D"']
        ),
        "addresses": rng.rows(
            3,
            address_purpose=["location", "MAILING"],
            address_1=STREETS,
            postal_code=ZIPS,
        ),
        "taxonomies": rng.rows(3, code=["A", "B", "C"], primary=[True, False]),
        "extra": [1, {"basic": 2}],
    }
    payload = json.dumps(document, indent=rng.choice([None, 2]))
    return rng.choice(
        [
            payload,
            payload,
            payload,
            f" {payload}\n",
            payload[:-1],
            payload + "x",
            f"[{payload}]",
            "{}",
            "",
            "null",
        ]
    )


def _generate_providers(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "npi": npi,
            "provider_type": "INDIVIDUAL" if npi in INDIVIDUAL_NPIS else "ORGANIZATION",
        }
        | rng.row(
            first_name=FIRST_NAMES,
            last_name=LAST_NAMES,
            organization_name=rng.org_names(),
            primary_specialty=SPECIALTIES,
            secondary_specialty=[*SPECIALTIES, *[None] * 20],
            hco_primary_npi=[*ORGANIZATION_NPIS[:8], "2999999999"],
            address=STREETS,
            zip=ZIPS,
            public_record=[_generate_public_record(rng)],
        )
        for npi in INDIVIDUAL_NPIS + ORGANIZATION_NPIS
    ]


def _generate_registry_entities(rng: _RandomDataGenerator) -> list[dict]:
    entity_ids = [f"V{i}" for i in range(100)]
    parent_ids = [*entity_ids[:45], "gone"]
    return [
        {
            "entity_id": entity_id,
            "entity_type": "HCO" if i < 60 else "HCP",
            "affiliations": rng.rows(
                9,
                parent_id=[*entity_ids[:8], entity_ids[70], "gone"],
                hierarchy_type=["HCP_HCO", "HCP_HCO", "HCO_HCO"],
                relationship_type=["7356", "7356", "7001"],
                status="AAAI",
                modified_at=TIMESTAMPS[:2],
                status_updated_at=TIMESTAMPS[:2],
            ),
            "addresses": rng.rows(
                6,
                line_1=STREETS,
                city=["Akron", " akron", "Waco", ""],
                postal_code=ZIPS,
                record_state=["VALID"] * 5 + ["INVALID"],
                address_status=["A", "A", "DS", "I"],
                verification_status=["V", "V", "V", "NS", "U"],
                modified_at=TIMESTAMPS[:2],
            ),
            "npis": rng.rows(
                3, npi=[*ORGANIZATION_NPIS[:30], "", "-"], is_displayed=[True, False]
            ),
            "licenses": rng.rows(
                5,
                license_type=["DEA", "DEA", "STATE"],
                license_number=["L1", "l1 ", "L2", "L3"],
                status="AAI",
                record_state=["VALID", "INVALID"],
                updated_at=TIMESTAMPS[:2],
                expires_on=DATES[:2],
            ),
        }
        | rng.row(
            npi=ORGANIZATION_NPIS[:40] if i < 60 else INDIVIDUAL_NPIS,
            first_name=FIRST_NAMES,
            last_name=LAST_NAMES,
            org_name=rng.org_names(),
            org_type=["K1", "K2"],
            specialty_code=["PH", "GEN", "X"],
            education_id=["ED1", "ED2", "ED3", "ED4", ""],
            top_parent_id=parent_ids[:8],
            immediate_parent_id=parent_ids,
            hospital_parent_id=parent_ids,
        )
        for i, entity_id in enumerate(entity_ids)
    ]


def _generate_accounts(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "account_id": account_id,
            "account_type": rng.choice(["HCP", "HCP", "HCO", "HCO", "SP"]),
            "calls": rng.rows(
                5,
                call_date=DATES,
                status=["submitted", "saved"],
                attendee_type=["person", "group"],
            ),
            "survey_targets": rng.rows(
                4,
                target_id="ST",
                survey_name=["HCP Survey", "Draft"],
                modified_at=TIMESTAMPS[:2],
            ),
            "survey_answers": rng.rows(
                18,
                target_id="STU",
                question_id=["Q_PATIENTS", "Q_PATIENTS", "Q1", "Q2", "H1"],
                question_order=[1, 2, 3],
                question_text=["CARE & ACCESS", "ÉTÉ 2", "How many?", "2025?", ""],
                response=["Yes", "", *[None] * 8],
                number_value=[0.0, 3.0, 2.5, 100.0, -1.0, 12345678.0, None, None],
                text_value=[" 7 ", "about 5", "007"],
                modified_at=TIMESTAMPS[:2],
            ),
        }
        | rng.row(
            npi=[
                *INDIVIDUAL_NPIS,
                *ORGANIZATION_NPIS[:20],
                "1888888888",
                *["", "-"] * 4,
            ],
            account_name=rng.choice(
                [rng.org_names()] * 2
                + [["Ana Lee", " ana  van dam", "Lee", "Bo", "José Núñez", "Bo Kim"]]
            ),
            address=STREETS,
            zip=ZIPS,
            hco_npi=[*ORGANIZATION_NPIS[:12], "", "-"],
            hco_name=["Alder", "alder", "Birch", "", "-", None, None],
            tier=[1, 2, 3],
            is_target=[True, False],
            is_leader=[True, False, False],
        )
        for account_id in ACCOUNT_IDS
    ]


def _generate_channel_records(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "feed": rng.choice(["SHIPMENT", "SHIPMENT", "DISPENSE", "HUB", "FIELD"]),
            "ingestion_date": ingestion_date,
        }
        | rng.row(
            account_id=[*ACCOUNT_IDS[:24], -1],
            channel_patient_id=range(30),
            ndc=[NEW_NDC, NEW_NDC, "99002-0001-01", "99002 000101", "777"],
            event_date=DATES[-24:],
            quantity=[-3, 0, 1, 2, 7, 16],
            postal_code=ZIPS,
            fill_type=["Paid", "PAID", "Free"],
            returned_flag="NnY",
            status_source=["The HUB", "call"],
            is_current=[True, True, False],
        )
        for record_id in range(500)
        for ingestion_date in rng.sample(LAUNCH_DATES, rng.randint(1, 3))
    ]


def _generate_requests(rng: _RandomDataGenerator) -> list[dict]:
    ingestion_dates = [
        parse_date(text)
        for text in ("2026-03-31", "2026-04-01", "2026-06-30", "2026-09-01")
    ]
    versions = [
        (modified_at, ingestion_date)
        for modified_at in [*TIMESTAMPS, None]
        for ingestion_date in ingestion_dates
        if not modified_at or modified_at.date() <= ingestion_date
    ]
    return [
        {
            "request_id": request_id,
            "modified_at": modified_at,
            "ingestion_date": ingestion_date,
            "request_lines": rng.rows(
                3,
                line_id="AB",
                field_name=["phone", "npi", "npi", "Phone"],
                new_value="xyz",
                review=["Steward_Approved", "Steward_Rejected"],
                modified_at=TIMESTAMPS[:2],
            ),
        }
        | rng.row(
            entity_type_code=["T1", "T1", "T2", "HCO", "T9"],
            request_type=["New", "Edit"],
            status=["SUBMITTED", "ON_HOLD"],
            created_at=TIMESTAMPS,
            modified_by=["user1", "user2"],
            subject=[
                rng.row(
                    npi=[
                        *INDIVIDUAL_NPIS[:8],
                        *ORGANIZATION_NPIS[:4],
                        f" {INDIVIDUAL_NPIS[9]}",
                        *[""] * 10,
                    ],
                    education_id=["ed1", "ED9", ""],
                    license_number=["L1", "L8", "L9"],
                    first_name=FIRST_NAMES,
                    last_name=LAST_NAMES,
                    org_name=rng.org_names(),
                    city=["AKRON", "Waco"],
                    postal_code=ZIPS,
                )
            ],
        )
        for request_id in range(120)
        for modified_at, ingestion_date in rng.sample(versions, rng.randint(1, 4))
    ]


def _generate_web_events(rng: _RandomDataGenerator) -> list[dict]:
    event_names = [
        "totaluser",
        "user_engagement",
        "bounceRate",
        "click",
        "download",
        "form_submit",
    ]
    return [
        {
            "source_page": rng.choice(["/a", "/b", "/c"]),
            "event_name": rng.choice(event_names),
            "load_date": rng.choice(LAUNCH_DATES),
        }
        | rng.row(
            click_text=["Guide", "guide", " ", "", None],
            cumulative_value=[
                "12",
                " 12",
                "12.0",
                "40",
                "-3",
                "7.25",
                "1e3",
                ".5",
                "",
                "(not set)",
            ],
        )
        for _ in range(900)
    ]


def _generate_plans(rng: _RandomDataGenerator) -> list[dict]:
    insurance_groups = [
        "COMMERCIAL",
        "MEDICAID",
        "MEDICARE",
        "Managed Medicaid",
        "CASH",
    ]
    return [
        {"plan_id": plan_id}
        | rng.row(
            payer_id=[1, 2],
            payer_name=[*PAYERS, None],
            insurance_group=insurance_groups,
        )
        for plan_id in [*range(1, 13), 1, 2, 3, 20]
    ]


def _generate_alignment(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {"zipcode": zip_code}
        | rng.row(
            state=["OH", "oh", "TX", "-"],
            territory_id=["T1", "T2", "T3"],
            territory_name="NS",
            region_id=["R1", "R2"],
        )
        for zip_code in [*ZIPS[:6], "-", "33333", "66666"]
    ]
