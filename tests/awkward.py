"""Random low-cardinality tables with frequent nulls, ties, duplicates and key collisions.

All data is synthetic, including the malformed JSON and HTML. Amounts are multiples of powers of
two, so floating-point sums are exact and offsetting values sum to exactly zero.
"""

import random
from datetime import datetime, timedelta

from tests import builders as b

_OPERATIONS = [
    "Script Run",
    "script-run 2",
    "Cube Query",
    "Depot Warm Keep",
    "Gate Read",
    "翻訳 1",
]
_UNMAPPED_OPERATIONS = [
    "Scrpt Rn",
    "Q",
    "An operation unlike any that the provider lists",
    None,
]
_METERS = [
    "Batch Units",
    "BATCH-units",
    "Bytes Held",
    "Gate Operations via Proxy",
    "Cube Units",
]
_NAMES = ["alpha", "alpha", "alpha", "beta", "Gamma", "gamma", "nobody", ""]
_PLACEMENTS = [
    ("W1", "C1"),
    ("W2", "C1"),
    ("W2", "C2"),
    ("W3", "C3"),
    ("W4", None),
    ("W5", "C4"),
]
_UNMATCHED_PLACEMENTS = [
    ("W1", "C3"),
    ("w1", "C1"),
    ("W8", "C9"),
    ("W7", "C2"),
    (None, "C1"),
    (None, None),
]
_CREATION_DATES = ["2025-03-09T00:30:00", "2025-02-30T00:00:00", "2025-01-01"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    states = [
        "Active",
        "Dormant",
        "Dormant",
        "Active",
        None,
        "Moved",
        "Active",
        "Dormant",
    ]
    placement_states = zip(
        [*_PLACEMENTS, ("W8", "C9"), ("IDLE", "C1")], states, strict=True
    )
    workspaces = [
        b.workspace(*placement, provision_state=state)
        for placement, state in placement_states
    ]
    return {
        "usage_records": _add_duplicates(
            rng, [_generate_usage_record(rng) for _ in range(2500)]
        ),
        "storage_records": _add_duplicates(
            rng, [_generate_storage_record(rng) for _ in range(900)]
        ),
        "cost_lines": _add_duplicates(
            rng, [_generate_ledger_line(rng) for _ in range(5000)]
        ),
        "billing_responses": [
            _generate_response(rng, n) for n in rng.sample(range(1000), 90)
        ],
        "billing_scopes": [
            {"subscription_id": name} for name in ["S1", "S1", "S2", "unbilled"]
        ],
        "capacities": [
            b.capacity("C1", "alpha", sku="U1"),
            b.capacity(
                "C2", "alpha", sku="U02", region_name=None, number_of_vcores=None
            ),
            b.capacity("C3", "beta", sku="U0", region_name="South", capacity_plan=None),
            b.capacity("C4", None, sku="U4\n"),
            b.capacity("C5", "Gamma", sku="U1234567890"),
            b.capacity("C6", "", sku=None, region_name=None),
        ],
        "workspaces": workspaces + workspaces[:3],
        "snapshot_rows": [
            row
            for day_offset in range(-20, 125, 18)
            for row in _exports(rng, day_offset)
        ],
        "doc_pages": [_generate_page(rng, n) for n in rng.sample(range(1000), 40)],
        "meter_list": [
            b.make_meter_mapping("Script Run", "Batch Units"),
            b.make_meter_mapping("SCRIPT RUN", "Cube Units"),
            b.make_meter_mapping("Cube Query", "batch units"),
            b.make_meter_mapping("Cube Query", "batch units"),
            b.make_meter_mapping("Gate Read", "Gate Operations via API"),
            b.make_meter_mapping("Gate Write", "Gate operations via api"),
            b.make_meter_mapping("翻訳", "42"),
            b.make_meter_mapping("Q", None),
            b.make_meter_mapping(None, "Idle"),
        ],
        "meter_overrides": [
            b.make_meter_mapping("cube-query", "Cube Units"),
            b.make_meter_mapping("Depot Warm Keep", "Bytes Held"),
        ],
    }


def _generate_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(days=rng.randrange(-15, 125), hours=rng.choice([0, 1, 6]))
    return datetime(2025, 1, 1) + offset


def _landing(rng: random.Random, event_time: datetime) -> str:
    delay = timedelta(
        days=rng.choice([-1, 0, 0, 0, 1, 2, 45]), hours=rng.choice([0, 17])
    )
    return str(event_time + delay)


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.choices(rows[:100], k=200)
    return rows + [
        r | {"landed_at": r["landed_at"] + timedelta(rng.randrange(3))}
        for r in duplicates
    ]


def _generate_usage_record(rng: random.Random) -> dict:
    event_time = _generate_timestamp(rng)
    placement = rng.choice(_PLACEMENTS * 3 + _UNMATCHED_PLACEMENTS)
    return b.usage(
        _maybe_null(rng, str(event_time + timedelta(minutes=rng.choice([0, 0, 30])))),
        _landing(rng, event_time),
        workspace_id=placement[0],
        capacity_id=placement[1],
        workspace_name=_maybe_null(rng, "First"),
        item_kind=_maybe_null(rng, rng.choice(["Script", "Cube"])),
        item_name=rng.choice(["a", "A", " a", "", "é", "𝒶", "ｚ", None]),
        operation_name=rng.choice(_OPERATIONS * 3 + _UNMAPPED_OPERATIONS),
        sum_cu=_maybe_null(rng, 3600.0 * rng.choice([0, 0.5, 1, 1, 1, -1, 2, 32])),
        sum_duration=rng.choice([None, 1.0, 2.0]),
    )


def _generate_storage_record(rng: random.Random) -> dict:
    event_time = _generate_timestamp(rng)
    placement = rng.choice([*_PLACEMENTS, ("IDLE", "C1")] * 3 + _UNMATCHED_PLACEMENTS)
    return b.storage(
        _maybe_null(rng, str(event_time.date())),
        _landing(rng, event_time),
        workspace_id=placement[0],
        capacity_id=placement[1],
        workload_kind=_maybe_null(rng, "Depot"),
        operation_name=rng.choice(_OPERATIONS * 3 + _UNMAPPED_OPERATIONS),
        static_storage_in_gb=_maybe_null(rng, 30.0 * rng.choice([0, 1, 2, -1, 8])),
        utilization_in_gb=rng.choice([None, 1.0]),
    )


def _generate_ledger_line(rng: random.Random) -> dict:
    event_time = _generate_timestamp(rng)
    date_key = int(f"{event_time:%Y%m%d}")
    resource_id = b.make_resource_id(rng.choice(_NAMES))
    return b.line(
        rng.choice(
            [date_key] * 50 + [None, 0, 202503, 20250229, 20251331, -2025011, 120250101]
        ),
        _landing(rng, event_time),
        resource_id=rng.choice(
            [resource_id] * 20
            + [f"{resource_id}/part/1", resource_id.upper(), "/short", None]
        ),
        subscription_id=rng.choice(["S1", "S1", "S2", "unscoped"]),
        resource_type=rng.choice(
            ["p.compute/capacities"] * 20 + ["P.Compute/Capacities", None]
        ),
        meter=rng.choice(_METERS * 2 + ["Idle", "42", None]),
        meter_sub_category=rng.choice(["Compute", "Compute", "Burst", None]),
        currency=_maybe_null(rng, "USD"),
        pre_tax_cost=_maybe_null(rng, 105.0 * rng.choice([0, 1, 1, 1, -1, 2])),
        usage_quantity=_maybe_null(rng, rng.choice([0.0, 4.0, 4.0, 4.0, -4.0])),
    )


def _generate_response(rng: random.Random, response_id: int) -> dict:
    values_by_column = {
        "PreTaxCost": [2, 1.5, 4e-05, "3.25", "n/a", None, True],
        "UsageQuantity": [4, 0, "2", "", None],
        "UsageDate": [
            20250110,
            "20250110",
            20250201,
            20241231,
            20250230,
            "2025011",
            None,
        ],
        "ResourceId": [
            b.make_resource_id("alpha"),
            b.make_resource_id("beta"),
            "/short",
            None,
        ],
        "Meter": ["Batch Units", 'Quoted "é"\n', None],
        "meter": ["a column that differs in case only"],
        "ResourceGuid": ["guid", None],
        "Cost.Tag `x`": [1, None],
        "NeverFilled": [None],
    }
    columns = rng.sample(list(values_by_column), rng.randrange(7, 10)) + rng.choice(
        [[], [], ["Meter"]]
    )
    rows = [
        [rng.choice(values_by_column[name]) for name in columns]
        for _ in range(rng.randrange(8))
    ]
    rows += rng.choice([[], [], [[1]], [None, 7, {"a": 1}]])
    links = [None] * 4 + [f"link{number}" for number in range(16)]
    body = b.make_response_body(rows, columns, next_link=rng.choice(links))
    malformed_bodies = [
        None,
        "",
        "[]",
        body[:-1],
        body + "}",
        '{"properties": {"columns": [], "rows": 1}}',
    ]
    return b.make_response(
        response_id,
        rng.choice([body] * 25 + malformed_bodies),
        fetched=rng.choice(["2024-12-31 23:59:59", "2025-01-01", "2025-03-09 00:30"]),
        request_link=rng.choice(links),
        http_status=rng.choice([200] * 12 + [429]),
    )


def _exports(rng: random.Random, day_offset: int) -> list[dict]:
    snapshot_time = str(datetime(2025, 1, 1, 5) + timedelta(days=day_offset))
    capacities = [
        {
            "capacityId": _maybe_null(rng, capacity_id),
            rng.choice(["Capacity Name", "CapacityName"]): rng.choice(
                ["alpha", "beta", None]
            ),
            "state": rng.choice(["1", "-2", "1.5", "n/a", "", "9" * 20, None]),
            "creationDate": rng.choice(_CREATION_DATES),
            "Region": "in the wrong case",
        }
        for capacity_id in ["C1", "C1", "C1", "C2", "C2", "C3"]
    ]
    workspaces = [
        {
            "WorkspaceId": workspace_id,
            "Workspace Name": rng.choice(["Plain"] * 6 + ["Renamed", None]),
            "WorkspaceName": "the second of two equal names",
            "PremiumCapacityId": capacity_id,
            "Workspace Provision State": rng.choice(["Active"] * 8 + [None]),
            rng.choice(["v2][Cost Center", "cost_center"]): rng.choice(["1", "2"]),
        }
        for workspace_id, capacity_id in rng.choices([*_PLACEMENTS, (None, "C1")], k=14)
    ]
    rows = b.export("Capacities", snapshot_time, *capacities) + b.export(
        "Workspaces", snapshot_time, *workspaces
    )
    for row in rng.sample(rows, 2):
        row["cells"].pop()
    rng.choice(rows)["headers"][-1] = None
    return rows


def _generate_page(rng: random.Random, page_id: int) -> dict:
    values_by_header = {
        "Operation": [*_OPERATIONS, "<b>Script</b>&nbsp;Run", "A &amp;lt; B", "\n"],
        "BILLING  meter": [
            "Batch Units",
            "Cube Units",
            "Gate Operations via API",
            "",
            "42",
        ],
        "Type": ["x<br/>y"],
    }
    tables = []
    for _ in range(rng.randrange(4)):
        headers = rng.sample(
            list(values_by_header), rng.choice([2, 3, 3])
        ) + rng.choice([[], ["Operation"]])
        rows = [
            [rng.choice(values_by_header[name]) for name in headers] + ["surplus"]
            for _ in range(5)
        ]
        tables.append(
            b.make_html_table(
                headers, *[row[: rng.choice([0, 1, 3, 3, 5])] for row in rows]
            )
        )
    hidden_table = b.make_html_table(["Operation"], ["Hidden"])
    html = f"<script>{hidden_table}</script><!-- {hidden_table} -->" + "".join(tables)
    variants = [html.replace("td>", "TH>"), f"{html}<table><tr><td>cut", None]
    return b.make_mapping_page(
        page_id,
        url=rng.choice(["one", "one", "two", "three", "four"]),
        fetched=rng.choice(["2025-01-01", "2025-02-01", "2025-03-01"]),
        html=rng.choice([html] * 6 + variants),
    )
