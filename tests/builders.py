"""Rows of the delivered tables, with defaults that fit together. All of it is made up for tests.

By default, workspace W1 on capacity C1, named 'alpha', runs one unit hour of 'Script Run' and
holds 30 gigabytes on 2025-01-10, and the bill prices the hour at 2.
"""

import json
import re
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterbook.sources.schemas import LANDING_SCHEMAS

RESPONSE_COLUMNS = ["PreTaxCost", "UsageQuantity", "UsageDate", "ResourceId", "Meter"]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(time: str | None) -> datetime | None:
    return time and datetime.fromisoformat(time)


def make_resource_id(name: str, resource_group: str = "g") -> str:
    return f"/subscriptions/S1/resourcegroups/{resource_group}/providers/p.compute/capacities/{name}"


def usage(
    time: str | None = "2025-01-10 08:00", landed: str | None = None, **changes
) -> dict:
    return {
        "workspace_id": "W1",
        "workspace_name": "First",
        "capacity_id": "C1",
        "item_kind": "Script",
        "item_name": "nightly",
        "operation_name": "Script Run",
        "usage_ts": at(time),
        "sum_cu": 3600.0,
        "sum_duration": 60.0,
        "landed_at": at(landed or time or "2025-01-10"),
    } | changes


def storage(
    day: str | None = "2025-01-10", landed: str | None = None, **changes
) -> dict:
    return {
        "workspace_id": "W1",
        "workspace_name": "First",
        "capacity_id": "C1",
        "workload_kind": "Depot",
        "workload_operation_key": "Depot:Keep",
        "operation_name": "Depot Warm Keep",
        "usage_ts": at(day),
        "utilization_in_gb": 1.0,
        "static_storage_in_gb": 30.0,
        "landed_at": at(landed or day or "2025-01-10"),
    } | changes


def line(
    day: int | None = 20250110, landed: str = "2025-01-10 22:00", **changes
) -> dict:
    return {
        "resource_id": make_resource_id("alpha"),
        "subscription_id": "S1",
        "resource_type": "p.compute/capacities",
        "meter": "Batch Units",
        "resource_guid": "guid",
        "meter_sub_category": "Compute",
        "usage_date": day,
        "pre_tax_cost": 8.0,
        "usage_quantity": 4.0,
        "currency": "USD",
        "landed_at": at(landed),
    } | changes


def capacity(capacity_id: str = "C1", name: str | None = "alpha", **changes) -> dict:
    defaults = {"region_name": "North Vale", "sku": "U2", "capacity_plan": "Reserved"}
    base_fields = {
        "capacity_id": capacity_id,
        "capacity_name": name,
        "number_of_vcores": 1,
    }
    return base_fields | defaults | changes


def workspace(
    workspace_id: str = "W1", capacity_id: str | None = "C1", **changes
) -> dict:
    defaults = {
        "workspace_name": f"Name of {workspace_id}",
        "provision_state": "Active",
    }
    return (
        {"workspace_id": workspace_id, "capacity_id": capacity_id} | defaults | changes
    )


def make_meter_mapping(operation: str | None, meter: str | None) -> dict:
    return {"operation_name": operation, "billing_meter": meter}


def make_response_body(
    rows: list, columns: list[str] = RESPONSE_COLUMNS, next_link=None
) -> str:
    column_specs = [{"name": name, "type": "String"} for name in columns]
    properties = {"nextLink": next_link, "columns": column_specs, "rows": rows}
    return json.dumps({"id": "x", "properties": properties})


def make_response_row(cost=8, day=20250110, capacity_name: str = "alpha") -> list:
    """Build a response row in `RESPONSE_COLUMNS` order."""
    return [cost, 4, day, make_resource_id(capacity_name), "Batch Units"]


def make_response(
    response_id: int, body: str | None, fetched: str = "2025-01-11", **changes
) -> dict:
    defaults = {"subscription_id": "S1", "fetched_at": at(fetched), "http_status": 200}
    return {"response_id": response_id, "body": body} | defaults | changes


def make_html_table(*rows: list[str]) -> str:
    rendered_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return f"<table>{''.join(f'<tr>{row}</tr>' for row in rendered_rows)}</table>"


def make_mapping_page(
    page_id: int, *mappings: list[str], fetched: str = "2025-01-01", **changes
) -> dict:
    html = make_html_table(["Operation", "Billing Meter"], *mappings)
    page = {
        "page_id": page_id,
        "url": "operations",
        "fetched_at": at(fetched),
        "html": html,
    }
    return page | changes


def export(entity: str, snapshot_time: str, *records: dict) -> list[dict]:
    """Build the snapshot rows for one export from records keyed by column name."""
    return [
        {
            "row_id": int(
                f"{len(entity) + ord(entity[0])}{at(snapshot_time):%Y%m%d%H}{position:03d}"
            ),
            "taken_at": at(snapshot_time),
            "entity": entity,
            "headers": [f"{entity}[{name}]" for name in record],
            "cells": list(record.values()),
        }
        for position, record in enumerate(records)
    ]


def make_default_dimensions() -> dict[str, list[dict]]:
    """Build dimension tables that match every lookup key in the default rows."""
    mappings = [["Script Run", "Batch Units"], ["Depot Warm Keep", "Bytes Held"]]
    return {
        "capacities": [capacity()],
        "workspaces": [workspace()],
        "billing_scopes": [{"subscription_id": "S1"}],
        "meter_list": [make_meter_mapping(*mapping) for mapping in mappings],
        "doc_pages": [make_mapping_page(1, *mappings)],
        "snapshot_rows": [
            *export(
                "Capacities",
                "2025-01-01",
                {"capacityId": "C1", "Capacity Name": "alpha"},
            ),
            *export(
                "Workspaces",
                "2025-01-01",
                {"WorkspaceId": "W1", "PremiumCapacityId": "C1"},
            ),
        ],
    }


def write_landing_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write all landing tables. Omitted tables use the default dimensions or are left empty."""
    tables = make_default_dimensions() | tables
    for table_name in LANDING_SCHEMAS:
        append_landing_file(folder, table_name, tables.get(table_name, []))
    return folder


def append_landing_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a landing table."""
    columns = re.findall(r"(\w+) ([\w<>]+)", LANDING_SCHEMAS[table_name])
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    table_path = folder / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_path / f"{uuid.uuid4().hex}.parquet"
    )
