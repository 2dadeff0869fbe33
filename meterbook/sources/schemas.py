"""Explicit schemas for the landing tables and the eight warehouse tables.

Schemas are never inferred, so a cost column with 2 in one file and 1.5 in the next has one type.
"""

from pyspark.sql.types import StructType

LANDING_SCHEMAS = {
    "usage_records": """
        workspace_id string, workspace_name string, capacity_id string, item_kind string,
        item_name string, operation_name string, usage_ts timestamp_ntz, sum_cu double,
        sum_duration double, landed_at timestamp_ntz""",
    "storage_records": """
        workspace_id string, workspace_name string, capacity_id string, workload_kind string,
        workload_operation_key string, operation_name string, usage_ts timestamp_ntz,
        utilization_in_gb double, static_storage_in_gb double, landed_at timestamp_ntz""",
    "cost_lines": """
        resource_id string, subscription_id string, resource_type string, meter string,
        resource_guid string, meter_sub_category string, usage_date int, pre_tax_cost double,
        usage_quantity double, currency string, landed_at timestamp_ntz""",
    "billing_responses": """
        response_id bigint, subscription_id string, fetched_at timestamp_ntz,
        request_link string, http_status int, body string""",
    "billing_scopes": "subscription_id string",
    "capacities": """
        capacity_id string, capacity_name string, region_name string, sku string,
        capacity_plan string, capacity_state bigint, capacity_source bigint,
        capacity_mode bigint, number_of_vcores bigint, memory_in_gb bigint, addon_id string,
        creation_date timestamp_ntz, owners string""",
    "workspaces": """
        workspace_id string, workspace_key string, workspace_name string, capacity_id string,
        provision_state string""",
    "snapshot_rows": """
        row_id bigint, taken_at timestamp_ntz, entity string, headers array<string>,
        cells array<string>""",
    "doc_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "meter_list": "operation_name string, billing_meter string",
    "meter_overrides": "operation_name string, billing_meter string",
}

WAREHOUSE_SCHEMAS = {
    "billing": """
        usage_date date, resource_id string, meter string, resource_guid string,
        meter_sub_category string, currency string, pre_tax_cost double, usage_quantity double,
        resource_name string, meter_key string, rate double""",
    "usage": """
        usage_date date, workspace_id string, workspace_name string, capacity_id string,
        item_kind string, item_name string, operation_name string, sum_cu double,
        sum_duration double, capacity_workspace_key string, operation_key string""",
    "storage": """
        usage_date date, workspace_id string, workspace_name string, capacity_id string,
        workload_kind string, workload_operation_key string, operation_name string,
        utilization_in_gb double, static_storage_in_gb double, capacity_workspace_key string,
        operation_key string""",
    "capacities": LANDING_SCHEMAS["capacities"],
    "workspaces": f"{LANDING_SCHEMAS['workspaces']}, capacity_workspace_key string",
    "calendar": "calendar_date date, calendar_year int, calendar_month int",
    "mapping": """
        operation_name string, billing_meter string, operation_key string, meter_key string""",
    "meters": "billing_meter string, meter_key string",
}


def get_content_columns(table_name: str) -> list[str]:
    """Return the columns that identify duplicate deliveries of a record.

    Ingestion metadata (`landed_at` and landing partition columns) is excluded.
    """
    return [
        name
        for name in StructType.fromDDL(LANDING_SCHEMAS[table_name]).names
        if name != "landed_at"
    ]
