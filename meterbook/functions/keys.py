"""Join keys derived from the names, ids and paths in the source data."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider's documentation and billing data use different terms for the same meter family.
PUBLISHED_METER_TERM = "Operations via API"
BILLED_METER_TERM = "Operations via Proxy"

# Position of NAME in /subscriptions/S/resourcegroups/G/providers/P/capacities/NAME.
RESOURCE_NAME_SEGMENT = 8

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def name_key(name: Column | str) -> Column:
    """Normalize a name to lowercase ASCII letters so that spelling variants join across sources."""
    return F.lower(F.regexp_replace(name, "[^a-zA-Z]", ""))


def as_billed(published_meter: Column | str) -> Column:
    """Convert a published meter name to the name used in billing data."""
    return F.replace(
        published_meter, F.lit(PUBLISHED_METER_TERM), F.lit(BILLED_METER_TERM)
    )


def capacity_workspace_key() -> Column:
    """Build a composite key from `capacity_id` and `workspace_id`, skipping null ids."""
    return F.concat_ws("-", "capacity_id", "workspace_id")


def resource_name(resource_id: Column | str) -> Column:
    """Extract the name from a resource path, or null if the path has too few segments."""
    return F.get(F.split(resource_id, "/"), RESOURCE_NAME_SEGMENT)


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Hash a row's values into two 64-bit columns to avoid shuffling wide rows.

    For ten trillion distinct rows, the probability of any collision on both is below 1 in 10^12.
    Spark's hash skips nulls, so each column's null indicator is hashed as well.
    """
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return {name: F.xxhash64(F.lit(name), *hash_inputs) for name in FINGERPRINT_COLUMNS}


def unqualified(header: Column | str) -> Column:
    """Extract the column name from a qualified header such as `Table[Column Name]`."""
    return F.replace(F.substring_index(header, "[", -1), F.lit("]"))


def dimension_name(header: Column | str) -> Column:
    """Extract a dimension header's column name, removing spaces as they vary between exports."""
    return F.replace(unqualified(header), F.lit(" "))
