"""Registry of streaming jobs by name. Each factory takes a session, job folder and cost model."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from meterbook.model.star import CostModel
from meterbook.streaming.base import StreamJob
from meterbook.streaming.billing import BilledTotals
from meterbook.streaming.costs import MeterCost, WorkspaceCost
from meterbook.streaming.storage import StorageLevels
from meterbook.streaming.usage import DailyUsage, OverloadAlerts

STREAMS: dict[str, Callable[[SparkSession, str, CostModel], StreamJob]] = {
    "daily-usage": lambda spark, folder, _: DailyUsage(spark, folder),
    "storage-levels": lambda spark, folder, _: StorageLevels(spark, folder),
    "billed-totals": lambda spark, folder, _: BilledTotals(spark, folder),
    "overload-alerts": OverloadAlerts,
    "workspace-cost": WorkspaceCost,
    "meter-cost": MeterCost,
}
