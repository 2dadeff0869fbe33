"""Registry of reports by name. Every public function defined in the modules below is a report."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterbook.plans import (
    allocation,
    bill,
    costs,
    deliveries,
    insights,
    meters,
    planning,
    quality,
    totals,
)

Report = Callable[..., DataFrame]

REPORTS: dict[str, Report] = {
    name: report
    for module in (
        costs,
        allocation,
        bill,
        totals,
        insights,
        planning,
        quality,
        meters,
        deliveries,
    )
    for name, report in vars(module).items()
    if inspect.isfunction(report)
    and report.__module__ == module.__name__
    and name[0] != "_"
}
