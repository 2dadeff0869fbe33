"""Incremental load windows: from the day after the watermark to the latest complete day."""

from dataclasses import dataclass
from datetime import date, timedelta

from meterbook.periods import Period


@dataclass(frozen=True)
class LoadWindow:
    """The lookback of the initial load, and the lag between the run date and a load's end date."""

    lookback_days: int
    lag_days: int

    def default_mark(self, run_date: date) -> date:
        return run_date - timedelta(days=self.lookback_days)

    def period_after(self, watermark: date | None, run_date: date) -> Period:
        """Return the period to load. `watermark` is the last loaded day, or None on a first run."""
        start = (watermark or self.default_mark(run_date)) + timedelta(days=1)
        return Period(start, run_date - timedelta(days=self.lag_days))


# Billing is loaded through the run date; usage and storage through the previous day.
BILLING_LOAD_WINDOW = LoadWindow(lookback_days=20, lag_days=0)
METRICS_LOAD_WINDOW = LoadWindow(lookback_days=30, lag_days=1)
