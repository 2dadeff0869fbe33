"""Streaming job for responses from the provider's cost API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.amounts import sum_columns
from meterbook.functions.dates import month_start
from meterbook.functions.keys import resource_name
from meterbook.jobs.responses import ResponseTables, upsert_cost_records
from meterbook.model.facts import BILLING_AMOUNTS
from meterbook.periods import Period
from meterbook.scratch import cached
from meterbook.sources.responses import parse_responses, set_aside
from meterbook.streaming.base import StreamJob


class BilledTotals(StreamJob):
    """Aggregate monthly billing per resource from the latest cost record for each day and meter.

    Cost records are upserted rather than accumulated, so affected months are recomputed. Invalid
    responses and rows are quarantined with a rejection reason and do not fail the stream.
    """

    inputs = ("billing_responses",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = ResponseTables(spark, folder)
        self.totals = self._table(
            "totals",
            """resource_name string, month_start date, row_count bigint, pre_tax_cost double,
            usage_quantity double""",
            "month_start",
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return responses_df.select("response_id", "fetched_at", "http_status", "body")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_responses(batch_df)) as parsed_df:
            if not self.tables.set_aside.has_batch(batch_id):
                self.tables.set_aside.append(set_aside(parsed_df), batch_id)
            months = {
                Period.month_of(day)
                for day in upsert_cost_records(parsed_df, self.tables.figures)
            }
        if months:
            totals_df = (
                self.tables.figures.read_days(
                    [day for month in months for day in month.days()]
                )
                .groupBy(
                    resource_name("resource_id").alias("resource_name"), month_start()
                )
                .agg(F.count("*").alias("row_count"), *sum_columns(*BILLING_AMOUNTS))
            )
            self.totals.replace_days([month.first for month in months], totals_df)

    def result(self) -> DataFrame:
        return self.totals.read()
