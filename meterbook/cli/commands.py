"""Subcommand implementations."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterbook.jobs import costs, faults, history, mapping, refresh, responses
from meterbook.jobs.facts import FACT_LOADS
from meterbook.model.measures import evaluate
from meterbook.model.star import CostModel, LandedModel, WarehouseModel
from meterbook.scratch import cached
from meterbook.sources.exports import WORKSPACES, filter_exports
from meterbook.sources.landing import Landing
from meterbook.sources.responses import parse_responses
from meterbook.sources.tables import DatePartitionedTable, list_tables
from meterbook.sources.warehouse import PREVIEW_ROWS, Warehouse
from meterbook.streaming.catalog import STREAMS


class Commands:
    """CLI subcommands. Each public method is a subcommand, and its docstring is the help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options

    def refresh(self) -> None:
        """Load all eight warehouse tables and register them in the catalog."""
        options = self.options
        refresh.refresh_warehouse(
            self._landing(),
            self._warehouse(),
            [options.run_day],
            options.schema,
            options.calendar,
        )

    def refresh_metrics(self) -> None:
        """Overwrite capacities and workspaces, and append usage and storage."""
        refresh.refresh_metrics(
            self._landing(), self._warehouse(), self.options.run_day
        )
        refresh.summarize_metric_tables(self._warehouse()).show(truncate=False)

    def load(self) -> None:
        """Incrementally load a fact table, appending the days after the last loaded date."""
        table = self._warehouse().facts[self.options.fact]
        print(
            FACT_LOADS[self.options.fact].run(
                self._landing(), table, self.options.run_day
            )
        )

    def backfill(self) -> None:
        """Backfill a date range in a fact table, including late-arriving rows."""
        table = self._warehouse().facts[self.options.fact]
        FACT_LOADS[self.options.fact].backfill(
            self._landing(), table, self.options.days
        )

    def reload_late(self) -> None:
        """Reload the fact table partitions for which rows have landed since a given date."""
        load = FACT_LOADS[self.options.fact]
        table = self._warehouse().facts[self.options.fact]
        days = load.reload_late(self._landing(), table, self.options.landed_from)
        print(f"reloaded {len(days)} days")

    def audit(self) -> None:
        """Reconcile a fact table against the landing zone and show the days that differ."""
        load = FACT_LOADS[self.options.fact]
        table = self._warehouse().facts[self.options.fact]
        self._deliver(load.audit(self._landing(), table).filter("missing_amount <> 0"))

    def build_mapping(self) -> None:
        """Rebuild the mapping and meter tables from the provider's pages and the overrides."""
        mapping.build_mapping_and_meters(self._landing(), self._warehouse())

    def ingest_responses(self) -> None:
        """Append new cost responses as typed billing rows, and quarantine invalid records."""
        responses.ingest_responses(self._responses(), self._response_tables())

    def archive_responses(self) -> None:
        """Append new cost responses to the archive as strings, with schema evolution."""
        responses.archive_responses(self._responses(), self._response_tables().archive)

    def merge_responses(self) -> None:
        """Upsert cost responses, keeping the latest record for each day and meter."""
        responses.upsert_cost_records(
            parse_responses(self._responses()), self._response_tables().figures
        )

    def update_history(self) -> None:
        """Merge new workspace exports into the workspace history."""
        exports = filter_exports(self._landing()["snapshot_rows"], WORKSPACES)
        history.merge_exports(
            exports, history.history_table(self.spark, self.options.target)
        )

    def update_cost(self) -> None:
        """Recompute the item cost partitions for which rows have landed."""
        table = costs.item_cost_table(self.spark, self.options.target)
        days = costs.update_item_cost(
            self._landed_model(), table, self.options.landed_from
        )
        print(f"priced {len(days)} days")

    def find_faults(self) -> None:
        """Store the ledger lines that cannot be joined or priced."""
        faults_df = faults.billing_line_faults(
            self.spark, self._landing(), target=self.options.target
        )
        faults_df.groupBy("faults").count().show(truncate=False)

    def issue_statements(self) -> None:
        """Write workspace statements for one month or all months."""
        table = costs.statement_table(self.spark, self.options.target)
        costs.issue_statements(self._model(), table, self.options.month)

    def adjust_statements(self) -> None:
        """Show the charges and credits for rows that landed after statements were issued."""
        table = costs.statement_table(self.spark, self.options.target)
        self._deliver(costs.compute_adjustments(self._model(), table))

    def stream(self) -> None:
        """Run a streaming job that updates a table as files land."""
        options, landing = self.options, self._landing()
        job = STREAMS[options.stream](self.spark, options.target, self._landed_model())
        streams = [
            landing.stream(table, options.files_per_batch) for table in job.inputs
        ]
        job.start(*streams, every=options.every).awaitTermination()

    def report(self) -> None:
        """Run a report."""
        parameters = {
            name: getattr(self.options, name) for name in self.options.parameters
        }
        self._deliver(self.options.report(self.spark, self._model(), **parameters))

    def pivot(self) -> None:
        """Evaluate measures with optional grouping fields and filters."""
        filters: dict[str, list[str]] = {}
        for field, value in self.options.where:
            filters.setdefault(field, []).append(value)
        self._deliver(
            evaluate(self._model(), self.options.measures, self.options.by, filters)
        )

    def status(self) -> None:
        """Show each fact table's watermark and the date range a load on the run day would read."""
        for name, table in self._warehouse().facts.items():
            watermark = table.last_day()
            period = FACT_LOADS[name].cadence.period_after(
                watermark, self.options.run_day
            )
            print(
                f"{name}: last day {watermark}, next {period if period.day_count else 'nothing'}"
            )

    def preview(self) -> None:
        """Preview rows from a warehouse table."""
        self._warehouse().preview(self.options.table).show(PREVIEW_ROWS, truncate=False)

    def register(self) -> None:
        """Register the warehouse tables in the Spark SQL catalog."""
        self._warehouse().register(self.options.schema)

    def compact(self) -> None:
        """Compact date partitions that repeated appends have fragmented into small files."""
        for table in list_tables(self.spark, self.options.target):
            if isinstance(table, DatePartitionedTable):
                print(f"{table.path}: compacted {len(table.compact())} days")

    def list_unused(self) -> None:
        """List the folders that are no longer used by any table in the target."""
        for table in list_tables(self.spark, self.options.target):
            for folder in table.unused_folders():
                print(folder)

    def _landing(self) -> Landing:
        return Landing(self.spark, self.options.source, dict(self.options.format))

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.target)

    def _responses(self) -> DataFrame:
        responses_df = self._landing()["billing_responses"]
        return responses.filter_fetched_since(responses_df, self.options.landed_from)

    def _response_tables(self) -> responses.ResponseTables:
        return responses.ResponseTables(self.spark, self.options.target)

    def _landed_model(self) -> LandedModel:
        return LandedModel(self.spark, self._landing(), self.options.calendar)

    def _model(self) -> CostModel:
        if self.options.stored:
            return WarehouseModel(Warehouse(self.spark, self.options.source))
        return self._landed_model()

    def _deliver(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
            return
        with cached(df):
            row_count = df.count()
            df.show(PREVIEW_ROWS, truncate=False)
        hint = f", of which {PREVIEW_ROWS} are shown; --output writes them all"
        print(f"{row_count} rows{hint if row_count > PREVIEW_ROWS else ''}")
