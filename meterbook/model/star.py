"""The facts and dimensions of the cost model, over delivered tables or over the warehouse.

    usage, storage ──> workspaces ──> capacities <── billing   (by capacity name)
    usage, storage ──> mapping ─────> meters     <── billing   (by meter key)
    usage, storage ─────────────────> calendar   <── billing   (by day)

Every dimension has one row per key, so following an arrow never multiplies a fact.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Sequence
from copy import copy
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.amounts import compute_units
from meterbook.functions.keys import capacity_workspace_key, name_key
from meterbook.model.facts import (
    CONSUMPTION_KINDS,
    FACT_RECORDS,
    ConsumptionKind,
    daily_billing,
    get_dated_lines,
    get_dated_records,
    with_billing_keys,
)
from meterbook.model.mapping import (
    get_candidate_pairs,
    select_min_meter_keys,
    resolve_meters,
)
from meterbook.operators.joins import (
    BROADCAST_MAX_ROWS,
    attach,
    has_at_most_rows,
    build_hot_key_condition,
    hint_shuffle_join_if_large,
    union_by_name,
)
from meterbook.operators.merge import aggregate_min_by_key
from meterbook.periods import DEFAULT_CALENDAR, Period
from meterbook.scratch import materialize
from meterbook.sources.landing import RawSource, RawTables, filter_landed_by, open_raw
from meterbook.sources.warehouse import Warehouse

WORKSPACE_CAPACITY_KEY = ("workspace_id", "capacity_id")


class CostModel(ABC):
    """The data model behind all reports. Tables are read lazily, only when a report needs them."""

    def __init__(self, spark: SparkSession, calendar: Period) -> None:
        self.spark = spark
        self.calendar = calendar

    @abstractmethod
    def consumption(
        self, kind: ConsumptionKind, period: Period | None = None
    ) -> DataFrame:
        """Return usage or storage rows with a `usage_date`, filtered to `period` if given."""

    @abstractmethod
    def billing(self, period: Period | None = None) -> DataFrame:
        """Return daily billing rows with their keys and rate, filtered to `period` if given."""

    @abstractmethod
    def ledger(self, period: Period | None = None) -> DataFrame:
        """Return rows with the same totals as `billing` but no rate. Cheaper when sums suffice."""

    @property
    @abstractmethod
    def capacities(self) -> DataFrame:
        """One row per non-null `capacity_id`."""

    @property
    @abstractmethod
    def workspaces(self) -> DataFrame:
        """One row per combination of non-null `workspace_id` and nullable `capacity_id`."""

    @property
    @abstractmethod
    def mapping(self) -> DataFrame:
        """One `meter_key` per `operation_key`. Neither is null."""

    @property
    @abstractmethod
    def operation_names(self) -> DataFrame:
        """One readable `operation_name` per `operation_key`: the spelling that sorts first."""

    @property
    @abstractmethod
    def meter_names(self) -> DataFrame:
        """One readable `billing_meter` per `meter_key`: the spelling that sorts first."""

    @property
    def hot_operations(self) -> Column | None:
        """A predicate matching the most frequent `operation_key` values, if cheap to compute."""
        return None

    def mapping_for(self, kinds: Sequence[ConsumptionKind]) -> DataFrame:
        """Return `mapping`, or a subset covering the calendar period's consumption of `kinds`."""
        return self.mapping

    @cached_property
    def named_mapping(self) -> DataFrame:
        """`mapping` joined to the operation and meter names."""
        operations_df = attach(self.mapping, self.operation_names, ["operation_key"])
        return attach(operations_df, self.meter_names, ["meter_key"])

    @cached_property
    def meters(self) -> DataFrame:
        """The distinct `meter_key` values that at least one operation maps to."""
        return self.mapping.select("meter_key").distinct()

    @cached_property
    def named_capacities(self) -> DataFrame:
        """Capacities with a non-null name. Only these can be billed, as billing joins by name."""
        return self.capacities.filter(F.col("capacity_name").isNotNull())

    @cached_property
    def capacity_names(self) -> DataFrame:
        """The distinct `capacity_name` values. Capacities with the same name share a bill."""
        return self.named_capacities.select("capacity_name").distinct()

    @cached_property
    def capacities_by_name(self) -> DataFrame:
        """Capacities deduplicated by name, keeping the row with the lowest `capacity_id`."""
        min_id_row = F.min_by(F.struct("*"), "capacity_id").alias("first")
        return (
            self.named_capacities.groupBy("capacity_name")
            .agg(min_id_row)
            .select("first.*")
        )

    @cached_property
    def sized_capacities(self) -> DataFrame:
        """The `capacity_id` and compute `units` of each capacity whose SKU specifies its units."""
        units = compute_units("sku").alias("units")
        return self.capacities.select("capacity_id", units).dropna()

    @cached_property
    def placements(self) -> DataFrame:
        """Listed workspaces joined to their capacities, so facts need only one join for both."""
        workspaces_df = self.workspaces.select(
            *WORKSPACE_CAPACITY_KEY,
            F.col("workspace_name").alias("listed_name"),
            "provision_state",
        )
        capacities_df = self.capacities.select(
            "capacity_id", "capacity_name", "region_name", "sku"
        )
        return attach(workspaces_df, capacities_df, ["capacity_id"])

    def within(self, period: Period) -> Self:
        """Return a copy with the calendar, and therefore all pricing, restricted to `period`."""
        model_copy = copy(self)
        model_copy.calendar = self.calendar.overlap(period)
        return model_copy

    def with_placements_saved(self) -> Self:
        """Return a copy of the model with `placements` materialized.

        Spark does not know the size of a join result until it runs, and starts shuffling the
        facts in the meantime. Call this before joining facts that are not pre-aggregated.
        """
        model_copy = copy(self)
        model_copy.placements = materialize(self.placements)
        return model_copy


class LandedModel(CostModel):
    """A cost model built directly on the raw tables, including late-arriving and duplicate rows."""

    def __init__(
        self, spark: SparkSession, raw: RawTables, calendar: Period = DEFAULT_CALENDAR
    ) -> None:
        super().__init__(spark, calendar)
        self.raw = raw

    def as_of(self, cutoff_date: date) -> LandedModel:
        """Return a model without facts that landed after `cutoff_date`. Dimensions stay current."""
        filtered_facts = {
            name: filter_landed_by(self.raw[name], cutoff_date) for name in FACT_RECORDS
        }
        return LandedModel(
            self.spark, ChainMap(filtered_facts, self.raw), self.calendar
        )

    def consumption(
        self, kind: ConsumptionKind, period: Period | None = None
    ) -> DataFrame:
        return get_dated_records(self.raw[kind.records], period)

    def billing(self, period: Period | None = None) -> DataFrame:
        return daily_billing(get_dated_lines(self.raw["cost_lines"], period))

    def ledger(self, period: Period | None = None) -> DataFrame:
        return with_billing_keys(get_dated_lines(self.raw["cost_lines"], period))

    @cached_property
    def capacities(self) -> DataFrame:
        return self.raw["capacities"]

    @cached_property
    def workspaces(self) -> DataFrame:
        deduplicated_df = aggregate_min_by_key(
            self.raw["workspaces"], WORKSPACE_CAPACITY_KEY
        )
        return deduplicated_df.withColumn(
            "capacity_workspace_key", capacity_workspace_key()
        )

    @cached_property
    def resolved_meters(self) -> DataFrame:
        """`mapping` with the origin of each entry."""
        return resolve_meters(self.raw["meter_list"], self.raw["meter_overrides"])

    @cached_property
    def mapping(self) -> DataFrame:
        return self.resolved_meters.select("operation_key", "meter_key")

    @cached_property
    def operation_names(self) -> DataFrame:
        return _min_name_per_key(self._candidates(), "operation_key", "operation_name")

    @cached_property
    def meter_names(self) -> DataFrame:
        return _min_name_per_key(self._candidates(), "meter_key", "billing_meter")

    def _candidates(self) -> DataFrame:
        return get_candidate_pairs(self.raw["meter_list"], self.raw["meter_overrides"])


class WarehouseModel(CostModel):
    """A cost model built on the tables loaded into the warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        warehouse.check_columns()
        date_range_df = warehouse.read("calendar").agg(
            F.min("calendar_date"), F.max("calendar_date")
        )
        super().__init__(warehouse.spark, Period(*date_range_df.first()))
        self.warehouse = warehouse

    def consumption(
        self, kind: ConsumptionKind, period: Period | None = None
    ) -> DataFrame:
        return self._fact(kind.fact, period)

    def billing(self, period: Period | None = None) -> DataFrame:
        return self._fact("billing", period)

    def ledger(self, period: Period | None = None) -> DataFrame:
        return self.billing(period).drop("rate")

    @cached_property
    def capacities(self) -> DataFrame:
        capacities_df = self._dimension("capacities")
        return aggregate_min_by_key(
            capacities_df.dropna(subset=["capacity_id"]), ["capacity_id"]
        )

    @cached_property
    def workspaces(self) -> DataFrame:
        workspaces_df = self._dimension("workspaces")
        return aggregate_min_by_key(
            workspaces_df.dropna(subset=["workspace_id"]), WORKSPACE_CAPACITY_KEY
        )

    @cached_property
    def mapping(self) -> DataFrame:
        return select_min_meter_keys(self._dimension("mapping"))

    @cached_property
    def operation_names(self) -> DataFrame:
        return _min_name_per_key(
            self._dimension("mapping"), "operation_key", "operation_name"
        )

    @cached_property
    def meter_names(self) -> DataFrame:
        return _min_name_per_key(
            self._dimension("meters"), "meter_key", "billing_meter"
        )

    @cached_property
    def hot_operations(self) -> Column:
        key_dfs = (
            self.consumption(kind, self.calendar).select("operation_key")
            for kind in CONSUMPTION_KINDS
        )
        return build_hot_key_condition(union_by_name(key_dfs), ["operation_key"])

    def mapping_for(self, kinds: Sequence[ConsumptionKind]) -> DataFrame:
        """Filter a large mapping to the operations in use if that avoids shuffling the facts."""
        if has_at_most_rows(self.warehouse.read("mapping"), BROADCAST_MAX_ROWS):
            return self.mapping
        name_dfs = (
            self.consumption(kind, self.calendar).select("operation_name")
            for kind in kinds
        )
        used_keys_df = (
            union_by_name(name_dfs)
            .distinct()
            .select(name_key("operation_name").alias("operation_key"))
        )
        if not has_at_most_rows(used_keys_df, BROADCAST_MAX_ROWS):
            return self.mapping
        return F.broadcast(
            attach(self.mapping, used_keys_df, ["operation_key"], "left_semi")
        )

    def _dimension(self, name: str) -> DataFrame:
        return hint_shuffle_join_if_large(self.warehouse.read(name))

    def _fact(self, name: str, period: Period | None) -> DataFrame:
        if period is None:
            return self.warehouse.read(name)
        return self.warehouse.read_period(name, period)


Source = RawSource | Warehouse | CostModel
"""A report's data source: a landing folder, raw tables, a warehouse or an existing model."""

LandedSource = RawSource | LandedModel
"""A data source for reports that require the raw records."""


def open_model(spark: SparkSession, source: Source) -> CostModel:
    """Resolve `source` to a cost model."""
    if isinstance(source, CostModel):
        return source
    if isinstance(source, Warehouse):
        return WarehouseModel(source)
    return LandedModel(spark, open_raw(spark, source))


def open_landed(spark: SparkSession, source: LandedSource) -> LandedModel:
    """The model over delivered tables that `source` stands for."""
    model = open_model(spark, source)
    if not isinstance(model, LandedModel):
        raise TypeError(
            "this report reads the delivered tables and cannot run on a warehouse"
        )
    return model


def _min_name_per_key(names_df: DataFrame, key_col: str, name_col: str) -> DataFrame:
    return aggregate_min_by_key(names_df.select(key_col, name_col), [key_col])
