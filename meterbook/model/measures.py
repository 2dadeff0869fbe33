"""Evaluate measures with arbitrary groupings and filters, using pivot table semantics.

Fields are written `table.column`. A field filters or groups a measure only if it propagates to
that measure through a relationship:

* Calendar, workspace, capacity, mapping and meter fields propagate to all three fact tables.
* They propagate to billing in reverse, through capacities and meters. A workspace or operation
  selects the entire bill for its capacity or meter, so these groups do not sum to the total bill.
* A fact table's own columns apply only to that table. Billing columns also affect the cost
  measures through the rate, which is then the maximum within the group.

A measure unrelated to a grouping field repeats the same value for each value of that field.
Fact rows with no matching dimension row are retained and grouped under null.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.amounts import sum_columns
from meterbook.functions.dates import month_start
from meterbook.functions.keys import name_key
from meterbook.model.calendar import calendar_columns, calendar_rows
from meterbook.model.facts import (
    BILLING_AMOUNTS,
    CONSUMPTION_KINDS,
    STORAGE,
    USAGE,
    ConsumptionKind,
)
from meterbook.model.pricing import (
    GRAIN,
    is_pooled,
    compute_pooled_rates,
    compute_unit_rates,
)
from meterbook.model.star import WORKSPACE_CAPACITY_KEY, CostModel, LandedModel
from meterbook.operators.joins import attach, attach_salted, union_by_name
from meterbook.periods import Period
from meterbook.scratch import materialize

Filter = Period | Collection | Callable[[Column], Column] | str | int | None
"""A period, an allowed value, a collection of allowed values, or a predicate on the column."""

_CONSUMPTION_BY_FACT = {kind.fact: kind for kind in CONSUMPTION_KINDS}
_DIMENSIONS = frozenset({"calendar", "workspaces", "capacities", "mapping", "meters"})
_TABLES = _DIMENSIONS | {"billing", *_CONSUMPTION_BY_FACT}
_GRAIN_FIELDS = (
    "calendar.calendar_date",
    "capacities.capacity_name",
    "meters.meter_key",
)
_BILL_COLUMNS = ("usage_date", "resource_name", "meter_key", "rate", *BILLING_AMOUNTS)


class CapacityJoinPath(Enum):
    """The join path from usage and storage rows to their capacity."""

    LISTED = "through the current workspace list"
    RECORDED = "by the capacity id on the row"


@dataclass(frozen=True)
class Total:
    """The sum of one column of a fact table or the capacities dimension."""

    table: str
    column: str
    route: CapacityJoinPath = CapacityJoinPath.LISTED

    @property
    def reached_by(self) -> frozenset[str]:
        if self.table == "capacities":
            return frozenset({"capacities", "workspaces"})
        return _DIMENSIONS | {self.table}


@dataclass(frozen=True)
class Cost:
    """The allocated cost of usage or storage.

    If `pooled`, unknown dates, capacities and meters match each other, as they do in a BI tool.
    """

    kind: ConsumptionKind
    route: CapacityJoinPath = CapacityJoinPath.LISTED
    pooled: bool = False

    @property
    def reached_by(self) -> frozenset[str]:
        return _DIMENSIONS | {self.kind.fact, "billing"}


Measure = Total | Cost

# Rates, years and state codes are numeric but non-additive, so they are not measures.
MEASURES: dict[str, Measure] = {
    "compute_cost": Cost(USAGE),
    "storage_cost": Cost(STORAGE),
    "recorded_compute_cost": Cost(USAGE, CapacityJoinPath.RECORDED),
    "recorded_storage_cost": Cost(STORAGE, CapacityJoinPath.RECORDED),
    "compute_cost_with_unknown": Cost(USAGE, pooled=True),
    "storage_cost_with_unknown": Cost(STORAGE, pooled=True),
    "billed_cost": Total("billing", "pre_tax_cost"),
    "billed_quantity": Total("billing", "usage_quantity"),
    "sum_cu": Total("usage", "sum_cu"),
    "sum_duration": Total("usage", "sum_duration"),
    "recorded_cu": Total("usage", "sum_cu", CapacityJoinPath.RECORDED),
    "utilization_in_gb": Total("storage", "utilization_in_gb"),
    "static_storage_in_gb": Total("storage", "static_storage_in_gb"),
    "recorded_gb": Total("storage", "static_storage_in_gb", CapacityJoinPath.RECORDED),
    "number_of_vcores": Total("capacities", "number_of_vcores"),
    "memory_in_gb": Total("capacities", "memory_in_gb"),
}


def evaluate(
    model: CostModel,
    measures: Sequence[str] | Mapping[str, Measure],
    by: Sequence[str] = (),
    filters: Mapping[str, Filter] | None = None,
) -> DataFrame:
    """Return one row per non-empty group of the `by` fields, with a column per measure.

    `measures` is a sequence of names from `MEASURES`, or a mapping of output names to definitions.
    At least one measure must be related to every field in `by`, and those measures determine which
    groups appear. Grouping columns use the field's column name, or `table_column` if ambiguous.
    """
    selected = _resolve_measures(measures)
    context = _QueryContext(tuple(by), filters or {})
    if unknown := context.tables - _TABLES:
        raise ValueError(f"no table {sorted(unknown)}; choose from {sorted(_TABLES)}")
    context = replace(context, span=_get_scan_period(model, context.on({"calendar"})))

    dfs_by_grouping = defaultdict(list)
    for grouping, measure_df in _compute_measures(model, selected, context):
        dfs_by_grouping[grouping].append(measure_df)
    if context.by not in dfs_by_grouping:
        raise ValueError(f"no chosen measure is related to all of {list(by)}")

    result_df = _union_and_sum(dfs_by_grouping.pop(context.by), context.by)
    for grouping, dfs in dfs_by_grouping.items():
        coarser_df = _union_and_sum(dfs, grouping)
        if grouping:
            result_df = attach(result_df, coarser_df, _field_aliases(grouping))
        else:
            result_df = result_df.withColumns(
                {c: coarser_df.select(c).scalar() for c in coarser_df.columns}
            )

    name_counts = Counter([*map(_column_part, by), *selected])
    output_names = [
        _column_part(f) if name_counts[_column_part(f)] == 1 else f.replace(".", "_")
        for f in by
    ]
    return result_df.select(*_field_aliases(by), *selected).toDF(
        *output_names, *selected
    )


@dataclass(frozen=True)
class _QueryContext:
    """Grouping fields, filters, and the date range that contains all rows matching the filters.

    `daily_bill` holds the billing rows for that range if they have been precomputed.
    """

    by: tuple[str, ...]
    filters: Mapping[str, Filter]
    span: Period | None = None
    daily_bill: DataFrame | None = None

    @property
    def fields(self) -> list[str]:
        return list(dict.fromkeys([*self.by, *self.filters]))

    @property
    def tables(self) -> set[str]:
        return set(map(_table_part, self.fields))

    def on(self, tables: Collection[str]) -> _QueryContext:
        return replace(
            self,
            by=tuple(field for field in self.by if _table_part(field) in tables),
            filters={
                f: spec for f, spec in self.filters.items() if _table_part(f) in tables
            },
        )

    def billing(self, model: CostModel, period: Period | None) -> DataFrame:
        if self.daily_bill is None:
            return model.billing(period)
        return (
            self.daily_bill
            if period is None
            else self.daily_bill.filter(period.covers())
        )

    def expose(self, df: DataFrame, *tables: str) -> DataFrame:
        """Add table-qualified copies of these tables' fields to `df` to avoid name collisions."""
        fields = self.on(tables).fields
        if missing := [
            field for field in fields if _column_part(field) not in df.columns
        ]:
            raise ValueError(f"no field {missing}")
        return df.withColumns({_field_alias(f): F.col(_column_part(f)) for f in fields})

    def passes(self) -> Column:
        conditions = (
            _filter_condition(F.col(_field_alias(field)), spec)
            for field, spec in self.filters.items()
        )
        return reduce(and_, conditions, F.lit(True))

    def passes_as_null(self) -> Column:
        return reduce(
            and_,
            (_filter_condition(F.lit(None), spec) for spec in self.filters.values()),
            F.lit(True),
        )


@dataclass(frozen=True)
class _Relationship:
    """A join from a measure's table to the fields of related `tables`, on the join keys `keys`."""

    keys: tuple[str, ...]
    tables: tuple[str, ...]
    target: Callable[[], DataFrame]


def _resolve_measures(
    measures: Sequence[str] | Mapping[str, Measure],
) -> Mapping[str, Measure]:
    if isinstance(measures, Mapping):
        return measures
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"no measure {unknown}; choose from {list(MEASURES)}")
    return {name: MEASURES[name] for name in measures}


def _get_scan_period(
    model: CostModel, calendar_context: _QueryContext
) -> Period | None:
    """Return the range from the first to the last date the filters allow, for pruning scans.

    Return None if the filters also allow rows outside the calendar.
    """
    if not calendar_context.filters:
        return None
    allowed_date = F.when(calendar_context.passes(), F.col("calendar_date"))
    calendar_df = calendar_context.expose(_calendar_dimension(model), "calendar")
    min_date, max_date, allows_null = calendar_df.agg(
        F.min(allowed_date),
        F.max(allowed_date),
        F.bool_or(calendar_context.passes_as_null()),
    ).first()
    if allows_null:
        return None
    return Period.spanning([min_date, max_date] if min_date else [])


def _compute_measures(
    model: CostModel, measures: Mapping[str, Measure], context: _QueryContext
) -> Iterable[tuple[tuple[str, ...], DataFrame]]:
    """Yield pairs of applicable grouping fields and partial aggregates of the measures.

    Totals over the same table share a scan, and costs with the same grouping and rates share a
    join. The ledger is aggregated only once, regardless of how many measures need billing data.
    """
    costs = defaultdict(dict)
    totals = defaultdict(dict)
    for name, measure in measures.items():
        if isinstance(measure, Cost):
            pooled_kind = measure.kind if measure.pooled else None
            costs[context.on(measure.reached_by).by, pooled_kind][name] = measure
        else:
            totals[measure.table, measure.route, measure.reached_by][
                name
            ] = measure.column
    billing_reads = len(costs) + sum(table == "billing" for table, _, _ in totals)
    if billing_reads > 1 and isinstance(model, LandedModel):
        billing_df = model.billing(context.span)
        required_cols = {
            *_BILL_COLUMNS,
            *map(_column_part, context.on({"billing"}).fields),
        }
        context = replace(
            context,
            daily_bill=materialize(
                billing_df.drop(*set(billing_df.columns) - required_cols)
            ),
        )
    for (grouping, pooled_kind), cost_measures in costs.items():
        yield grouping, _costs(
            model, cost_measures, replace(context, by=grouping), pooled_kind
        )
    for (table, join_path, related_tables), columns in totals.items():
        measure_context = context.on(related_tables)
        yield measure_context.by, _aggregate_amounts(
            model, table, join_path, measure_context, columns
        )


def _costs(
    model: CostModel,
    measures: Mapping[str, Cost],
    context: _QueryContext,
    pooled_kind: ConsumptionKind | None,
) -> DataFrame:
    """Multiply consumption per grain and group by the rate from the filtered, grouped billing rows."""
    period = context.span if pooled_kind else context.span or model.calendar
    billing_context = context.on({"billing"})
    billing_df = billing_context.expose(
        context.billing(model, period), "billing"
    ).filter(billing_context.passes())
    grain = _field_aliases(_GRAIN_FIELDS)
    billing_keys = _field_aliases(billing_context.by)
    rates_df = (
        compute_pooled_rates(model, billing_df, pooled_kind, billing_keys)
        if pooled_kind
        else compute_unit_rates(billing_df, billing_keys)
    )
    rates_df = rates_df.withColumnsRenamed(dict(zip(GRAIN, grain, strict=True)))

    by = tuple(
        dict.fromkeys(
            f for f in (*_GRAIN_FIELDS, *context.by) if f not in billing_context.by
        )
    )
    amount_dfs, cost_cols = [], []
    for name, measure in measures.items():
        kind = measure.kind
        measure_context = replace(
            context.on(measure.reached_by - {"billing"}), by=by, span=period
        )
        amount_df = _aggregate_amounts(
            model,
            kind.fact,
            measure.route,
            measure_context,
            {name: kind.charged_amount},
        )
        amount_dfs.append(
            amount_df.dropna(subset=[name] if pooled_kind else [*grain, name])
        )
        cost_cols.append(
            (F.col(name) / kind.per_billed_unit * F.col(kind.rate)).alias(name)
        )
    priced_df = attach_salted(
        _union_and_sum(amount_dfs, by), rates_df, grain, "inner", is_pooled(*grain[:2])
    )
    return priced_df.select(*_field_aliases(context.by), *cost_cols)


def _aggregate_amounts(
    model: CostModel,
    table: str,
    join_path: CapacityJoinPath,
    context: _QueryContext,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pre-aggregate a table by the keys the context needs, then join the related tables."""
    scan_context = context.on({table, "calendar"})
    relationships = [
        r
        for r in _get_relationships(model, table, join_path, context)
        if context.on(r.tables).fields
    ]
    join_keys = dict.fromkeys(
        key for relationship in relationships for key in relationship.keys
    )
    df = (
        scan_context.expose(_scan_table(model, table, scan_context), table, "calendar")
        .filter(scan_context.passes())
        .groupBy(*join_keys, *_field_aliases(scan_context.by))
        .agg(*[F.sum(column).alias(name) for name, column in columns.items()])
    )
    for relationship in relationships:
        df = _join_relationship(df, relationship, context.on(relationship.tables))
    return df.select(*_field_aliases(context.by), *columns)


def _scan_table(model: CostModel, table: str, context: _QueryContext) -> DataFrame:
    """Read a table for the context's date range, adding calendar columns if the context uses any."""
    if table == "capacities":
        return model.capacities
    if table == "billing":
        use_daily_billing = (
            context.daily_bill is not None or "billing.rate" in context.fields
        )
        df = (
            context.billing(model, context.span)
            if use_daily_billing
            else model.ledger(context.span)
        )
    else:
        df = model.consumption(_CONSUMPTION_BY_FACT[table], context.span)
        df = df.withColumn("operation_key", name_key("operation_name"))
    if "calendar" not in context.tables:
        return df
    return df.withColumns(calendar_columns(model.calendar)).select("*", _month())


def _calendar_dimension(model: CostModel) -> DataFrame:
    return calendar_rows(model.spark, model.calendar).select("*", _month())


def _month() -> Column:
    return month_start("calendar_date")


def _get_relationships(
    model: CostModel, table: str, join_path: CapacityJoinPath, context: _QueryContext
) -> list[_Relationship]:
    """Return a table's relationships. Targets are built lazily, only if the context uses them."""

    def select_fields(df: DataFrame, keys: Sequence[str], *tables: str) -> DataFrame:
        return context.expose(df, *tables).select(
            *keys, *_field_aliases(context.on(tables).fields)
        )

    def build_workspaces() -> DataFrame:
        return select_fields(model.workspaces, WORKSPACE_CAPACITY_KEY, "workspaces")

    def build_capacities() -> DataFrame:
        return select_fields(model.capacities, ["capacity_id"], "capacities")

    def build_workspace_capacities() -> DataFrame:
        return attach(build_workspaces(), build_capacities(), ["capacity_id"])

    def build_billed_capacities() -> DataFrame:
        uses_workspaces = "workspaces" in context.tables
        capacities_df = (
            model.named_capacities if uses_workspaces else model.capacities_by_name
        )
        capacities_df = capacities_df.withColumn(
            "resource_name", F.col("capacity_name")
        )
        capacities_df = select_fields(
            capacities_df, ["resource_name", "capacity_id"], "capacities"
        )
        return (
            attach(capacities_df, build_workspaces(), ["capacity_id"])
            if uses_workspaces
            else capacities_df
        )

    def build_mapping() -> DataFrame:
        requested_cols = set(
            map(_column_part, context.on({"mapping", "meters"}).fields)
        )
        mapping_df = (
            model.mapping
            if requested_cols <= set(model.mapping.columns)
            else model.named_mapping
        )
        return select_fields(
            mapping_df, ["operation_key", "meter_key"], "mapping", "meters"
        )

    if table == "capacities":
        return [_Relationship(("capacity_id",), ("workspaces",), build_workspaces)]
    if table == "billing":
        return [
            _Relationship(("meter_key",), ("mapping", "meters"), build_mapping),
            _Relationship(
                ("resource_name",),
                ("capacities", "workspaces"),
                build_billed_capacities,
            ),
        ]
    mapping_relationship = _Relationship(
        ("operation_key",), ("mapping", "meters"), build_mapping
    )
    if join_path is CapacityJoinPath.LISTED:
        return [
            mapping_relationship,
            _Relationship(
                WORKSPACE_CAPACITY_KEY,
                ("workspaces", "capacities"),
                build_workspace_capacities,
            ),
        ]
    return [
        mapping_relationship,
        _Relationship(WORKSPACE_CAPACITY_KEY, ("workspaces",), build_workspaces),
        _Relationship(("capacity_id",), ("capacities",), build_capacities),
    ]


def _join_relationship(
    df: DataFrame, relationship: _Relationship, context: _QueryContext
) -> DataFrame:
    """Join each row to every group that matches its join key and passes the filters.

    The target is first deduplicated by key and group, so a billing row related to a thousand
    dormant workspaces is counted only once under 'Dormant'.
    """
    any_passes = (F.count_if(context.passes()) > 0).alias("_passes")
    groups_df = (
        relationship.target()
        .groupBy(*relationship.keys, *_field_aliases(context.by))
        .agg(any_passes)
    )
    # Salt joins on operations and meters: their low cardinality means many rows per key.
    joined_df = (attach_salted if "mapping" in relationship.tables else attach)(
        df, groups_df, relationship.keys
    )
    return joined_df.filter(F.coalesce("_passes", context.passes_as_null())).drop(
        "_passes"
    )


def _union_and_sum(dfs: Sequence[DataFrame], grouping: Sequence[str]) -> DataFrame:
    """Union the DataFrames by name and sum every non-grouping column per group."""
    union_df = union_by_name(dfs)
    keys = _field_aliases(grouping)
    return union_df.groupBy(*keys).agg(
        *sum_columns(*[c for c in union_df.columns if c not in keys])
    )


def _filter_condition(column: Column, spec: Filter) -> Column:
    if callable(spec):
        return spec(column)
    if isinstance(spec, Period):
        return column.between(spec.first, spec.last)
    allowed_values = (
        spec if isinstance(spec, Collection) and not isinstance(spec, str) else [spec]
    )
    is_allowed = column.isin([value for value in allowed_values if value is not None])
    return is_allowed | column.isNull() if None in allowed_values else is_allowed


def _table_part(field: str) -> str:
    return field.partition(".")[0]


def _column_part(field: str) -> str:
    return field.partition(".")[2]


def _field_alias(field: str) -> str:
    return field.replace(".", "__")


def _field_aliases(fields: Iterable[str]) -> list[str]:
    return [_field_alias(field) for field in fields]
