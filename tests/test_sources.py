"""Ingestion of responses, HTML pages, exports and landing files. Malformed inputs are synthetic."""

import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from meterbook.jobs.mapping import mapping_build
from meterbook.jobs.responses import billing_response_ingest
from meterbook.model.facts import get_dated_records
from meterbook.periods import Period
from meterbook.plans.deliveries import billing_response_audit
from meterbook.plans.meters import (
    html_table_cells,
    html_tables_union,
    operation_meter_lookup,
)
from meterbook.sources.landing import Landing
from tests import builders as b
from tests.comparing import assert_same_rows, get_final_plan, collect_sorted_rows


def test_audit_classifies_response_outcomes(spark, tmp_path):
    valid = b.make_response_body(
        [[1], [1, 2], None, "[1]", {"a": 1}], ["A"], next_link="next"
    )
    bodies = {
        "ok": [valid, f" \n{valid}\t"],
        "empty": [b.make_response_body([])],
        "no_result": ["null", "[]", '"text"', "7", f"[{valid}]", '{"properties": 1}']
        + [
            '{"properties": {"columns": "[]", "rows": []}}',
            '{"properties": {"columns": []}}',
        ],
        "malformed": [
            None,
            "",
            valid[:-1],
            f"{valid} x",
            valid * 2,
            f"{valid},{valid}",
            f"{valid}]",
        ]
        + [valid.replace('"', "'"), '{"a": NaN}', '{"a": 01}', '{"a": 1,}', "<html>"],
    }
    cases = [(outcome, body) for outcome, texts in bodies.items() for body in texts]
    responses = [
        b.make_response(response_id, body)
        for response_id, (_, body) in enumerate(cases)
    ]
    b.write_landing_tables(
        tmp_path,
        billing_responses=[*responses, b.make_response(99, valid, http_status=429)],
    )
    audit = sorted(billing_response_audit(spark, tmp_path).collect())
    assert [row.outcome for row in audit] == [outcome for outcome, _ in cases] + [
        "refused"
    ]
    assert tuple(audit[0]) == (0, "ok", 1, 5, 4, "next")
    assert {tuple(row)[2:] for row in audit[3:]} == {(None, None, None, None)}


def test_audit_ignores_duplicate_and_oversized_extra_fields(spark, tmp_path):
    valid = b.make_response_body([b.make_response_row(), [{"in a cell": 1}]])
    bodies = [
        valid.replace('"id": "x"', '"id": "x", "id": "x"'),
        valid.replace('"type": "String"', '"type": 1, "type": 2'),
        valid.replace('"in a cell": 1', '"twice": 1, "twice": 2'),
        valid.replace('"x"', json.dumps(["x" * 1000] * 140_000)),
    ]
    b.write_landing_tables(
        tmp_path,
        billing_responses=[b.make_response(n, body) for n, body in enumerate(bodies)],
    )
    expected = [(n, "ok", 5, 2, 1, None) for n in range(4)]
    assert collect_sorted_rows(billing_response_audit(spark, tmp_path)) == expected


def test_html_tables_are_indexed_and_unioned_by_header(spark, tmp_path):
    headers = ["Billing  METER", "Operation", "Operation"]
    first_table = b.make_html_table(headers, [], ["m", "", "x"], ["short"])
    page = f"<table></table>{first_table}{b.make_html_table(['Size'], ['U2'])}<table><tr><td>cut</td></tr>"
    b.write_landing_tables(
        tmp_path,
        doc_pages=[
            b.make_mapping_page(7, html=page),
            b.make_mapping_page(8, html=None),
        ],
    )
    assert html_table_cells(spark, tmp_path).count() == 9
    unioned = html_tables_union(spark, tmp_path).drop(
        "description", "item_kind", "operation_type"
    )
    expected = [(7, 1, 2, "", "m"), (7, 1, 3, None, "short"), (7, 2, 1, None, None)]
    assert collect_sorted_rows(unioned) == expected


def test_responses_load_from_json_lines(spark, tmp_path):
    record = b.make_response(
        1,
        b.make_response_body(
            [b.make_response_row(cost=2), b.make_response_row(cost=1.5)]
        ),
    )
    (tmp_path / "billing_responses.json").write_text(json.dumps(record, default=str))
    loaded = billing_response_ingest(
        spark, Landing(spark, tmp_path, {"billing_responses": "json"})
    )
    assert collect_sorted_rows(loaded.select("row_index", "rate")) == [
        (0, 0.5),
        (1, 0.375),
    ]


def test_responses_and_pages_load_from_raw_downloads(spark, tmp_path):
    b.write_landing_tables(tmp_path)
    page = b.make_html_table(
        ["Operation", "Billing Meter"], ["Résumé Digest", "Helper Units"]
    )
    files = {
        "billing_responses.downloads/S1/page.json": b.make_response_body(
            [b.make_response_row()]
        ),
        "doc_pages.downloads/january/operations.html": page,
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text, encoding="utf-8-sig")
    raw = Landing(
        spark, tmp_path, {"billing_responses": "downloads", "doc_pages": "downloads"}
    )
    assert raw["billing_responses"].first().subscription_id == "S1"
    assert billing_response_ingest(spark, raw).first().resource_name == "alpha"
    expected = [("Résumé Digest", "Helper Units", "rsumdigest", "helperunits")]
    assert_same_rows(collect_sorted_rows(mapping_build(spark, raw)), expected)


def test_manual_overrides_load_from_csv_only_if_header_matches_schema(spark, tmp_path):
    def load_overrides(csv_text: str) -> list[tuple]:
        (tmp_path / "meter_overrides.csv").write_text(csv_text)
        raw = Landing(spark, tmp_path, {"meter_overrides": "csv"})
        return collect_sorted_rows(
            operation_meter_lookup(spark, raw).filter("overridden")
        )

    b.write_landing_tables(tmp_path)
    row = '"Script, ""Run""",Cube'
    assert load_overrides(f"operation_name,billing_meter\n{row}") == [
        ("scriptrun", "cube", True)
    ]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        load_overrides(f"billing_meter,operation_name\n{row}")


@pytest.mark.parametrize(
    "formats",
    [{"cost_lines": "downloads"}, {"cost_lines": "xls"}, {"invoices": "json"}],
)
def test_unsupported_formats_are_rejected(spark, tmp_path, formats):
    with pytest.raises(ValueError, match="cannot read"):
        Landing(spark, tmp_path, formats)


def test_period_filter_prunes_date_partitions(spark, awkward, tmp_path):
    unpartitioned = Landing(spark, awkward)["usage_records"]
    dated = get_dated_records(unpartitioned).filter(
        F.isnull("usage_ts") | (F.dayofmonth("usage_ts") == 9)
    )
    dated.coalesce(1).write.partitionBy("usage_date").parquet(
        f"{tmp_path}/usage_records.parquet"
    )
    period = Period(date(2025, 3, 9), date(2025, 3, 9))
    result = get_dated_records(Landing(spark, tmp_path)["usage_records"], period)
    assert (
        collect_sorted_rows(result)
        == collect_sorted_rows(get_dated_records(unpartitioned, period))
        != []
    )
    assert "PartitionFilters: [isnotnull(usage_date" in get_final_plan(result)
