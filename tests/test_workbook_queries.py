"""Tests for workbook queries against a pure-Python reference model, since SQL cannot read XLSX files."""

from itertools import pairwise

import pytest

from ledgerkit.plans import stores, streams, workbooks
from tests.support.comparing import assert_same_rows
from tests.support.workbook_model import (
    current,
    parse_number,
    read_reference_workbooks,
    versions,
)


def all_cells(files):
    for file in files:
        for name, sheet in (file.sheets or {}).items():
            yield from (
                (file.workbook_id, file.entity, name, *address, *cell)
                for address, cell in sheet.items()
            )


def verdicts(files):
    current_ids = {file.workbook_id for file in current(files)}
    return [
        (file.workbook_id, file.entity, file.verdict, file.workbook_id in current_ids)
        for file in files
    ]


def current_facts(files):
    return [(file.entity, *fact) for file in current(files) for fact in file.facts]


def current_budgets(files):
    return [(file.entity, *line) for file in current(files) for line in file.budget]


def zeroed_cells(files):
    for file in current(files):
        for *location, raw_value in file.typed_facts:
            if parse_number(raw_value) is None:
                reason = "not_a_number" if (raw_value or "").strip(" ") else "blank"
                yield file.workbook_id, file.entity, *location, raw_value, reason


def latest_kpis(files):
    return [
        (entity, *metrics) for entity, _, *metrics in latest_kpis_with_source(files)
    ]


def latest_kpis_with_source(files):
    for file in current(files):
        yield from (
            (file.entity, file.workbook_id, month, *file.kpis(month))
            for month in file.months[-1:]
        )


def monthly_kpis(files):
    for file in current(files):
        yield from (
            (file.entity, month, f"{month:%b %Y}", *file.kpis(month))
            for month in file.months
        )


def control_totals(files):
    for file in current(files):
        for month in file.months:
            values = [value for date, *_, value in file.facts if date == month]
            yield file.entity, month, file.workbook_id, len(values), sum(values)


def merged_history(files):
    for history in versions(files):
        latest_file_by_month = {
            month: file for file in history for month in file.months
        }
        for file in history:
            for fact_key, value in file.figures.items():
                if latest_file_by_month[fact_key[0]] is file:
                    yield file.entity, *fact_key, value, file.workbook_id


def changes(files):
    for before, after in (
        pair for history in versions(files) for pair in pairwise(history)
    ):
        for fact_key in before.figures | after.figures:
            old = before.figures.get(fact_key)
            new = after.figures.get(fact_key)
            if (
                old != new
                and fact_key[0] in before.months
                and fact_key[0] in after.months
            ):
                change = (
                    "added" if old is None else "removed" if new is None else "changed"
                )
                yield after.entity, after.workbook_id, before.workbook_id, *fact_key, old, new, change


REFERENCE_MODELS = {
    workbooks.scan_workbooks: all_cells,
    workbooks.validate_workbooks: verdicts,
    workbooks.load_actuals: current_facts,
    workbooks.load_budget: current_budgets,
    workbooks.workbook_amounts_audit: zeroed_cells,
    workbooks.workbook_changes: changes,
    workbooks.report_bundle: latest_kpis,
    workbooks.dashboard_tables: monthly_kpis,
    stores.refresh_actuals: control_totals,
    stores.merge_workbook_history: merged_history,
    streams.stream_workbook_refresh: latest_kpis_with_source,
}
pytestmark = pytest.mark.parametrize("query", REFERENCE_MODELS)


def test_matches_reference_model_on_sample_files(spark, samples, query):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(
        query(spark, data_dir),
        REFERENCE_MODELS[query](read_reference_workbooks(data_dir)),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_reference_model_on_edge_cases_without_broadcasts(
    spark, awkward_dir, query
):
    assert_same_rows(
        query(spark, awkward_dir),
        REFERENCE_MODELS[query](read_reference_workbooks(awkward_dir)),
    )
