"""Tests for the intake and manager reports, with expected values computed using exact arithmetic."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from passata import examples
from passata.plans import intake_reports, manager_reports
from passata.sources.warehouse import Warehouse
from tests.brute_force import pivots
from tests.brute_force import values as v
from tests.support import assert_rows_equal, collect_rows

DAY = date(2026, 3, 14)
PERIODS = ("Day", "WTD", "MTD", "YTD")
NET = "weighbridge_net_weight_kg"
ROTTEN = "rotten_damaged_weight_kg"
LIST_SORT_KEY = v.sort_key("submission_number", "submission_id")


def total(rows, column):
    return sum(Fraction(f"{row[column] or 0:.6f}") for row in rows)


def mean(rows, column):
    return ratio(total(rows, column), sum(row[column] is not None for row in rows))


def ratio(numerator, denominator):
    return Fraction(numerator) / Fraction(denominator) if denominator > 0 else None


def get_quality_flags(load):
    return {
        "High rotten %": (load["rotten_damaged_pct"] or 0) >= 10,
        "Low brix": load["good_quality_brix"] is not None
        and load["good_quality_brix"] < 12,
        "Missing net weight": load[NET] is None,
        "Missing total value": load["usd_total_value"] is None,
    }


def alert(metric, value):
    if value is None:
        return None
    alerts_by_metric = {
        "% good": value < 90 and "alert-red",
        "total losses": value > 5000 and "alert-red",
        "conversion ratio": Fraction(str(value)) < Fraction(1, 5) and "alert-amber",
        "broken bins": value > 3 and "alert-amber",
    }
    return alerts_by_metric.get((metric or "").lower()) or None


def get_period_starts(day, year_start_month=1):
    year_start = date(day.year - (day.month < year_start_month), year_start_month, 1)
    return dict(
        zip(
            PERIODS,
            (day, day - timedelta(day.weekday()), day.replace(day=1), year_start),
            strict=True,
        )
    )


def filter_date_range(rows, column, start, end):
    return [row for row in rows if row[column] and start <= row[column] <= end]


def format_metric_exact(metric, value):
    if value is None:
        return ""
    sign = "-" * (value < 0)
    if metric == "Total Value":
        return f"${sign}{abs(round(value)):,}"
    return f"{sign}{Decimal(abs(round(value * 100))) / 100:,.2f}"


def expected_factory_cells(data, day, year_start_month=1):
    for period, start in get_period_starts(day, year_start_month).items():
        loads = filter_date_range(data["intake_facts"], "intake_date", start, day)
        drums = filter_date_range(data["staged_drums"], "start_date", start, day)
        net = total(loads, NET)
        rotten = total(loads, ROTTEN)
        paste = total(drums, "content_weight")
        metrics = [
            ("Intake", "Loads Received", len(loads)),
            ("Intake", "Net Weight", net),
            ("Intake", "Total Value", total(loads, "usd_total_value")),
            ("Intake", "Average Brix", mean(loads, "good_quality_brix")),
            ("Intake", "% Good", ratio(100 * (net - rotten), net)),
            ("Production", "Drums Filled", len(drums)),
            ("Production", "Paste Produced", paste),
            ("Production", "Conversion Ratio", ratio(paste, net)),
            ("Losses", "Total Losses", rotten),
        ]
        for row_no, (section, metric, value) in enumerate(metrics, start=1):
            yield {
                "row_no": row_no,
                "section_name": section,
                "metric": metric,
                "period_name": period,
                "period_start": start,
                "metric_value": value,
                "cell_text": format_metric_exact(metric, value),
                "alert_class": alert(metric, value) or "",
            }


def pivot_by_period(cells):
    return [
        {
            **group[0],
            **{
                f"{cell['period_name'].lower()}_value": cell["metric_value"]
                for cell in group
            },
        }
        for group in v.groups(cells, "metric").values()
    ]


def test_daily_intake_report(spark, data, output):
    loads = filter_date_range(data["intake_facts"], "intake_date", DAY, DAY)
    net = total(loads, NET)
    rotten = total(loads, ROTTEN)
    count_cols = (
        "high_rotten_loads",
        "low_brix_loads",
        "missing_net_weight",
        "missing_total_value",
    )
    exceptions = sorted(
        (load for load in loads if any(get_quality_flags(load).values())),
        key=LIST_SORT_KEY,
    )
    expected = {
        **{
            name: sum(list(get_quality_flags(load).values())[index] for load in loads)
            for index, name in enumerate(count_cols)
        },
        "report_date": DAY,
        "total_loads_received": len(loads),
        "total_net_weight_kg": net,
        "total_weight_kg": net,
        "total_value_usd": total(loads, "usd_total_value"),
        "avg_price_per_kg": mean(loads, "price_per_kg"),
        "avg_brix": mean(loads, "good_quality_brix"),
        "avg_ph": mean(loads, "good_quality_ph"),
        "acceptable_weight_kg": net - rotten,
        ROTTEN: rotten,
        "acceptable_pct": ratio(100 * (net - rotten), net),
        "rotten_damaged_pct": ratio(100 * rotten, net),
        "exception_loads": len(exceptions),
    }
    assert_rows_equal(
        intake_reports.daily_intake_report(spark, data.folder, output, report_date=DAY),
        [expected],
    )
    warehouse = Warehouse(spark, data.folder, output)
    for part in ("summary", "quality", "exception_counts"):
        assert_rows_equal(warehouse.read(f"intake_report_{part}"), [expected])
    exception_rows = collect_rows(warehouse.read("intake_report_exceptions"))
    assert [row["submission_id"] for row in exception_rows] == [
        load["submission_id"] for load in exceptions
    ]


def test_daily_intake_report_writes_all_tables_for_day_without_loads(
    spark, small, output
):
    day = date(2020, 1, 1)
    (metrics,) = collect_rows(
        intake_reports.daily_intake_report(spark, small.folder, output, report_date=day)
    )
    non_null_metrics = {
        name: value for name, value in metrics.items() if value is not None
    }
    assert non_null_metrics == {
        "report_date": day,
        "total_loads_received": 0,
        "exception_loads": 0,
    }
    warehouse = Warehouse(spark, small.folder, output)
    shapes = {
        "summary": (1, 7),
        "quality": (1, 7),
        "exception_counts": (1, 5),
        "exceptions": (0, 14),
    }
    for part, shape in shapes.items():
        df = warehouse.read(f"intake_report_{part}")
        assert (df.count(), len(df.columns)) == shape


def test_intake_exception_detail(spark, data):
    flagged = (
        load
        for load in data["intake_facts"]
        if load["intake_date"] and any(get_quality_flags(load).values())
    )
    expected = []
    for day, loads in v.groups(flagged, "intake_date").items():
        sort_keys = sorted(map(LIST_SORT_KEY, loads))
        for load in loads:
            reason = next(
                reason for reason, applies in get_quality_flags(load).items() if applies
            )
            position = sort_keys.index(LIST_SORT_KEY(load)) + 1
            expected.append(
                {
                    **load,
                    "report_date": day,
                    "list_position": position,
                    "exception_reason": reason,
                }
            )
    assert_rows_equal(
        intake_reports.intake_exception_detail(spark, data.folder), expected
    )


@pytest.mark.parametrize(
    ("day", "month"),
    [(DAY, 1), (date(2026, 1, 1), 1), (DAY, 11), (date(2020, 5, 5), 1)],
)
def test_kpi_period_matrix(spark, data, day, month):
    matrix = manager_reports.kpi_period_matrix(
        spark, data.folder, report_date=day, year_start_month=month
    )
    assert_rows_equal(matrix, pivot_by_period(expected_factory_cells(data, day, month)))


def test_factory_kpi_report(spark, data, output):
    cells = manager_reports.factory_kpi_report(
        spark, data.folder, output, report_date=DAY
    )
    assert_rows_equal(cells, expected_factory_cells(data, DAY))
    report = manager_reports.read_factory_report(Warehouse(spark, data.folder, output))
    (header,), lines = collect_rows(report["header"]), collect_rows(report["lines"])
    assert list(header.values()) == [
        "2026-03-14",
        "2026-03-09",
        "2026-03-01",
        "2026-01-01",
    ]
    assert [line["line_no"] for line in lines] == list(range(1, 13))
    headings = {
        line["line_no"]: line["line_text"]
        for line in lines
        if line["line_type"] == "heading"
    }
    assert headings == {1: "Intake", 7: "Production", 11: "Losses"}


def test_missing_factory_report_reads_as_empty_dataframes(spark, landing):
    report = manager_reports.read_factory_report(Warehouse(spark, landing.folder))
    shapes = {part: (df.count(), len(df.columns)) for part, df in report.items()}
    assert shapes == {"header": (0, 4), "cells": (0, 8), "lines": (0, 11)}


def test_factory_report_is_exact_at_rounding_ties_and_alert_thresholds(spark, landing):
    load = {"submission_id": 1, "intake_date": DAY}
    landing.land(
        intake_facts=[
            {
                **load,
                NET: 0.1,
                ROTTEN: 0.0,
                "usd_total_value": 1234.2,
                "good_quality_brix": 2.67,
            },
            {
                **load,
                NET: 0.2,
                ROTTEN: 0.03,
                "usd_total_value": 0.3,
                "good_quality_brix": 2.68,
            },
        ],
        staged_drums=[
            {
                "submission_id": 1,
                "multi_key": "1",
                "form_id": 1,
                "start_date": DAY,
                "content_weight": 0.06,
            }
        ],
    )
    cells = collect_rows(
        examples.factory_kpi_report(spark, landing.folder).filter("period_name = 'Day'")
    )
    texts = {cell["metric"]: cell["cell_text"] for cell in cells}
    assert (texts["Total Value"], texts["Average Brix"], texts["% Good"]) == (
        "$1,234",
        "2.68",
        "90.00",
    )
    assert {cell["alert_class"] for cell in cells} == {""}


def test_out_of_range_amount_is_recorded_in_omissions(spark, landing, output):
    landing.land(
        intake_facts=[{"submission_id": 1, "intake_date": DAY, NET: 1e18, ROTTEN: 9e17}]
    )
    manager_reports.factory_kpi_report(spark, landing.folder, output, report_date=DAY)
    assert Warehouse(spark, landing.folder, output).read(
        "factory_report_omissions"
    ).collect() == [(1, DAY, NET, 1e18)]


def test_plant_rates_exclude_rows_missing_numerator_or_denominator(spark, landing):
    labels = (
        "Shift",
        "Start Time",
        "End Time",
        "Downtime Minutes",
        "Fruit Processed",
        "Paste Produced",
        "Broken Bins",
    )
    reports = [
        ("Day", "6:00", "14:00", "60", "7,000", "1400", "2"),
        (" day", "22:00", "2:00", None, None, "600", None),
        ("Night", None, None, "30", "3000", "lost", "1"),
    ]
    responses = [
        {
            "response_id": 1,
            "submission_id": submission_id,
            "form_id": 5,
            "label": label,
            "value_text": text,
        }
        for submission_id, texts in enumerate(reports)
        for label, text in (("Report Date", str(DAY)), *zip(labels, texts, strict=True))
    ]
    hours = [
        (1, "DAY ", 8.0),
        (1, "DAY ", 8.0),
        (2, "Day", 2.0),
        (3, "Day", -4.0),
        (4, "Night", 6.0),
        (5, None, 1.0),
    ]
    drums = [
        (1, "Ana, Bo", 200.0),
        (1, "Ana, Bo", 100.0),
        (2, "Cy", None),
        (3, None, 999.0),
    ]
    landing.land(
        form_registry=[{"form_id": 5, "process_area": "ShiftReport"}],
        staged_responses=responses,
        staff_roster=[
            {"roster_id": n, "work_date": DAY, "shift_name": s, "hours_worked": h}
            for n, s, h in hours
        ],
        staged_drums=[
            {
                "submission_id": submission_id,
                "start_date": DAY,
                "drum_fillers": names,
                "content_weight": weight,
            }
            for submission_id, names, weight in drums
        ],
    )
    assert dict(
        examples.plant_efficiency_kpis(spark, landing.folder)
        .select("metric", "day_value")
        .collect()
    ) == {
        "Shifts Reported": 3,
        "Fruit Processed": 10_000,
        "Running Hours": 7 + 4,
        "Throughput": 7000 / 7,
        "Downtime": 90,
        "Line Efficiency": 100 * 11 / 12,
        "Yield Ratio": 1400 / 7000,
        "Broken Bins": 3,
        "Hours Worked": 17,
        "Labour Productivity": 2000 / 10,
        "Filler Shifts": 3,
        "Paste per Filler Shift": 300 / 2,
        "Drums per Filler Shift": 1,
    }


@pytest.mark.parametrize("month", [1, 3])
def test_production_reconciliation(spark, data, month):
    loads = v.groups(data["intake_facts"], "intake_date")
    drums = v.groups(data["staged_drums"], "start_date")
    reports = v.groups(pivots.shift_reports(data), "report_date")
    expected = []
    for day in sorted({*loads, *drums, *reports} - {None}):
        accepted = total(loads[day], NET) - total(loads[day], ROTTEN)
        drummed = total(drums[day], "content_weight")
        processed = total(reports[day], "fruit_processed")
        reported = total(reports[day], "paste_produced")
        expected.append(
            {
                "report_date": day,
                "load_count": len(loads[day]),
                "drums_filled": len(drums[day]),
                "shift_reports": len(reports[day]),
                "fruit_accepted_kg": accepted,
                "fruit_processed_kg": processed,
                "paste_reported_kg": reported,
                "paste_drummed_kg": drummed,
                "fruit_gap_kg": accepted - processed,
                "paste_gap_kg": reported - drummed,
            }
        )
        ytd_rows = filter_date_range(
            expected, "report_date", get_period_starts(day, month)["YTD"], day
        )
        expected[-1] |= {
            f"{gap}_ytd_kg": sum(row[f"{gap}_kg"] for row in ytd_rows)
            for gap in ("fruit_gap", "paste_gap")
        }
    assert_rows_equal(
        manager_reports.production_reconciliation(
            spark, data.folder, year_start_month=month
        ),
        expected,
    )


def unpivot_report_rows(data):
    for row in data["report_rows"]:
        for period in PERIODS:
            cell = row[f"{period.lower()}_value"]
            yield {
                **row,
                "period_name": period,
                "cell": cell,
                "metric_value": v.double(cell),
            }


def expected_style(metric):
    def contains_any(keywords):
        return any(keyword in metric for keyword in keywords.split(","))

    if contains_any("brix,% good,ratio,productivity"):
        return "decimal_2"
    is_plain_number = contains_any(
        "weight,losses,processed,produced,drums,bins,downtime"
    ) or not contains_any("efficiency")
    return (
        "currency_0"
        if contains_any("value")
        else "number_2" if is_plain_number else "decimal_2"
    )


def test_report_cells_formatted(spark, data):
    expected = []
    for cell in unpivot_report_rows(data):
        labels = {column: cell[column] or "" for column in ("section_name", "metric")}
        style = expected_style(labels["metric"].lower())
        value = cell["metric_value"]
        template = "${:,.0f}" if style == "currency_0" else "{:,.2f}"
        text = (cell["cell"] or "") if value is None else template.format(value)
        if v.trim("".join(labels.values())):
            expected.append(
                {**cell, **labels, "number_style": style, "cell_text": text}
            )
    assert_rows_equal(
        manager_reports.report_cells_formatted(spark, data.folder), expected
    )


def test_report_alerts(spark, data):
    cells = (
        {**cell, "alert_class": alert(cell["metric"], cell["metric_value"])}
        for cell in unpivot_report_rows(data)
    )
    assert_rows_equal(
        manager_reports.report_alerts(spark, data.folder),
        (cell for cell in cells if cell["alert_class"]),
    )
