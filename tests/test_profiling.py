"""Tests that exact profiles match the brute-force reference and sketches stay within their error bounds."""

import bisect
import random
from collections import Counter
from datetime import timedelta
from os.path import commonprefix

import pytest

from passata.plans import profiling as jobs
from tests.brute_force import payloads
from tests.brute_force import values as v
from tests.support import Dataset, assert_rows_equal, collect_rows, utc


def group_by_field(data, *extra_keys):
    trimmed = (
        {**row, "label": v.trim(row["label"])} for row in data["staged_responses"]
    )
    return v.groups(trimmed, "form_id", "label", *extra_keys)


def test_payload_structure_profile(spark, data, output):
    expected = []
    for detail in payloads.get_latest_details(data).values():
        responses, sections = list(detail["responses"].values()), v.array(
            detail["item"].get("repeatable_sections")
        )
        first_section = (
            sections[0] if sections and isinstance(sections[0], dict) else {}
        )
        expected.append(
            {
                **detail,
                "has_responses": "responses" in detail["item"],
                "has_sections": "repeatable_sections" in detail["item"],
                "response_count": len(responses),
                "section_count": len(sections),
                "any_multi_key": any(
                    response.get("multi_key") is not None for response in responses
                ),
                "response_keys": sorted(responses[0]) if responses else [],
                "section_keys": sorted(first_section),
                "first_section_responses": len(v.array(first_section.get("responses"))),
            }
        )
    result = jobs.payload_structure_profile(spark, data.folder, output)
    assert_rows_equal(result, expected)
    assert_rows_equal(
        spark.read.json(f"{output}/exports/payload_structure_json/*", result.schema),
        expected,
    )


def test_date_order_conflicts(spark, data):
    date_formats = {
        "intake": v.DAY_FIRST_FORMATS,
        "shift": v.MONTH_FIRST_FORMATS,
        "drum": v.MONTH_FIRST_OR_ISO_FORMATS,
        "shaper": "m/d/Y",
    }
    text_counts = Counter(
        (row["form_id"], v.trim(row["value_text"])) for row in data["staged_responses"]
    )
    expected = []
    for (form_id, text), count in text_counts.items():
        parsed_dates = {
            f"{name}_reading": v.day(text, formats)
            for name, formats in date_formats.items()
        }
        if len(distinct_dates := set(parsed_dates.values())) > 1:
            row = {
                "form_id": form_id,
                "date_text": text,
                "ambiguous": len(distinct_dates - {None}) > 1,
                "response_count": count,
            }
            expected.append({**row, **parsed_dates})
    assert_rows_equal(jobs.date_order_conflicts(spark, data.folder), expected)


def test_value_parse_failures(spark, data):
    number_parsers = (lambda text: v.decimal(v.remove_commas(text)), v.decimal)
    date_parsers = (
        lambda text: v.day(text, v.DAY_FIRST_FORMATS),
        lambda text: v.day(text, v.MONTH_FIRST_OR_ISO_FORMATS),
    )
    parsers = {
        "Decimal": number_parsers,
        "Calculation": number_parsers,
        "Date": date_parsers,
        "Time": (v.clock, v.clock),
    }
    expected = []
    for (_, _, field_type), rows in group_by_field(data, "field_type").items():
        if field_type in parsers:
            texts = [row["value_text"] for row in rows if v.trim(row["value_text"])]
            lenient_failures, strict_failures = (
                sum(parse(text) is None for text in texts)
                for parse in parsers[field_type]
            )
            counts = {
                "response_count": len(rows),
                "blank_count": len(rows) - len(texts),
            }
            expected.append(
                {
                    **rows[0],
                    **counts,
                    "lenient_failures": lenient_failures,
                    "strict_failures": strict_failures,
                }
            )
    assert_rows_equal(jobs.value_parse_failures(spark, data.folder), expected)


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    return a != b and (
        a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def expected_alias_groups(data):
    counts = Counter(
        label
        for row in data["staged_responses"]
        if len(label := v.trim(row["label"]).lower()) >= 6
    )
    unvisited = set(counts)
    while unvisited:
        group = [unvisited.pop()]
        for label in group:
            neighbors = {
                other for other in unvisited if is_one_edit_apart(label, other)
            }
            unvisited -= neighbors
            group += neighbors
        group_fields = {
            "canonical_label": min(group, key=lambda label: (-counts[label], label)),
            "group_size": len(group),
        }
        yield from (
            {"label": label, "response_count": counts[label], **group_fields}
            for label in group
        )


def test_label_alias_groups(spark, data):
    assert_rows_equal(
        jobs.label_alias_groups(spark, data.folder), expected_alias_groups(data)
    )


def test_alias_groups_are_transitive_and_exclude_transpositions(spark, landing):
    chain = ["b" * edit_count + "a" * (40 - edit_count) for edit_count in range(41)]
    clique = [f"weight {chr(code_point)}" for code_point in range(0x4E00, 0x4E00 + 300)]
    transposed = ["net weight", "net wieght", "xabcdef", "abcdefx"]
    long_labels = [
        "🍅y" * 100_000,
        "🍅y" * 100_000 + "z",
        "🍅y" * 50_000 + "zz" + "🍅y" * 50_000,
    ]
    ids = {"response_id": 1, "submission_id": 1, "form_id": 1}
    landing.land(
        staged_responses=[
            {**ids, "label": label}
            for label in (*chain, *clique, *transposed, *long_labels)
        ]
    )
    assert_rows_equal(
        jobs.label_alias_groups(spark, landing.folder), expected_alias_groups(landing)
    )


@pytest.fixture(scope="module")
def large_groups(tmp_path_factory):
    """Return a dataset with groups of 100,000 synthetic values, large enough to force the sketches to approximate."""
    rng, start = random.Random(1), utc(2026, 3, 1)
    values = list(enumerate(round(rng.lognormvariate(8, 2), 1) for _ in range(100_000)))
    header = {"form_id": 1, "created_at_utc": start}
    return Dataset(tmp_path_factory.mktemp("large")).land(
        staged_responses=[
            {"form_id": 1, "submission_id": n // 2, "value_text": str(x)}
            for n, x in values
        ],
        staged_submissions=[
            {**header, "loaded_at_utc": start + timedelta(seconds=x)} for _, x in values
        ],
        intake_facts=[
            {"intake_date": start.date(), "weighbridge_net_weight_kg": x}
            for _, x in values
        ],
    )


def test_sketches_stay_within_error_bounds_for_large_groups(spark, large_groups):
    test_approx_field_cardinality(spark, large_groups)
    test_approx_load_delay_quantiles(spark, large_groups)
    test_approx_intake_quantiles(spark, large_groups)


def test_approx_field_cardinality(spark, data):
    rows_by_field = group_by_field(data)
    estimates = collect_rows(jobs.approx_field_cardinality(spark, data.folder))
    assert len(estimates) == len(rows_by_field)
    for estimate in estimates:
        rows = rows_by_field[estimate["form_id"], estimate["label"]]
        assert estimate["response_count"] == len(rows)
        for name, column in (
            ("distinct_values", "value_text"),
            ("distinct_submissions", "submission_id"),
        ):
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(estimate[name] - exact_count) <= 0.05 * exact_count


def assert_quantiles(estimate, values, **probabilities):
    values, rank_tolerance = sorted(values), 0.005 * len(values) + 1
    for name, probability in probabilities.items():
        min_rank = bisect.bisect_left(values, estimate[name]) + 1
        max_rank = bisect.bisect_right(values, estimate[name])
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(values)
            <= max_rank + rank_tolerance
        )


def test_approx_load_delay_quantiles(spark, data):
    required_columns = ("form_id", "created_at_utc", "loaded_at_utc")
    complete_rows = (
        row
        for row in data["staged_submissions"]
        if None not in map(row.get, required_columns)
    )
    rows_by_form = v.groups(complete_rows, "form_id")
    estimates = collect_rows(jobs.approx_load_delay_quantiles(spark, data.folder))
    assert len(estimates) == len(rows_by_form)
    for estimate in estimates:
        delays = [
            (row["loaded_at_utc"] - row["created_at_utc"]).total_seconds()
            for row in rows_by_form[estimate["form_id"]]
        ]
        assert estimate["submission_count"] == len(delays)
        for hours in (6, 24):
            assert estimate[f"over_{hours}_hours"] == sum(
                delay > hours * 3600 for delay in delays
            )
        assert_quantiles(
            estimate, delays, p50_seconds=0.5, p95_seconds=0.95, p99_seconds=0.99
        )


def test_approx_intake_quantiles(spark, data):
    measurements = (
        {
            "month": fact["intake_date"].replace(day=1),
            "measure": measure,
            "value": fact[measure],
        }
        for fact in data["intake_facts"]
        for measure in (
            "weighbridge_net_weight_kg",
            "rotten_damaged_pct",
            "good_quality_brix",
            "good_quality_ph",
        )
        if fact["intake_date"] and fact[measure] is not None
    )
    groups = v.groups(measurements, "month", "measure")
    estimates = collect_rows(jobs.approx_intake_quantiles(spark, data.folder))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        values = [
            measurement["value"]
            for measurement in groups[estimate["intake_month"], estimate["measure"]]
        ]
        exact_stats = {
            "value_count": len(values),
            "min_value": min(values),
            "max_value": max(values),
        }
        assert exact_stats.items() <= estimate.items()
        assert_quantiles(estimate, values, p05=0.05, p50=0.5, p95=0.95)
