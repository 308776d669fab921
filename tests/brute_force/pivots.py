"""Reference pivots from long-format responses to wide rows."""

from tests.brute_force import loads
from tests.brute_force import values as v


def _select_top_response(responses, labels, order_by):
    candidates = [row for row in responses if v.trim(row["label"]) in labels]
    return max(
        candidates,
        key=v.sort_key(*order_by),
        default={"value_text": None, "value_numeric": None},
    )


def _labels_to_columns(labels, get_value):
    return {
        label.lower().replace(" ", "_"): get_value(label)
        for label in labels.split(", ")
    }


def filter_by_process_area(data, table, area):
    form_ids = loads.forms(data, process_area=area)
    return [row for row in data[table] if row["form_id"] in form_ids]


def pivot_shift_fields(responses):
    ungrouped = [row for row in responses if not v.trim(row["multi_key"])]

    def get_text(*labels):
        return (
            v.trim(
                _select_top_response(
                    ungrouped, labels, ("multi_key", "response_id", "value_text")
                )["value_text"]
            )
            or None
        )

    return {
        **_labels_to_columns(
            "Shift Time, Shift Supervisor, Quality Assistant, Drum Fillers", get_text
        ),
        "series_number": get_text("Series Number", "Seies Number"),
        "start_date": v.day(get_text("Start Date"), "m/d/Y"),
        "shift_start_time": v.clock(get_text("Shift Start Time")),
    }


def _pivot_drum_fields(responses):
    def get_value(label, column="value_text"):
        return _select_top_response(
            responses,
            [label],
            ("multi_key", "response_id", "value_text", "value_numeric"),
        )[column]

    def get_text(label):
        return v.trim(get_value(label)) or None

    def get_numeric_or_text(label):
        numeric_value = get_value(label, "value_numeric")
        return get_text(label) if numeric_value is None else f"{numeric_value:.6f}"

    numeric_labels = "Drum Number, Packaging weight, Content Weight, Gross Weight"
    return {
        **_labels_to_columns(
            numeric_labels, lambda label: v.double(get_numeric_or_text(label))
        ),
        **_labels_to_columns("Barcode, Drum Type, Product Batch Number", get_text),
        "foil_bag_batch_number": get_numeric_or_text("Foil Bag Batch Number"),
        "filling_time": v.clock(get_value("Filling Time")),
        "lid_seal_status": get_text("Lid Seal Good/Bad"),
        "comment_text": get_text("Comment"),
    }


def drums(headers, responses):
    responses_by_submission = v.groups(responses, "submission_id", "form_id")
    for header in headers:
        answers = responses_by_submission[header["submission_id"], header["form_id"]]
        shift_fields = pivot_shift_fields(answers)
        for key, drum_rows in v.groups(
            ({**row, "key": v.trim(row["multi_key"])} for row in answers), "key"
        ).items():
            if key:
                yield {
                    **header,
                    **shift_fields,
                    **_pivot_drum_fields(drum_rows),
                    "multi_key": key,
                }


def get_latest_answers(responses):
    sorted_responses = sorted(responses, key=v.sort_key("response_id", "value_text"))
    return {
        (v.trim(row["multi_key"]), v.trim(row["label"])): row["value_text"]
        for row in sorted_responses
    }


def _pivot_intake_fields(answers):
    numeric_labels = {
        "weighbridge_net_weight_kg": "Net Weight",
        "rotten_damaged_weight_kg": "Rotten Weight",
        "rotten_damaged_pct": "Rotten Percent",
        "good_quality_brix": "Brix",
        "good_quality_ph": "pH",
        "usd_total_value": "Total Value",
        "price_per_kg": "Unit Price",
    }
    return {
        **{
            name: v.double(v.remove_commas(answers.get(("", label))))
            for name, label in numeric_labels.items()
        },
        **_labels_to_columns(
            "Load Number, Grower Name, Farm Name",
            lambda label: v.trim(answers.get(("", label))) or None,
        ),
        "intake_date": v.day(answers.get(("", "Intake Date")), v.DAY_FIRST_FORMATS),
        "intake_time": v.clock(answers.get(("", "Intake Time"))),
    }


def intake_facts(data):
    responses_by_submission = v.groups(data["staged_responses"], "submission_id")
    headers = filter_by_process_area(data, "staged_submissions", "Intake")
    return [
        {
            **header,
            **_pivot_intake_fields(
                get_latest_answers(responses_by_submission[header["submission_id"]])
            ),
        }
        for header in headers
    ]


def _pivot_shift_report(answers):
    def sum_values(target_label):
        return sum(
            v.decimal(v.remove_commas(text)) or 0
            for (_, label), text in answers.items()
            if label == target_label
        )

    return {
        **_labels_to_columns(
            "Fruit Processed, Paste Produced, Broken Bins, Downtime Minutes", sum_values
        ),
        **_labels_to_columns(
            "Start Time, End Time", lambda label: v.clock(answers.get(("", label)))
        ),
        "report_date": v.day(answers.get(("", "Report Date")), v.MONTH_FIRST_FORMATS),
    }


def shift_reports(data):
    responses_by_submission = v.groups(
        filter_by_process_area(data, "staged_responses", "ShiftReport"), "submission_id"
    )
    return [
        {
            "submission_id": submission_id,
            **_pivot_shift_report(get_latest_answers(rows)),
        }
        for submission_id, rows in responses_by_submission.items()
    ]
