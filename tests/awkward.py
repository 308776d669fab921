"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed JSON and corrupt logs. IDs, timestamps and labels
are drawn from small pools, so ties, duplicates and key collisions across tables are common.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import utc

MISSING = object()
START_URL = "https://forms.example/forms/"
WATERMARK = utc(2026, 3, 15, 6, 0, 0, 500_000)

REGISTRY = [
    (1, "Intake", "intake_etl", True),
    (1, "Intake", "intake_etl", True),
    (1, "Intake", "INTAKE_ETL", True),
    (2, "Intake", "intake_etl", None),
    (2, "Lab", "intake_etl", True),
    (3, "DrumFill", "drum_fill_etl", True),
    (3, "DrumFill", "drum_fill_etl", False),
    (4, "DrumFill", None, True),
    (4, "Packing", "drum_fill_etl", True),
    (5, "ShiftReport", "shift_report_etl", True),
    (6, None, "lab_etl", True),
    (8, "Lab", "retired_etl", False),
]
FORMS = [1, 1, 2, 3, 3, 4, 5, 5, 6, 7]
# Skewed submission IDs that account for a large share of the staged responses.
ACTIVE_DAYS = [3, 10, 13, 16, 24]
LABELS = {
    "intake": "Intake Date|Intake Time|Load Number|Grower Name|Farm Name|Net Weight|Rotten Weight|Rotten Percent|Brix"
    "|pH|Total Value|Unit Price",
    "drum": "Series Number|Seies Number|Start Date|Shift Time|Shift Start Time|Shift Supervisor|Quality Assistant"
    "|Drum Fillers|Drum Number|Barcode|Drum Type|Foil Bag Batch Number|Product Batch Number|Filling Time"
    "|Lid Seal Good/Bad|Packaging weight|Content Weight|Gross Weight|Comment",
    "shift": "Report Date|Report Date|Fruit Processed|Paste Produced|Broken Bins|Downtime Minutes|Stop Reason"
    "|Start Time|End Time",
}
NUMBERS = (
    "12| 7.25\t|+7|.5|-3.|1e3|1,234.5|12,5|0.0000005|-0.0000005|999999999999.9999995"
    "|1e999|0e99|1e-9999|1d|nan|1_000|\u0661\u0662"
)
DATES = "03/04/2026|3/14/2026|14/3/2026|2026-03-14|\u00a02026-3-9\n|4-3-2026|2026/03/02|31/02/2026|26-01-05|0000-01-01"
TIMES = "9:05|09:5:7|9:05 pm|12:30\u00a0 AM|12:00 PM| 23:59:59|9:05pm|24:00|0:30 PM|1:02:03 PM|7:60"
TEXTS = [
    None,
    "",
    " ",
    "\u2003",
    "ripe",
    " Bad\n",
    "bad",
    "Ünï 🍅",
    "true",
    "[]",
    "0",
    "a,b",
]
TIMESTAMPS = [
    *(
        "2026-03-15T00:00:00Z",
        "2026-03-15T00:00:00.25Z",
        "2026-03-15T02:00:01+02:00",
        " 2026-03-16 10:00:00\n",
    ),
    *(
        "2026-03-17",
        "2026-03-18T01:00:00.123456789-05:30",
        "2026-03-17T23:00:00Z",
        "2026-03-14T23:59:59Z",
    ),
    *(
        "2025-01-01T00:00:00Z",
        "2025-07-01T23:59:59Z",
        "2025-07-01T23:59:59.5Z",
        "2024-12-31T23:00:00-02:00",
    ),
    *(
        "2026",
        "2026-02-30T00:00:00Z",
        "2026-03-16T10:00Z",
        "2026-03-16T25:00:00Z",
        "soon",
        None,
        20260316,
        MISSING,
    ),
]
INVALID_IDS = [None, 0, "7", 7.5, 7.0, True, [7], 2**70, MISSING]
FLAGS = [True, True, False, None, 0, 1, 0.0, "", "no", "false", [], {}, [0], MISSING]
NON_OBJECTS = [None, 7, "withheld", "null", "[1]", '{"id": 1} and more', [], True]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '{"id": 1, "data": [',
    "404 Not Found",
    '{"id": 1}}',
    "[] []",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self):
        registry_columns = ("form_id", "process_area", "etl_process_name", "is_active")
        watermarks = {
            "intake_etl": WATERMARK,
            "drum_fill_etl": WATERMARK,
            "lab_etl": None,
            "retired_etl": WATERMARK,
        }
        return {
            "submission_pages": self.repeated(
                page for listing_id in range(45) for page in self.listing(listing_id)
            ),
            "submission_details": self.repeated(map(self.detail, range(260))),
            "catalog_pages": self.repeated(
                page for crawl_id in range(25) for page in self.crawl(crawl_id)
            ),
            "form_registry": [
                dict(zip(registry_columns, row, strict=True)) for row in REGISTRY
            ],
            "process_control": [
                {
                    "process_name": name,
                    "last_created_after_utc": watermark,
                    "updated_at_utc": WATERMARK,
                }
                for name, watermark in watermarks.items()
            ],
            "staged_submissions": [
                self.staged_header(sub_id)
                for sub_id in {*self.sample(range(150), 80), *ACTIVE_DAYS}
            ],
            "staged_responses": self.repeated(
                self.staged_response() for _ in range(2500)
            ),
            "staged_drums": [
                self.drum(sub_id, key)
                for sub_id in range(0, 150, 3)
                for key in ("1", "9")
            ],
            "intake_facts": self.repeated(self.load() for _ in range(200)),
            "report_rows": [
                self.report_row(report_id, row_no)
                for report_id in range(8)
                for row_no in self.row_numbers()
            ],
            "run_events": self.repeated(map(self.event, range(120))),
            "run_log_files": [self.log(run_id) for run_id in range(80)],
        }

    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, alternatives, rate=0.15):
        return self.choice(alternatives) if self.random() < rate else default

    def repeated(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def moment(self):
        return utc(2026, 3, 15, 21) + timedelta(hours=3 * self.randrange(24))

    def json_object(self, **fields):
        return {key: value for key, value in fields.items() if value is not MISSING}

    def element(self, item, error_rate=0.05):
        return self.mostly(
            self.mostly(item, [json.dumps(item)]), NON_OBJECTS, error_rate
        )

    def answer(self, payload, error_rate):
        return {
            "fetched_at_utc": self.moment(),
            "http_status": self.mostly(200, [None, 404, 500], error_rate),
            "body": self.mostly(
                json.dumps(payload, indent=self.pick(None, 1)),
                MALFORMED_BODIES,
                error_rate,
            ),
        }

    def header(self, submission_id, form_id):
        return self.json_object(
            id=self.mostly(submission_id, INVALID_IDS, 0.08),
            form_id=self.mostly(form_id, INVALID_IDS, 0.08),
            submission_number=self.pick("007", 12, None, " 9", MISSING),
            submission_name=self.pick(*TEXTS, ["mud"], False),
            created_at=self.mostly(TIMESTAMPS[submission_id // 3 % 12], TIMESTAMPS),
            revision=self.choice(FLAGS),
            status=self.pick("completed", "rejected", None, "", MISSING),
            client_guid=self.pick("a-1", None),
            revised_at=self.choice(TIMESTAMPS),
            department_id=self.mostly(7, INVALID_IDS, 0.5),
            user_id=self.mostly(8, INVALID_IDS, 0.5),
        )

    def listing(self, listing_id):
        form_id = FORMS[listing_id % 10]
        match_counts = self.pick(
            [4],
            [101, 4],
            [101, 101, 4],
            [0, 4, 0, 0, 101],
            [4, 0, 0, 4],
            [0, 0, 4, 0, 4],
        )
        for page_no, match_count in enumerate(match_counts, start=1):
            page_size = self.mostly(100, [0, 3, 20, 99, 101], 0.2)
            submission_ids = [
                self.submission_of(form_id, same=index < match_count)
                for index in range(page_size)
            ]
            entries = [
                self.element(self.header(sub_id, FORMS[sub_id % 10]))
                for sub_id in submission_ids
            ]
            if match_count > page_size:
                entries = [
                    {**self.header(sub_id, form_id), "form_id": form_id}
                    for sub_id in submission_ids
                ]
            payload = self.mostly(
                self.pick(entries, {"data": entries, "items": [{"id": 1}]}),
                [
                    {"items": entries},
                    {"items": [], "submissions": entries},
                    {"data": None, "items": entries},
                    {},
                ],
            )
            if self.random() < 0.95:
                page = {"listing_id": listing_id, "page_no": page_no}
                yield {
                    **page,
                    "requested_form_id": self.mostly(form_id, FORMS, 0.05),
                    **self.answer(payload, 0.04),
                }

    def submission_of(self, form_id, same):
        return self.choice(
            [sub_id for sub_id in range(150) if (FORMS[sub_id % 10] == form_id) == same]
        )

    def field(self, form_id):
        label = self.choice(
            LABELS[{3: "drum", 4: "drum", 5: "shift"}.get(form_id, "intake")].split("|")
        )
        value_pool = (
            DATES if "Date" in label else TIMES if label.endswith(" Time") else NUMBERS
        )
        long_label = "é" * self.pick(500, 501, 1001)
        variants = [
            f" {label}\u00a0",
            label.lower(),
            label[1:],
            f"{label}🍅",
            None,
            "",
            long_label,
        ]
        return self.mostly(label, variants), self.mostly(
            self.choice(value_pool.split("|")), TEXTS
        )

    def response(self, form_id):
        label, text = self.field(form_id)
        return self.json_object(
            id=self.mostly(self.randrange(1, 2500), INVALID_IDS, 0.02),
            entry_id=self.mostly(5, INVALID_IDS),
            type=self.pick(
                "Decimal",
                "Decimal",
                "Calculation",
                "Date",
                "Time",
                "decimal",
                None,
                "t" * 256,
            ),
            field_type=self.mostly(MISSING, ["Date", *FLAGS]),
            label=label,
            export_label=self.pick(None, "name", 5, "x" * 501),
            displayed=self.choice(FLAGS),
            value=self.mostly(
                text, [12, 12.5, 12.0, True, ["mud", "é"], {"kb": 1}, [], MISSING]
            ),
            value_text=self.mostly(MISSING, [None, "", "5", ["x"], 0]),
            multi_key=self.pick(None, None, MISSING, 1, "1", " 1", "2", "", " "),
            key=self.mostly(MISSING, [None, "k" * 201, 3]),
            field_key=self.mostly(MISSING, [None, "4"]),
            value_numeric=self.mostly(
                MISSING, [None, 3, "1,000", {"unit": "kg"}, True], 0.1
            ),
            value_date=self.mostly(MISSING, [None, "2026-3-1", "01/03/2026", []], 0.1),
            value_time=self.mostly(MISSING, [None, "1:02 pm", "late", {}], 0.1),
        )

    def detail(self, fetch_id):
        sub_id = self.randrange(150)
        form_id = self.mostly(FORMS[sub_id % 10], FORMS)
        responses = [
            self.element(self.response(form_id), 0.01)
            for _ in range(self.mostly(self.randrange(16), [40]))
        ]
        sections = self.pick(
            [{"name": "a", "responses": [1, {}]}, 2],
            [7],
            [{"responses": None}],
            [],
            None,
            "x",
        )
        payload = self.json_object(
            **self.header(sub_id, form_id),
            responses=self.mostly(responses, [None, MISSING, {}, "[]"], 0.08),
            repeatable_sections=self.mostly(MISSING, [sections], 0.3),
        )
        return {
            "fetch_id": fetch_id,
            "submission_id": sub_id,
            **self.answer(self.mostly(payload, [[]], 0.02), 0.08),
        }

    def crawl(self, crawl_id):
        urls = [
            START_URL,
            *(
                f"{START_URL}?cursor={cursor}"
                for cursor in self.sample(range(99), self.randrange(9))
            ),
        ]
        last_link = self.pick(None, "", MISSING, "gone", self.choice(urls))
        for url, next_url in zip(urls, [*urls[1:], last_link], strict=True):
            forms = [
                self.element(self.catalog_form()) for _ in range(self.randrange(12))
            ]
            link = self.mostly(next_url, urls, 0.05)
            payload = self.mostly(
                self.json_object(results=self.mostly(forms, [None], 0.1), next=link),
                [forms],
                0.05,
            )
            if self.random() < 0.95:
                yield {"crawl_id": crawl_id, "url": url, **self.answer(payload, 0.03)}

    def catalog_form(self):
        return self.json_object(
            id=self.mostly(self.randrange(1, 30), INVALID_IDS),
            name=self.pick(
                "DRUM refill",
                'Tomato, "red"',
                " a\\b ",
                "two\r\nlines",
                "a\rb",
                "Intake 🍅",
                "",
                None,
            ),
            status=self.pick("published", None, MISSING),
            updated_at=self.pick(
                "2026-03-01", "2026-03-01", "2025", "", None, "\uffff", "🍅"
            ),
        )

    def staged_header(self, submission_id):
        return {
            "submission_id": submission_id,
            "form_id": self.mostly(FORMS[submission_id % 10], [None, 9]),
            "client_guid": self.pick("kept", None),
            "submission_number": self.pick("1", None),
            "created_at_utc": self.pick(
                None,
                WATERMARK,
                utc(2025, 3, 1),
                utc(2026, 3, 10 + submission_id % 7, 1, 2, 3, 4),
            ),
            "revision": self.pick(True, False, None),
            "raw_json": self.pick('{"id": 1}', None),
            "loaded_at_utc": self.pick(None, self.moment()),
        }

    def staged_response(self):
        submission_id = self.mostly(self.randrange(100), ACTIVE_DAYS, 0.4)
        label, text = self.field(FORMS[submission_id % 10])
        multi_keys = (
            ["1", "2", "10", "02", "9" * 40]
            if submission_id % 3
            else ["1", " 1", "b", "", " ", "2\n"]
        )
        return {
            "response_id": self.randrange(1, 1800),
            "submission_id": submission_id,
            "form_id": self.mostly(FORMS[submission_id % 10], FORMS, 0.05),
            "field_type": self.pick(
                "Decimal", "Calculation", "Date", "Time", "Text", None
            ),
            "label": label,
            "value_text": text,
            "value_numeric": self.mostly(
                None,
                [Decimal("123.000000"), Decimal("-0.500000"), Decimal("0.000000")],
                0.3,
            ),
            "multi_key": self.mostly(None, multi_keys, 0.45),
            "response_ordinal": self.pick(None, 1, 2),
            "loaded_at_utc": self.pick(None, WATERMARK, utc(2026, 2, 1)),
        }

    def day(self):
        days = (
            date(2025, 12, 29),
            date(2026, 1, 1),
            date(2026, 3, 1),
            date(2026, 3, 8),
            date(2026, 3, 9),
        )
        return self.pick(None, *days, date(2026, 3, 14), date(2026, 3, 15))

    def drum(self, submission_id, multi_key):
        return {
            "submission_id": submission_id,
            "multi_key": multi_key,
            "form_id": 3,
            "start_date": self.day(),
            "shift_time": self.pick("Day", " DAY\t", "Night", " ", None),
            "drum_fillers": self.pick("Ana, Bo", "Cy", " , ", None),
            "lid_seal_status": self.choice(TEXTS),
            "content_weight": self.pick(None, 230.125, 0.0, 241.5),
            "packaging_weight": self.pick(None, 8.0, 19.875),
            "gross_weight": self.pick(None, 250.0),
            "barcode": self.pick(
                None,
                " ",
                f"dr{submission_id}",
                f" DR{submission_id}",
                f"DR{submission_id}-{multi_key}",
            ),
        }

    def load(self):
        return {
            "submission_id": self.randrange(60),
            "submission_number": self.pick(None, "", "10", "9"),
            "intake_date": self.day(),
            "grower_name": self.pick(None, " ", "Émile", " émile\n", "Emile", "Zoë"),
            "weighbridge_net_weight_kg": self.pick(None, 0.0, -500.0, 812.5, 1000.125),
            "rotten_damaged_weight_kg": self.pick(None, 0.0, 40.125, 300.0),
            "rotten_damaged_pct": self.pick(None, 0.0, 9.99, 10.0),
            "good_quality_brix": self.pick(None, 11.99, 12.0, 14.25, 13.0),
            "good_quality_ph": self.pick(None, 4.2),
            "usd_total_value": self.pick(None, 0.0, 100.5, -20.0, 1234.5),
            "price_per_kg": self.pick(None, 0.12),
        }

    def row_numbers(self):
        return self.sample(
            [-40_000, -1, *range(25), 16_383, 16_384, 90_000, 2**31 - 1], 22
        )

    def report_row(self, report_id, row_no):
        metrics = "% Good|% GOOD| % good|Total Losses|Conversion Ratio|Broken Bins|Total Value|Operations Value"
        cells = [
            *NUMBERS.split("|"),
            *TEXTS,
            "90",
            "0.2",
            "3",
            "5000",
            "5000.01",
            "-1234.5",
            "4.125",
            "2.675",
            "1e23",
        ]
        return {
            "report_id": report_id,
            "row_no": row_no,
            "report_date": date(2026, 3, 14),
            "section_name": self.pick(None, "", "", " ", "Intake", "Intake", "intake"),
            "metric": self.pick(
                *metrics.split("|"),
                "Line Efficiency",
                "Weight efficiency",
                None,
                "",
                "\t",
            ),
            **{
                f"{period}_value": self.choice(cells)
                for period in ("day", "wtd", "mtd", "ytd")
            },
        }

    def event(self, event_id):
        return {
            "event_id": event_id,
            "run_id": self.randrange(60),
            "process_name": self.pick("intake_etl", "lab_etl", "shift_report_etl"),
            "event_at_utc": utc(2026, 2, 28, 23, 59, 59)
            + timedelta(seconds=self.pick(0, 0.5, 1, 4000)),
            "status": self.pick(
                "RUNNING", "RUNNING", "RUNNING", "SUCCESS", "FAILED", "running"
            ),
            "submissions_inserted": self.pick(None, 3),
            "responses_updated": self.pick(None, 40),
            "error_message": self.pick(None, "", " ", "🍅" * 4001),
        }

    def log(self, run_id):
        timestamps = [
            *(
                "14/03/2026  4:05:01.23",
                "14/3/2026 9:20:31 ",
                "1/3/2026\t0:0:0.",
                "14/03/2026 04:05:02",
            )
            * 3,
            *(
                "",
                " ",
                "31/02/2026 1:02:03",
                "14/03/2026 4:05",
                "14/03/2026 4:05:01 .2",
                "14/03/2026 24:00:00",
            ),
        ]
        markers = (
            *(f"START_TIME={self.choice(timestamps)}" for _ in range(2)),
            *(
                "Running Intake ETL",
                "ETL completed successfully",
                "Running Drum Fill ETL",
                "LOAD SUMMARY",
            ),
            *(
                "Running Shift Report ETL",
                "ETL completed successfully",
                "Sending Daily Report 🍅",
            ),
            *(
                "Email sent successfully",
                "Completed successfully",
                f"END_TIME={self.choice(timestamps)}",
            ),
        )
        lines = [
            line for line in markers * self.pick(0, 1, 1, 1, 2) if self.random() < 0.8
        ]
        lines += self.choices(
            ["", " \u00a0", "0 FAILED", "failed", " last\u2028words "],
            k=self.randrange(3),
        )
        return {
            "file_path": self.pick("", "logs/a.log/")
            + f"run{run_id}"
            + self.pick(".log", ".log", ".LOG", ".log.txt"),
            "modified_at_utc": self.pick(
                utc(2026, 2, 28, 23, 59), utc(2026, 3, 1), utc(2026, 3, 15)
            ),
            "log_text": self.pick("\n", "\r\n", "\r").join(lines),
        }
