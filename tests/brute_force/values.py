"""Reference helpers for parsing text, numbers, dates, times and JSON, and for nulls-first ordering."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)

DAY_FIRST_FORMATS = "Y-m-d d/m/Y d-m-Y Y/m/d"
MONTH_FIRST_FORMATS = "Y-m-d m/d/Y d/m/Y d-m-Y Y/m/d"
MONTH_FIRST_OR_ISO_FORMATS = "m/d/Y Y-m-d"


def trim(value):
    return (value or "").strip(WHITE_SPACE)


def remove_commas(value):
    return (value or "").replace(",", "")


def double(value):
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trim(value)):
        return None if math.isinf(float(trim(value))) else float(trim(value))
    return None


def decimal(value):
    if double(value) is None or abs(double(value)) > 1e13:
        return None
    number = Decimal(trim(value)).quantize(Decimal("0.000001"), ROUND_HALF_UP) + 0
    return number if abs(number) < 10**12 else None


def day(value, patterns):
    for pattern in patterns.split():
        tokens = trim(value).split(pattern[1])
        if len(tokens) != 3 or not all(
            token.isascii() and token.isdigit() for token in tokens
        ):
            continue
        parts = dict(zip(pattern[::2], tokens, strict=True))
        if len(parts["Y"]) == 4 and len(parts["m"]) <= 2 and len(parts["d"]) <= 2:
            try:
                return date(*(int(parts[name]) for name in "Ymd"))
            except ValueError:
                pass
    return None


def clock(value, am_pm=True):
    match = re.fullmatch(
        rf"(?ai)(\d\d?):(\d\d?)(?::(\d\d?)|[{WHITE_SPACE}]+([ap])m)?", trim(value)
    )
    if not match:
        return None
    hour, minute, second = (int(part or 0) for part in match.groups()[:3])
    if match[4]:
        if not (am_pm and 1 <= hour <= 12):
            return None
        hour = hour % 12 + 12 * (match[4] in "pP")
    return (
        f"{hour:02}:{minute:02}:{second:02}"
        if hour < 24 and minute < 60 and second < 60
        else None
    )


def instant(value):
    trimmed = trim(text(value))
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?",
        trimmed,
        re.ASCII,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(trimmed)
    except ValueError:
        return None
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def parse_json(body, default=None):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return default


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_id(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def array(value):
    return value if isinstance(value, list) else []


def parse_json_objects(elements):
    """Return the objects in a JSON array, including string-encoded ones, keyed by 1-based position."""
    decoded = (
        parse_json(element) if isinstance(element, str) else element
        for element in array(elements)
    )
    return {
        position: item
        for position, item in enumerate(decoded, start=1)
        if isinstance(item, dict)
    }


def first_not_null(*candidates):
    return next((candidate for candidate in candidates if candidate is not None), None)


def latest(timestamps):
    return max(filter(None, timestamps), default=None)


def sort_key(*columns):
    """Return a key function that sorts rows by the given columns, nulls first."""
    return lambda row: [(row[name] is not None, row[name]) for name in columns]


def groups(rows, *columns):
    grouped = defaultdict(list)
    for row in rows:
        grouped[
            (
                row[columns[0]]
                if len(columns) == 1
                else tuple(row[name] for name in columns)
            )
        ].append(row)
    return grouped


def max_row_per_key(rows, key, *order_by):
    """Group rows by the ``key`` column and return each group's maximum row according to ``order_by``."""
    return {
        value: max(group, key=sort_key(*order_by))
        for value, group in groups(rows, key).items()
    }
