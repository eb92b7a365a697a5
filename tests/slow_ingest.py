"""Pure-Python reference implementation of file validation and loading, used to verify the Spark jobs."""

import csv
import io
import math
import re
from datetime import datetime

from shopmood.functions.text import NULL_TOKENS, WHITESPACE
from shopmood.sources.schemas import FEEDS, INTEGER, NUMBER, SCHEMAS, TIME


def get_latest_deliveries(deliveries: list[dict]) -> list[dict]:
    sorted_deliveries = sorted(
        deliveries,
        key=lambda delivery: (delivery["modified_at"], delivery["delivery_id"]),
    )
    return list(
        {delivery["file_name"]: delivery for delivery in sorted_deliveries}.values()
    )


def validate_delivery(delivery: dict) -> tuple[str, list[dict]]:
    """Return a delivery's validation status and, if it is valid, its typed records."""
    if delivery["content"] is None:
        return "unreadable", []
    if delivery["feed"] not in FEEDS:
        return "unknown_feed", []
    content = delivery["content"].removeprefix("\ufeff")
    if not _has_valid_quoting(content):
        return "malformed", []
    rows = [row for row in csv.reader(io.StringIO(content, newline="")) if row]
    if any(len(row) > len(rows[0]) for row in rows):
        return "malformed", []
    if len(rows) < 2:
        return "empty", []
    header = [name.lower() for name in rows[0]]
    schema = SCHEMAS[delivery["feed"]]
    if set(schema.names) - set(header):
        return "missing_column", []
    padded_rows = [row + [""] * len(header) for row in rows[1:]]
    return "ok", [
        {f.name: parse_value(row[header.index(f.name)], f.dataType) for f in schema}
        for row in padded_rows
    ]


def get_stored_records(deliveries: list[dict], feed: str) -> list[dict]:
    records = [
        record
        for delivery in get_latest_deliveries(deliveries)
        if delivery["feed"] == feed
        for record in validate_delivery(delivery)[1]
    ]
    return [record for record in records if record["order_id"] is not None]


def parse_value(text: str | None, data_type):
    if text is None or text in NULL_TOKENS:
        return None
    trimmed = text.strip(WHITESPACE)
    if data_type == INTEGER:
        return (
            int(trimmed)
            if re.fullmatch(r"-?[0-9]+", trimmed) and -(2**63) <= int(trimmed) < 2**63
            else None
        )
    if data_type == NUMBER:
        return (
            float(trimmed)
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", trimmed)
            and math.isfinite(float(trimmed))
            else None
        )
    if data_type == TIME:
        try:
            timestamp = datetime.fromisoformat(trimmed)
        except ValueError:
            return None
        return (
            timestamp
            if trimmed in (str(timestamp)[:19], str(timestamp.date()))
            else None
        )
    return text


def _has_valid_quoting(content: str) -> bool:
    state = "start"
    for character in content:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
        elif character in ",\r\n":
            state = "start"
        elif character == '"':
            if state == "plain":
                return False
            state = "quoted"
        elif state == "closed":
            return False
        else:
            state = "plain"
    return state != "quoted"
