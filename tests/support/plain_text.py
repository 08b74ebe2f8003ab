"""Pure-Python reference implementation of text normalization and CSV export parsing, used to verify the jobs."""

import csv
import math
import re
from collections import Counter
from fractions import Fraction

from lapwise.domain import RACE_KEY
from lapwise.sources.exports import MISSING_TOKENS, RESULT_COLUMNS, SPLIT_COLUMNS
from tests.support.tables import read_rows

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def squeeze(text: str) -> str:
    return "".join(text.split())


def number(text: str | None) -> float | None:
    if text is None or set(text.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_int(text: str | None) -> int | None:
    value = number(text)
    return (
        int(value)
        if value is not None and value.is_integer() and -(2**31) <= value < 2**31
        else None
    )


def parse_event_instance(title: str) -> int:
    return next((instance for instance in (1, 2) if f"({instance})" in title), -1)


def normalize_duration(text: str | None) -> str | None:
    match = (
        text
        and "." in text
        and re.match(r"(-?\d+) days?, (\d+):(\d+):(\d+(?:\.\d+)?)", text, re.ASCII)
    )
    if not match:
        return text
    millis = round(
        1000
        * sum(
            Fraction(part) * unit
            for part, unit in zip(match.groups(), (86400, 3600, 60, 1))
        )
    )
    return f"{'-' * (millis < 0)}{abs(millis) // 1000}.{abs(millis) % 1000:03d}"


class ReferenceExports:
    def __init__(self, data_dir: str):
        self.files = read_rows(data_dir, "export_files")
        self.aliases = {
            row["raw_title"]: row["event"]
            for row in read_rows(data_dir, "event_aliases")
        }
        self.lines = [line for file in self.files for line in self._lines(file)]

    @staticmethod
    def _lines(file: dict):
        metadata = {"file_id": file["file_id"], "kind": file["kind"]}
        if not file["csv_text"]:
            yield {**metadata, "line_no": 0, "reason": "empty_file", "line": None}
            return
        header, *lines = re.split(
            r"\r?\n", file["csv_text"].removeprefix(BYTE_ORDER_MARK)
        )
        column_names = next(csv.reader([header])) or [""]
        for line_no, line in enumerate(lines, 2):
            values = next(csv.reader([line]))
            fields = {
                name: None if value in MISSING_TOKENS else value
                for name, value in zip(column_names, values)
            }
            key = [
                *map(fields.get, ("season", "competition", "event", "round")),
                parse_int(fields.get("race")),
            ]
            checks = {
                "repeated_header": line == header,
                "open_quote": line.count('"') % 2,
                "field_count": len(values) != len(column_names),
                "bad_key": None in key,
            }
            reason = next((check for check, failed in checks.items() if failed), None)
            if line:
                yield {
                    **metadata,
                    "line_no": line_no,
                    "reason": reason,
                    "line": line,
                    "fields": fields,
                }

    def rejected(self, kind: str | None = None) -> list[dict]:
        lines = [
            line
            for line in self.lines
            if line["reason"] and kind in (None, line["kind"])
        ]
        return [
            {
                column: line[column]
                for column in ("file_id", "line_no", "reason", "line")
            }
            for line in lines
        ]

    def accepted(self, kind: str):
        """Yield each valid line's fields keyed by header, along with its source location and normalized race key."""
        for line in (
            line for line in self.lines if not line["reason"] and line["kind"] == kind
        ):
            fields = line["fields"]
            yield fields, {
                "file_id": line["file_id"],
                "line_no": line["line_no"],
                **{
                    column: fields.get(column)
                    for column in ("season", "competition", "gender", "round")
                },
                "event": self.aliases.get(fields["event"], fields["event"]),
                "instance_of_event_in_competition": parse_event_instance(
                    fields["event"]
                ),
                "race": parse_int(fields["race"]),
            }

    def results(self) -> list[dict]:
        rows = [
            {
                **key,
                **{
                    column: fields.get(header)
                    for column, header in RESULT_COLUMNS.items()
                },
            }
            for fields, key in self.accepted("results")
        ]
        return [
            {
                **row,
                "start_pos": parse_int(row["start_pos"]),
                "results": normalize_duration(row["results"]),
            }
            for row in rows
        ]

    def splits(self) -> list[dict]:
        rows, lap_counts = [], Counter()
        for fields, key in self.accepted("splits"):
            race_key = tuple(key[column] for column in ("file_id", *RACE_KEY))
            lap_counts[race_key] += 1
            cells = {
                column: fields.get(header) for column, header in SPLIT_COLUMNS.items()
            }
            times = {
                column: normalize_duration(text)
                for column, text in cells.items()
                if column.endswith("_time")
            }
            rows.append({**key, "lap": lap_counts[race_key], **cells, **times})
        return rows
