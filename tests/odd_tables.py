"""The smallest dataset extended with hot keys, nulls and edge cases. The corrupted rows are synthetic test data."""

import csv
import hashlib
import io
import math
from datetime import timedelta
from itertools import count, cycle
from pathlib import Path

from aftercare.operators.forms import FORM_FIELDS
from aftercare.schema import ENCOUNTER_COLUMNS, TEXT_COLUMNS
from tests.support import FIRST_DAY, encounter, make_form, timestamp_at_minute

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
EDGE_CASE_NUMBERS = (
    "007",
    "0",
    "999999999",
    "1000000000",
    "1001",
    "3\n",
    " 3",
    "+3",
    "-1",
    "3.0",
    "\N{THAI DIGIT SIX}",
)
EDGE_CASE_CODES = (
    "785.4",
    "785.0",
    "459.5",
    " 250.1",
    "2501",
    "0250",
    " ? ",
    "",
    "428.",
    ".5",
    "4e2",
    "139.9",
    " 428 ",
    "V",
)
EDGE_CASE_TEXTS = (
    "",
    " ",
    "Ü",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "it's",
    'say "a, b"',
    "back\\slash",
    "x" * 3000,
)


def to_csv_text(
    columns: list[str], records: list[dict], line_terminator: str = "\n"
) -> str:
    """Serialize the records as CSV text with a header row."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def make_manifest_line(path: str, content: bytes) -> str:
    """Return a manifest line with the file's SHA-256 checksum and path."""
    return f"{hashlib.sha256(content).hexdigest()}  {path}"


def entries(**values: object) -> list[dict]:
    """Build the key-value entries for a run's parameters, metrics or tags."""
    return [{"entry_key": key, "entry_value": value} for key, value in values.items()]


def _make_encounters() -> list[dict]:
    ids = count(1)
    return [
        *[encounter(next(ids), 7, readmitted="<30", payer_code="LATE")] * 1000,
        encounter(next(ids), **dict.fromkeys(TEXT_COLUMNS)),
        encounter(next(ids), **dict.fromkeys(TEXT_COLUMNS, "?")),
        *[encounter(next(ids), **{name: None}) for name in TEXT_COLUMNS],
        *[
            encounter(next(ids), 7, number_inpatient=text, num_medications=text)
            for text in EDGE_CASE_NUMBERS
        ],
        *[encounter(next(ids), diag_1=code, diag_3=code) for code in EDGE_CASE_CODES],
        *[encounter(next(ids), medical_specialty=text) for text in EDGE_CASE_TEXTS],
        *[
            encounter(next(ids), discharge_disposition_id=code)
            for code in ("011", " 13", "13", "21")
        ],
    ]


def _make_extracts() -> dict[str, str]:
    columns = list(ENCOUNTER_COLUMNS)
    valid_rows = [
        encounter(900 + i, medical_specialty=text, race="?")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    bad_rows = [
        encounter(950, num_procedures=text)
        for text in EDGE_CASE_NUMBERS
        if "\n" not in text
    ]
    bad_rows += [encounter(10**18), encounter(951, a1cresult="?"), encounter("?", 1)]
    return {
        "odd/sound.csv": to_csv_text(
            columns, [*valid_rows, encounter(1), encounter(900, gender="last line")]
        ),
        "odd/marked.csv": BYTE_ORDER_MARK
        + "\r\n\r\n"
        + to_csv_text(columns[::-1], valid_rows, "\r\n\r\n").rstrip(),
        "odd/bad  ñ.csv": to_csv_text(columns, bad_rows)
        + " \n1,2\n"
        + "," * 50
        + "\n"
        + "," * 49,
        "odd/twice.csv": to_csv_text([*columns[:-1], "race"], valid_rows),
        "odd/header.csv": to_csv_text(columns, []),
        "odd/blank.csv": BYTE_ORDER_MARK + "\n\r\n",
        "odd/upper.CSV": to_csv_text(columns, valid_rows),
        ".odd/shown.csv": to_csv_text(columns, [encounter(960)] * 2500),
        "odd/.hidden.csv": to_csv_text(columns, valid_rows),
        "empty.csv": "",
        "\N{GRINNING FACE}.txt": "a",
        "\N{FULLWIDTH TILDE}.txt": "a",
    }


def _make_forms() -> list[dict]:
    ids = count(1)
    return [
        *[make_form(next(ids), 1)] * 300,
        *[make_form(next(ids), 2, **{name: None}) for name in FORM_FIELDS],
        *[
            make_form(
                form_id := next(ids), form_id, dias_estancia=text, ingresos_previos=text
            )
            for text in EDGE_CASE_NUMBERS
        ],
        *[
            make_form(form_id := next(ids), form_id, servicio_alta=text)
            for text in EDGE_CASE_TEXTS
        ],
        make_form(next(ids), 3, unit_id=77),
        make_form(
            next(ids), 3, unit_id=78, submitted_at=timestamp_at_minute(form_id + 100)
        ),
        make_form(
            next(ids),
            3,
            unit_id=79,
            discharge_date=FIRST_DAY + timedelta(1),
            submitted_at=timestamp_at_minute(form_id + 100),
        ),
        make_form(
            next(ids),
            3,
            unit_id=80,
            cambio_medicacion="Si\N{COMBINING ACUTE ACCENT}",
            submitted_at=timestamp_at_minute(900),
        ),
        make_form(next(ids), None),
    ]


def _make_uploads() -> list[str]:
    fields = list(FORM_FIELDS)
    records = [
        make_form(1, 1, servicio_alta=text, encuentro=text) for text in EDGE_CASE_TEXTS
    ] + [make_form(1, 1, dias_estancia="0")]
    return [
        BYTE_ORDER_MARK
        + to_csv_text(["nota", *fields[::-1], "nota", "encuentro"], records, "\r\n\r\n")
        + "short,line",
        to_csv_text(fields, [make_form(1, 1)] * 200),
        to_csv_text([*fields, "rango_edad"], records),
        to_csv_text(fields[1:], records),
        to_csv_text(fields, records),
        to_csv_text(fields, []),
        "",
    ]


def _make_scores() -> list[dict]:
    thresholds = [pct / 100 for pct in range(101)]
    scores_by_model = {
        "single": [(1, 0.3)],
        "zeros": [(0, 0.0), (1, 0.0)],
        "only_positive": [(1, 0.2), (1, 0.9), (1, 1.0)],
        "unusable": [
            (None, 0.5),
            (2, 0.5),
            (1, None),
            (1, -1.0),
            (0, math.nan),
            (0, 1.5),
        ],
        "on_the_grid": list(zip(cycle([0, 1, 0]), thresholds)),
        "just_below": list(
            zip(cycle([0, 1, 1]), [math.nextafter(p, 0) for p in thresholds[1:]])
        ),
        "tied_low": list(
            zip(cycle([0, 0, 1]), [0.1] * 11 + [0.2, 0.3, 0.3, 0.4] + [0.8] * 10)
        ),
    }
    rows = [
        {
            "encounter_id": i + 1,
            "model_name": name,
            "fold": i % 3 or None,
            "y": y,
            "p": p,
        }
        for name, pairs in scores_by_model.items()
        for i, (y, p) in enumerate(pairs)
    ]
    return (
        rows
        + [
            {
                "encounter_id": 1,
                "model_name": "legacy_logit",
                "fold": 0,
                "y": 1,
                "p": 0.25,
            }
        ]
        * 700
    )


def _make_tracking_calls() -> list[dict]:
    values = (
        "1e999",
        "1E+2",
        "-0.5e-3",
        "1.",
        ".5",
        "+1",
        "1d",
        "0x10",
        "2\n",
        "NaN",
        "",
        None,
    )
    calls = [("metric", f"m{i}", value) for i, value in enumerate(values)]
    calls += [
        ("param", key, value)
        for key in ("note", "new")
        for value in ("first", "second")
    ]
    calls += [("tag", "t", "first"), ("tag", "t", "second"), ("tag", "t", None)]
    calls += [("Tag", "t", "x"), ("metric", "f2", "1")]
    common_fields = {"run_id": f"{3:032x}", "logged_at": timestamp_at_minute(1)}
    return [
        common_fields
        | {"call_id": i - 100, "kind": kind, "entry_key": key, "entry_value": value}
        for i, (kind, key, value) in enumerate(calls)
    ] * 8
