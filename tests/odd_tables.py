"""Generators for small edge-case tables. All names, ids and malformed lines are synthetic.

Values are sampled from short lists to produce key collisions, ranking ties and exact boundary values.
"""

import random
from datetime import timedelta
from pathlib import Path

from starmart.schemas import SOURCE_COLUMNS
from tests.support import archive_rows, parse_utc_timestamp, build_archive_rows

LONG_NOTE = 'A "long" note, ' * 700
MAX_AMOUNT = "9999999999999999.99"

EMPLOYEE_IDS = [str(number) for number in range(1, 60)]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "\xa0",
    "999999999",
    " 999999999",
    "007",
    "\t3",
    "4\xa0",
    "\N{EM SPACE}5\x85",
    "1 2",
]
NAMES = [
    "ASH",
    "ash ",
    "ASCH",
    "AS",
    "ÄSH",
    "AASH",
    "A SH",
    "ASH\N{GRINNING FACE}",
    "ASH\N{FULLWIDTH TILDE}",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    " NA",
    "#hash",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "\tpadded ",
]
MULTILINE_TEXTS = ["two\nlines", "carriage\rreturn", "both\r\nends", "\n", "ends\r"]
DATES = [
    "9/12/2016",
    "09/12/2016",
    "10/1/2019",
    "6/30/2015",
    "7/1/2015",
    "2/29/2000",
    "12/31/9999",
    "1/1/1500",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2/30/2020",
    "2/29/1900",
    "2016-09-12",
    "9/12/16",
    " 9/12/2016",
    "0/1/2010",
    "1/1/0000",
    "soon",
]
YEARS = [*range(2015, 2020), *range(2021, 2025)]
EDGE_CASE_YEARS = [None, 1999, 2025, 0, -5, 12345, 2**31 - 1]
AMOUNTS = [
    None,
    0,
    0,
    100,
    100,
    400,
    "2500.25",
    5000,
    40000,
    "-100",
    "0.01",
    500000,
    1000000,
]
CUT_OFFS = [
    parse_utc_timestamp(f"{year}-01-01")
    for year in (2016, 2019, 2021, 2022, 2023, 2024)
]
JUST_BEFORE_CUT_OFFS = [cutoff - timedelta(microseconds=1) for cutoff in CUT_OFFS]
ARRIVAL_TIMES = [
    *CUT_OFFS,
    *JUST_BEFORE_CUT_OFFS,
    parse_utc_timestamp("2022-03-01"),
    parse_utc_timestamp("2026-06-01"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    records = [_random_pay_record(rng) for _ in range(900)]
    records += [*rng.choices(records, k=40), *[records[0]] * 60, {}, {}]
    rng.shuffle(records)
    records[5] = records[5] | dict.fromkeys(
        ("base_salary", "regular_gross_paid", "total_other_pay"), MAX_AMOUNT
    )
    payroll = [
        record
        | {
            "record_id": 3 * n - 50,
            "file_name": f"file_{n // 90}.csv",
            "received_at": rng.choice(ARRIVAL_TIMES),
        }
        for n, record in enumerate(records)
    ]
    payroll.append({"record_id": 2**62, "file_name": "undated.csv"})
    rng.shuffle(payroll)
    measures = [
        None,
        1.005,
        2.675,
        -0.125,
        1e-9,
        1e15 + 0.25,
        1e16,
        1e300,
        float("nan"),
        float("inf"),
        3.0,
    ]
    return build_archive_rows(
        output_dir,
        payroll=payroll,
        payroll_resends=_generate_resends(rng, payroll),
        employee_master=_generate_staff_list(rng),
        agency_master=_generate_code_list(rng, "agency_id", "agency_name"),
        title_master=_generate_code_list(rng, "title_code", "title_description"),
        csv_lines=_shuffled(rng, archive_rows(_generate_delivery_files(rng))),
        csv_lookup_lines=_shuffled(rng, archive_rows(_generate_code_list_files(rng))),
        lineitem=[
            {key: rng.choice([None, 1, 2, 3]) for key in ("l_suppkey", "l_partkey")}
            | {
                measure: rng.choice(measures)
                for measure in ("l_quantity", "l_extendedprice")
            }
            for _ in range(60)
        ],
        supplier=[
            {"s_suppkey": 1, "s_name": " One "},
            {"s_suppkey": 2},
            {"s_suppkey": 9, "s_name": "Unused"},
        ],
        part=[{"p_partkey": 1, "p_name": "bolt"}, {"p_partkey": 3, "p_name": ""}],
    )


def write_skewed_tables(output_dir: Path, n_rows: int = 9000, seed: int = 8) -> str:
    """Write tables where over a third of the rows share one hot key, and half of those share one arrival timestamp."""
    rng = random.Random(seed)
    hot_key_fields = {
        "employee_id": "1",
        "fiscal_year": 2022,
        "agency_id": 1,
        "title_code": 1,
        "received_at": CUT_OFFS[-1],
    }

    def generate_row() -> dict:
        timestamps = {
            name: CUT_OFFS[0] + timedelta(hours=rng.randrange(90_000))
            for name in ("received_at", "issued_at")
        }
        uniform_key_fields = {
            "employee_id": str(rng.randrange(n_rows // 2)),
            "fiscal_year": rng.choice([2021, 2022]),
        }
        return (
            _random_pay_record(rng)
            | timestamps
            | rng.choice(
                [
                    hot_key_fields,
                    uniform_key_fields,
                    uniform_key_fields,
                    hot_key_fields | timestamps,
                    uniform_key_fields,
                ]
            )
        )

    return build_archive_rows(
        output_dir,
        **{
            table: [generate_row() for _ in range(n_rows)]
            for table in ("payroll", "payroll_resends", "employee_master")
        },
        agency_master=_generate_code_list(rng, "agency_id", "agency_name"),
        title_master=_generate_code_list(rng, "title_code", "title_description"),
    )


def _sample_with_edge_cases(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(typical_values if rng.random() < 0.85 else edge_cases)


def _shuffled(rng: random.Random, rows: list) -> list:
    return rng.sample(rows, len(rows))


def _random_label(rng: random.Random) -> str | None:
    return _sample_with_edge_cases(
        rng,
        ["PARKS", "Parks ", "PARKS  DEPT", "parks\xa0dept", "ÉCOLE", "école"],
        EDGE_CASE_TEXTS,
    )


def _random_name_fields(rng: random.Random) -> dict:
    first_names = ["BO", "bo", "BOB", "B", "LU", "SH BO", "IDA", "MAX"]
    return {
        "last_name": _sample_with_edge_cases(rng, NAMES, EDGE_CASE_TEXTS),
        "first_name": _sample_with_edge_cases(rng, first_names, EDGE_CASE_TEXTS),
    }


def _random_pay_record(rng: random.Random) -> dict:
    start_date = f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(2012, 2023)}"
    return _random_name_fields(rng) | {
        "fiscal_year": _sample_with_edge_cases(rng, YEARS, EDGE_CASE_YEARS),
        "payroll_number": rng.choice([None, 1, 2, 3]),
        "agency_id": _sample_with_edge_cases(rng, [1, 1, 2, 10], [None, -4, 2**63 - 1]),
        "agency_name": _random_label(rng),
        "employee_id": _sample_with_edge_cases(
            rng, EMPLOYEE_IDS + ["1"] * 15, EDGE_CASE_IDS
        ),
        "agency_start_date": _sample_with_edge_cases(
            rng, [start_date] * 30 + DATES, [*EDGE_CASE_DATES, "9/12/2016\n"]
        ),
        "work_location_borough": _sample_with_edge_cases(
            rng, [None, "NORTH", "north ", "Élm"], EDGE_CASE_TEXTS
        ),
        "title_code": _sample_with_edge_cases(
            rng, [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 10], [None, 77]
        ),
        "title_description": _sample_with_edge_cases(
            rng, [_random_label(rng)], [LONG_NOTE, *MULTILINE_TEXTS]
        ),
        "leave_status_as_of_june30": rng.choice(
            [None, "EMPLOYED", "EMPLOYED", "ENDED", "ended", "ABSENT"]
        ),
        "base_salary": _sample_with_edge_cases(
            rng, [4990, 5000, 5000, "5000.01", 5010, 5060], AMOUNTS
        ),
        "pay_basis": _sample_with_edge_cases(
            rng, ["YEARLY", "YEARLY", "Yearly\xa0", "HOURLY"], [None, "", " ", "weekly"]
        ),
        "regular_hours": rng.choice([None, 0, 1044, 2088, 20880, -5]),
        "regular_gross_paid": rng.choice(AMOUNTS),
        "ot_hours": rng.choice([None, 0, 0, 500, 500, 1000, "0.01", -600, 1200]),
        "total_ot_paid": rng.choice(AMOUNTS),
        "total_other_pay": rng.choice(AMOUNTS),
    }


def _generate_resends(rng: random.Random, payroll: list[dict]) -> list[dict]:
    epsilon = timedelta(microseconds=1)
    arrival_offsets = [
        timedelta(days=days) + delta
        for days in (0, 365, -30)
        for delta in (-epsilon, 0 * epsilon, epsilon)
    ]
    delays = [
        timedelta(0),
        timedelta(hours=168),
        timedelta(hours=168) + epsilon,
        timedelta(days=900),
        -epsilon,
    ]
    resends = []
    for resend_id in rng.sample(range(-20, 1000), 300):
        record = rng.choice(payroll[:150])
        key = {
            name: record.get(name)
            for name in ("employee_id", "fiscal_year", "agency_id")
        }
        received_at = record.get("received_at", ARRIVAL_TIMES[0]) + rng.choice(
            arrival_offsets
        )
        issued_at = _sample_with_edge_cases(
            rng, [received_at - rng.choice(delays)], [parse_utc_timestamp("2026-07-01")]
        )
        metadata = {
            "resend_id": resend_id,
            "received_at": received_at,
            "issued_at": issued_at,
        }
        resends.append(
            _random_pay_record(rng)
            | _sample_with_edge_cases(rng, [key], [{}])
            | metadata
        )
    return _shuffled(rng, resends + rng.choices(resends, k=40))


def _generate_staff_list(rng: random.Random) -> list[dict]:
    ids = [*EMPLOYEE_IDS[:35], *["1"] * 15, "900", "901"]
    leading_zero_rows = [
        {"row_id": 700 + n, "employee_id": employee_id}
        for n, employee_id in enumerate(["050", "051", "0051", "00", "01"])
    ]
    return (
        leading_zero_rows
        + [
            _random_name_fields(rng)
            | {
                "row_id": row_id,
                "employee_id": _sample_with_edge_cases(rng, ids, EDGE_CASE_IDS),
                "received_at": rng.choice(ARRIVAL_TIMES),
            }
            for row_id in rng.sample(range(-10, 500), 110)
        ]
        + [
            {
                "row_id": 600 + n,
                "employee_id": "902",
                "last_name": name,
                "received_at": received_at,
            }
            for n, (name, received_at) in enumerate(
                zip([None, " ", "ELM", "elm ", "OAK", "ELM"], CUT_OFFS)
            )
        ]
    )


def _generate_code_list(
    rng: random.Random, key_column: str, label_column: str
) -> list[dict]:
    rows = [
        {key_column: code, label_column: _random_label(rng)}
        for code in (1, 1, 1, 2, 3, 3, 99, None, None)
    ]
    return [*rows, rows[3], {key_column: 10}, {key_column: 2}]


def _generate_csv_lines(
    rng: random.Random, headers: list[str], n_lines: int, quote_all: bool = False
) -> list[str]:
    column_by_header = {column.header: column.name for column in SOURCE_COLUMNS} | {
        "PayPeriod": "agency_start_date"
    }
    edge_case_cells = [
        "7689.0",
        "7.125",
        "7.120",
        "007",
        "-0",
        "+1",
        "1e3",
        " 1",
        "1.",
        ".5",
        "N/A",
        "2147483648",
        "9" * 19,
    ]
    edge_case_cells += [
        "0" * 45 + "1.5" + "0" * 45,
        "1" + "0" * 16,
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]

    def generate_cell(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        text = rng.choice(edge_case_cells) if rng.random() < 0.03 else text
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or "," in text or '"' in text
            else text
        )

    def generate_line() -> str:
        record = _random_pay_record(rng)
        valid_line = ",".join(
            generate_cell(record.get(column_by_header.get(header)))
            for header in headers
        )
        malformed_lines = [
            "",
            " ",
            ",",
            valid_line[: len(valid_line) // 2],
            valid_line + ",",
            valid_line + '"',
            'x"y',
            '"a"b',
            ",".join(headers),
        ]
        return _sample_with_edge_cases(rng, [valid_line], malformed_lines)

    body = [generate_line() for _ in range(n_lines)]
    return [",".join(headers), *body, *body[:2]]


def _generate_delivery_files(rng: random.Random) -> dict[str, list[str]]:
    payroll_headers = [column.header for column in SOURCE_COLUMNS]
    employee_headers = ["EmployeeID", "LastName", "FirstName"]
    files = {}
    for prefix in ("payroll_", "raw_Payroll"):
        files |= {
            f"{prefix}a.csv": _generate_csv_lines(rng, payroll_headers, 50),
            f"{prefix}B.csv": _generate_csv_lines(
                rng, payroll_headers[::-1], 30, quote_all=True
            ),
            f"{prefix} 50%+é=[1]#.csv": _generate_csv_lines(
                rng, [*payroll_headers[2:], "PayPeriod", "Note", "note", ""], 40
            ),
            f"{prefix}twice.csv": _generate_csv_lines(
                rng,
                ["AgencyID", *payroll_headers, "PayPeriod", "PayPeriod", " OTHours"],
                30,
            ),
            f"{prefix}.csv": _generate_csv_lines(rng, payroll_headers, 0),
            f"{prefix}blank_header.csv": ["", "2020", "1,2"],
            f"{prefix}a.csv.bak": _generate_csv_lines(rng, payroll_headers, 5),
            f"{prefix}folder/inner.csv": _generate_csv_lines(rng, payroll_headers, 5),
            f"archive/{prefix}a.csv": _generate_csv_lines(rng, payroll_headers, 5),
            f"{prefix.upper()}x.csv": _generate_csv_lines(rng, payroll_headers, 5),
        }
    for prefix in ("EmpMaster", "raw_EmpMaster"):
        files[f"{prefix}.csv"] = _generate_csv_lines(rng, employee_headers, 25)
        files[f"{prefix}_2.csv"] = _generate_csv_lines(
            rng, [*employee_headers[::-1], "AgencyID"], 20
        )
    return files | {
        "notes.txt": ["Hand-over notes", "", 'See the "old" folder, please']
    }


def _generate_code_list_files(rng: random.Random) -> dict[str, list[str]]:
    agency_headers = ["AgencyID", "AgencyName"]
    return {
        "AgencyMaster.csv": _generate_csv_lines(rng, agency_headers, 10),
        "AgencyMaster_old.csv": _generate_csv_lines(rng, agency_headers, 3),
        "TitleMaster.csv": _generate_csv_lines(
            rng, ["TitleCode", "TitleDescription"], 15
        ),
        "raw_AgencyMaster.csv": _generate_csv_lines(rng, agency_headers, 6),
        "raw_AgencyMaster_added": _generate_csv_lines(rng, agency_headers[::-1], 4),
    }
