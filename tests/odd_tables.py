"""Generate small test tables with far more edge cases than real data.

All data is synthetic, including the corrupted text and malformed CSV lines. The tables are skewed: one indicator,
one raw series, one revised cell and one peer each account for a large share of their table's rows.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_parquet_table
from yearbook.schema import ID_HEADERS, PUBLISHED_YEARS

# U+FF5E sorts before U+1F30D by code point, but after it in UTF-16.
EDGE_CASE_NAMES = [
    "",
    "Zed",
    "zed",
    "Éire",
    "E\u0301ire",
    'Cape, "The"',
    "A|B",
    "\uff5eland",
    "\U0001f30dland",
]
COUNTRIES = EDGE_CASE_NAMES + [f"Land {number}" for number in range(11)]

INDICATOR_SPECS = [
    ("READ", "Reading", "outcome", 0.0, 100.0, True),
    ("QUIT", "Leavers", "outcome", math.nan, 30.0, False),
    ("FUND", "Funding", "spending", 0.0, math.nan, None),
    ("WAGE", "Wages", "spending", None, None, True),
    ("SPAN", "Years of school", "Spending", 5.0, 9.0, True),
    ("VOID", "Never reported", None, None, None, True),
]
INDICATOR_CODES = [spec[0] for spec in INDICATOR_SPECS] + ["read", "FLOW"]
CATALOG = [
    (code, f"{code.lower()}_label")
    for code in ("READ", "QUIT", "FUND", "SPAN", "VOID", "FLOW", "GONE")
]

NULL_OR_NON_FINITE_VALUES = [None, None, None, math.nan, math.inf, -math.inf]
EDGE_CASE_VALUES = [
    "",
    " ",
    "..",
    "NA",
    "nan",
    "1,5",
    "1d",
    "0x1A",
    "7%",
    "\uff11",
    "\u00a01",
    "1e",
    "-",
    "+.",
    "\x1c1",
]
EDGE_CASE_VALUES += [
    "inf",
    "-Infinity",
    " +INF\t",
    "5.",
    ".5",
    "-0",
    "0",
    "1e3",
    " 1.50\n",
    "1.5",
    "1E-400",
]
EDGE_CASE_YEARS = [
    "2012.7",
    " 2011 ",
    "2.01e3",
    "FY2010",
    "98",
    "-0.5",
    "-13",
    "inf",
    "1e30",
    "9223372036854775808",
    None,
]


def _generate_series(rng: random.Random, code: str) -> dict[int, float | None]:
    start_year = rng.choice([1966, 1990, 1998, 2002, 2004, 2010, 2015])
    years = [
        year
        for year in range(start_year, rng.choice([2011, 2016, 2016, 2018]))
        if rng.random() < 0.85
    ]
    missing_rate = 1.0 if code == "VOID" else rng.choice([0.0, 0.1, 0.2, 0.2, 0.5, 1.0])
    base_value = rng.choice([4, 8, 20, 60])
    growth_rate = rng.choice([0.0, 0.004, 0.03, 0.07, -0.03])

    def generate_value(year_offset: int) -> float:
        if code == "SPAN":
            return rng.choice([8.0] * 20 + [9.0])
        if code == "FLOW":
            return rng.choice([-10.0, -5.0, -0.0, 0.0, 2.5, 5.0])
        outlier_factor = rng.choice([1] * 40 + [100, -1])
        return (
            round(
                base_value * (1 + growth_rate) ** year_offset + rng.choice([0, 0, 0.1]),
                2,
            )
            * outlier_factor
        )

    return {
        year: (
            rng.choice(NULL_OR_NON_FINITE_VALUES)
            if rng.random() < missing_rate
            else generate_value(year - start_year)
        )
        for year in years
    }


def _generate_panel(rng: random.Random) -> list[tuple]:
    return [
        (
            country,
            rng.choice([f"C{index}"] * 8 + [None, "XX"]),
            f"About {code}",
            code,
            year,
            value,
        )
        for index, country in enumerate(COUNTRIES)
        for code in INDICATOR_CODES
        if code == "READ" or rng.random() < 0.55
        for year, value in _generate_series(rng, code).items()
    ]


def _generate_raw_ids(
    rng: random.Random,
    country: str,
    code: str,
    padding: str = " \t\n\r\u00a0\u3000\x1c\x85",
) -> list:
    def add_noise(text: str) -> str | None:
        padded = rng.choice(padding) + text + rng.choice(padding)
        return rng.choices(
            [text, padded, rng.choice([None, "NA", "null", " NA"])], [30, 4, 1]
        )[0]

    index = COUNTRIES.index(country)
    # Adjacent country names share a code, linking them transitively. The chain breaks at every seventh country.
    country_code = f"C{index + (rng.random() < 0.3 and index % 7 != 0)}"
    return [
        add_noise(country or " "),
        add_noise(country_code),
        add_noise(f'About "{code}", all'),
        add_noise(code),
    ]


def _generate_raw_value(rng: random.Random, value: float | None) -> str | None:
    if value is None or not math.isfinite(value):
        return rng.choice([None, "..", "n/a"])
    return rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.08 else repr(value)


def _generate_long_extract(rng: random.Random, panel: list[tuple]) -> list[tuple]:
    cells = [(row[0], *row[3:]) for row in panel if rng.random() < 0.6]
    cells += [
        (*cell[:3], rng.choice([cell[3], 7.0, None])) for cell in rng.sample(cells, 60)
    ]
    cells += [
        ("Zed", "READ", rng.choice([2010, 2015]), rng.choice([None, rng.random()]))
        for _ in range(400)
    ]
    rows = [
        [
            *_generate_raw_ids(rng, country, code),
            rng.choice(EDGE_CASE_YEARS) if rng.random() < 0.04 else str(year),
            _generate_raw_value(rng, value),
            rng.choice([None] * 6 + ["N/A", " padded ", 'two\nlines, "quoted" \\']),
        ]
        for country, code, year, value in cells
    ]
    rows += [
        [None] * 7,
        ["NA"] * 7,
        [None] * 6 + ["only a note"],
        ["Codeless", " ", None, "READ", "2010", "1", None],
    ]
    # This series has an undefined median, so its missing values are imputed from the per-year median or stay null.
    extremes = [
        ("1800", None),
        ("1800", "-inf"),
        ("1801", None),
        ("2011", "inf"),
        ("2012", None),
    ]
    rows += [
        ["Extremia", "EX", "Reading", "READ", year, value, None]
        for year, value in extremes
    ]
    rng.shuffle(rows)
    return rng.sample(
        [(3 * index - 50, *row) for index, row in enumerate(rows)], len(rows)
    )


def _generate_wide_extract(rng: random.Random, panel: list[tuple]) -> list[tuple]:
    values = {(row[0], row[3], row[4]): row[5] for row in panel}
    series_keys = sorted({key[:2] for key in values})
    rows = [
        [
            *_generate_raw_ids(rng, *key),
            *(
                _generate_raw_value(rng, values.get((*key, year)))
                for year in PUBLISHED_YEARS
            ),
            None,
        ]
        for key in rng.choices(series_keys, k=60)
    ]
    return rng.sample(
        [(index, *row) for index, row in enumerate([*rows, [None] * 51])], len(rows) + 1
    )


def _format_csv_line(fields: list, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    ).writerow(fields)
    return buffer.getvalue()


def _generate_extract_lines(rng: random.Random) -> list[tuple]:
    long_header = [*ID_HEADERS, "Year", "Value"]
    headers = {
        "b.csv": long_header,
        "B copy+1 [%20].csv": [
            "Value",
            "Footnote",
            *reversed(ID_HEADERS),
            "Year",
            "",
            "",
        ],
        "_wide: é.csv": [
            *ID_HEADERS,
            "2015",
            "2011 [YR2011]",
            "2010",
            "02010",
            "9" * 25,
            "Year",
        ],
        "digits.csv": [*long_header, "\uff12\uff10"],
        "repeated.csv": [*ID_HEADERS, "2010", "2010", "z", "z", "z"],
        "lacking.csv": ["Country Name", "indicator code", "2010"],
    }
    files = {
        "broken header.csv": ['Country Name,"Country Code', "a,b"],
        "blank.csv": ["", _format_csv_line(long_header)],
    }
    files["header only.csv"] = [_format_csv_line(long_header)]
    for name, header in headers.items():
        quote_all = rng.random() < 0.4
        lines = files[name] = [
            rng.choice(["", "\ufeff"]) + _format_csv_line(header, quote_all)
        ]
        for _ in range(150 if name == "b.csv" else 40):
            key_fields = dict(
                zip(
                    ID_HEADERS,
                    _generate_raw_ids(
                        rng,
                        rng.choice(EDGE_CASE_NAMES),
                        rng.choice(INDICATOR_CODES),
                        " \t\u00a0",
                    ),
                )
            )
            key_fields["Year"] = rng.choice(
                ["2010", "2012", "2015"] * 8 + EDGE_CASE_YEARS
            )
            edge_case_value = rng.choice(EDGE_CASE_VALUES).strip("\n")
            fields = [
                key_fields.get(
                    column, rng.choice([edge_case_value, rng.randint(1, 9), ""])
                )
                for column in header
            ]
            line = _format_csv_line(fields, quote_all)
            lines.append(
                rng.choices(
                    [line, line[: len(line) // 2], line + ",", "", lines[0]],
                    [30, 3, 1, 1, 1],
                )[0]
            )
        lines[1:] = [line.removeprefix("\ufeff") for line in lines[1:]] + [
            'a"b,c',
            '"a"b,c',
            " ",
        ]
    rows = [
        (name, 2 * index + 5, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_revisions(rng: random.Random, panel: list[tuple]) -> list[tuple]:
    cell_keys = [(row[0], row[3], row[4]) for row in rng.choices(panel, k=200)]
    cell_keys += [("Zed", "READ", 2019)] * 120 + [
        ("Newland", "FUND", year) for year in (2001, 2002, 2002)
    ]
    cell_keys += [(None, "READ", 2010), ("Zed", None, 2010), ("Zed", "READ", None)]
    change_types = ["set"] * 7 + ["withdraw"] * 2 + ["SET", None]
    changes = [
        (
            *key,
            rng.choice([*NULL_OR_NON_FINITE_VALUES, 0.0, 8.0, 8.8, 21.5, 150.0, -3.0]),
            rng.choice(change_types),
        )
        for key in cell_keys
    ]
    changes += [
        (row[0], row[3], row[4], 1.0, "withdraw")
        for row in panel
        if (row[0], row[3]) == ("zed", "READ")
    ]
    rows = []
    for revision_id, change in enumerate(rng.sample(changes, len(changes))):
        issued_at = datetime(2017, 1, 1) + timedelta(
            days=rng.choice([0, 70, 89, 90, 300]), hours=rng.choice([0, 2, 23])
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(days=80),
            ]
        )
        rows.append((revision_id, *change, issued_at, issued_at + delay))
    return rows + rng.choices(rows, k=40) + rows[:1] * 60


def _generate_requests(rng: random.Random) -> list[tuple]:
    country_names = [*COUNTRIES, None, "Nowhere"]
    rows = [
        (
            request_id,
            datetime(2017, 1, 1) + timedelta(days=rng.randrange(365)),
            rng.choice(country_names),
            rng.choices(
                [
                    ["Zed", *rng.choices(country_names, k=rng.randrange(6))],
                    [],
                    None,
                    country_names,
                ],
                [12, 1, 1, 1],
            )[0],
        )
        for request_id in range(40)
    ]
    return rows + rng.choices(rows, k=15)


def _generate_profiles(rng: random.Random) -> list[tuple]:
    return [
        (
            country,
            rng.choice([f"C{index}"] * 5 + [None]),
            rng.choice(["North"] * 4 + ["South", "unknown", None]),
            rng.choice(["low", "high", None]),
            rng.choice([1_000, 25_000, 2**62, 0, -5, None]),
        )
        for index, country in enumerate(COUNTRIES[:-3])
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    panel = _generate_panel(rng)
    tables = {
        "panel_values": rng.sample(panel, len(panel)),
        "indicator_long": _generate_long_extract(rng, panel),
        "indicator_wide": _generate_wide_extract(rng, panel),
        "extract_lines": _generate_extract_lines(rng),
        "panel_revisions": _generate_revisions(rng, panel),
        "report_requests": _generate_requests(rng),
        "country_profiles": _generate_profiles(rng),
        "indicator_catalog": CATALOG,
        "indicator_specs": INDICATOR_SPECS,
        "manual_revisions": _generate_revisions(rng, panel),
        "manual_requests": _generate_requests(rng),
    }
    for table_name, rows in tables.items():
        write_parquet_table(output_dir / f"{table_name}.parquet", table_name, rows)
