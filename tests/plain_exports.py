"""Plain Python reference implementations of the Spark export jobs, processing one file at a time."""

import csv
import math
import re
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

from panelwright.sources.layouts import KNOWN_LAYOUTS

LAYOUTS = {layout.dataset: layout for layout in KNOWN_LAYOUTS}
COMPONENTS = ("생산증가율", "내수판매", "수출")


def decode(content: bytes | None) -> tuple[str | None, list[list[str]] | None]:
    for charset, codec in (("utf-8", "utf-8-sig"), ("cp949", "cp949")):
        try:
            lines = re.split("\r?\n", content.decode(codec))
        except (UnicodeDecodeError, AttributeError):
            continue
        return charset, [next(csv.reader([line])) for line in lines if line]
    return None, None


def clean(text: str) -> str:
    return text.replace('"', "").strip()


def number(text: str) -> float | None:
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def period(text: str, kind: str | None = None) -> date | None:
    formats = {
        "year": (r"(\d{4})", lambda year: date(year, 1, 1)),
        "quarter": (
            r"(\d{4})\.([1-4])/4",
            lambda year, quarter: date(year, 3 * quarter - 2, 1),
        ),
        "month": (r"(\d{4})\.(\d\d?)", lambda year, month: date(year, month, 1)),
        "day": (r"(\d{4})-(\d\d)-(\d\d)", date),
    }
    for name, (pattern, to_start_date) in formats.items():
        match = re.fullmatch(pattern, text.strip().removesuffix(" p)"), re.ASCII)
        if match and kind in (None, name) and 1900 <= int(match[1]) <= 2099:
            try:
                return to_start_date(*map(int, match.groups()))
            except ValueError:
                return None
    return None


def pad_or_truncate(width: int, cells: list[str]) -> list[str]:
    return (cells + [""] * width)[:width]


def means(pairs) -> dict:
    """Return the mean of the non-null values for each key."""
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return {key: fmean(values) for key, values in groups.items()}


class Sheet:
    """A parsed export file. Each item in ``rows`` pairs the row labels with a list of (header, measure, cell)."""

    def __init__(self, file: dict) -> None:
        self.file, self.rows, self.headers = file, [], []
        self.charset, lines = decode(file["file_bytes"])
        layout = LAYOUTS.get(file["dataset"])
        self.status = (
            "unreadable"
            if lines is None
            else "missing_column" if layout else "unknown_dataset"
        )
        if (
            lines is None
            or not layout
            or len(lines) < layout.title_lines + layout.header_lines
        ):
            return
        lines = [
            pad_or_truncate(len(lines[layout.title_lines]), line)
            for line in lines[layout.title_lines :]
        ]
        top_header, bottom_header = (
            [cell.strip() for cell in lines[i]] for i in (0, layout.header_lines - 1)
        )
        if not set(layout.labels.values()) <= set(bottom_header):
            return
        label_indices = [bottom_header.index(name) for name in layout.labels.values()]
        value_indices = [i for i in range(len(top_header)) if i not in label_indices]
        self.headers = [top_header[i] for i in value_indices]
        for line in lines[layout.header_lines :]:
            cells = [
                (
                    top_header[i],
                    bottom_header[i] if layout.header_lines == 2 else None,
                    line[i],
                )
                for i in value_indices
            ]
            self.rows.append(([line[i] for i in label_indices], cells))
        self.status = "ok" if self.rows else "empty"

    def cells(self, kind: str, wanted):
        """Yield (labels, period start, header, measure, cell) for rows whose labels satisfy ``wanted``.

        Only columns whose header parses as a period of the given ``kind`` are included.
        """
        for labels, cells in self.rows:
            if wanted(*labels):
                yield from (
                    (labels, period(cell[0], kind), *cell)
                    for cell in cells
                    if period(cell[0], kind)
                )


def per_file(*datasets: str):
    """Apply a single-sheet reader to every file in ``datasets``, prefixing each row with the file ID and area ID."""

    def decorator(reader):
        def read_all(files: list[dict]) -> list[tuple]:
            dataset_files = [file for file in files if file["dataset"] in datasets]
            return [
                (file["file_id"], file["area_id"], *row)
                for file in dataset_files
                for row in reader(Sheet(file))
            ]

        return read_all

    return decorator


def nth_column_by_month(headers: list[str], n: int) -> dict[date, int]:
    indices_by_month = defaultdict(list)
    for i, header in enumerate(headers):
        indices_by_month[period(header, "month")].append(i)
    return {
        month: indices[n]
        for month, indices in indices_by_month.items()
        if month and len(indices) > n
    }


@per_file("survey")
def survey_index_first(sheet):
    header, *lines = decode(sheet.file["file_bytes"])[1] or [[]]
    columns = nth_column_by_month(header[1:], 0)

    def compute_index(rows):
        return means(
            (day, number(pad_or_truncate(len(header), row)[i + 1]))
            for row in rows
            for day, i in columns.items()
        )

    return (
        compute_index([line for line in lines if clean(line[0]) in COMPONENTS])
        or compute_index(lines)
    ).items()


@per_file("survey")
def survey_index_second(sheet):
    columns = nth_column_by_month(sheet.headers, 1)
    category_means = means(
        ((day, clean(labels[0])), number(cells[i][2]))
        for labels, cells in sheet.rows
        if clean(labels[0]) in COMPONENTS
        for day, i in columns.items()
    )
    return means((day, value) for (day, _), value in category_means.items()).items()


def survey_categories(files):
    distinct_rows = set(
        per_file("survey")(
            lambda sheet: [(clean(labels[0]),) for labels, _ in sheet.rows]
        )(files)
    )
    file_counts = Counter(category for _, _, category in distinct_rows)
    area_counts = Counter(
        category for _, category in {row[1:] for row in distinct_rows}
    )
    return [
        (category, count, area_counts[category])
        for category, count in file_counts.items()
    ]


@per_file("capital")
def capital_formation(sheet):
    return [
        (day.year, number(cell))
        for _, day, *_, cell in sheet.cells(
            "year", lambda label: clean(label) == "정보통신업"
        )
    ]


@per_file("population")
def working_age_population(sheet):
    age_bands = [
        f"{age} - {age + 4}세" for age in (15, 20, 25, 30, 35, 40, 45, 50, 55, 60)
    ]
    totals = {
        period(header, "year"): 0.0
        for header in sheet.headers
        if period(header, "year")
    }
    for _, day, *_, cell in sheet.cells(
        "year", lambda _, sex, age: sex == "전체" and age in age_bands
    ):
        totals[day] += number(cell) or 0
    return [(date(day.year, 12, 31), total) for day, total in totals.items()]


@per_file("productivity")
def productivity_quarterly(sheet):
    for labels, cells in sheet.rows:
        leftmost_cells = {
            (period(header, "quarter"), measure): cell
            for header, measure, cell in reversed(cells)
        }
        for quarter in {
            quarter
            for quarter, _ in leftmost_cells
            if quarter and labels[0] == "비농전산업"
        }:
            raw_values = [
                leftmost_cells.get((quarter, measure), "")
                for measure in ("원데이터", "전분기 대비 증감", "증감률")
            ]
            if any(raw_values):
                yield quarter, *map(number, raw_values)


@per_file("unemployment")
def unemployment_monthly(sheet):
    preferred_labels = ["계", "15세 이상"]
    target_labels = (
        preferred_labels
        if any(labels == preferred_labels for labels, _ in sheet.rows)
        else ["계", "계"]
    )
    return [
        (day, number(cell))
        for _, day, *_, cell in sheet.cells(
            "month", lambda *labels: list(labels) == target_labels
        )
    ]


@per_file("wage_a", "wage_b")
def wage_history(sheet):
    if sheet.file["dataset"] == "wage_a":
        matching_rows = [
            cells
            for (industry, size), cells in sheet.rows
            if "전산업" in industry and "전규모" in size
        ]
        wage_cells = [
            cell
            for cells in matching_rows[:1]
            for cell in cells
            if re.match(r"\d{4}\.\d\d\.\d\d", cell[0])
        ]
        for triple in zip(wage_cells[::3], wage_cells[1::3], wage_cells[2::3]):
            yield int(triple[0][0][:4]), int(triple[0][0][5:7]), sum(
                number(cell) or 0.0 for *_, cell in triple
            )
        return
    for (industry, size, item, unit), cells in sheet.rows:
        for header, _, cell in (
            cells
            if "전체임금총액" in item and "전체" in industry and "전규모" in size
            else []
        ):
            match = re.search(r"(\d{4})\.(\d\d?)", header)
            if match and "월" in header and number(cell) is not None:
                yield int(match[1]), int(match[2]), number(cell) * (
                    1000 if unit == "천원" else 1
                )


@per_file("prices")
def price_growth(sheet):
    growth_cells = [
        cell
        for labels, cells in sheet.rows
        if clean(labels[0]) == "전국"
        for cell in cells[1::2]
    ]
    return [
        (period(header, "month"), number(cell))
        for header, _, cell in growth_cells
        if period(header, "month")
    ]


@per_file("exchange")
def exchange_rate_yearly(sheet):
    cells = sheet.cells("year", lambda currency: currency.strip() == "대한민국(Won)")
    return [
        (day.year, number(cell))
        for _, day, *_, cell in cells
        if number(cell) is not None
    ]


@per_file("loans")
def loan_rate_monthly(sheet):
    cells = sheet.cells("month", lambda account: account.strip() == "기업대출 (연리%)")
    return [
        (day, number(cell)) for _, day, *_, cell in cells if number(cell) is not None
    ]


@per_file("trade")
def trade_totals(sheet):
    measures = ("수입액 (백만US$)", "수출액 (백만US$)")
    cells = sheet.cells("year", lambda industry, *_: industry.strip() == "합계")
    totals = means(
        ((day.year, measure), number(cell))
        for _, day, _, measure, cell in cells
        if measure in measures
    )
    return [
        (year, *[totals.get((year, measure)) for measure in measures])
        for year in {year for year, _ in totals}
    ]


@per_file("gdp")
def sector_gdp(sheet):
    cells = sheet.cells("quarter", lambda account: account == "정보통신업")
    return [
        (labels[0], header, day, number(cell)) for labels, day, header, _, cell in cells
    ]


@per_file("equipment")
def equipment_figures(sheet):
    def get_domain(*labels):
        if labels[3].strip() in ("전기기기 및 장치", "컴퓨터사무용기계"):
            return labels[3].strip()
        return labels[4].strip() if labels[4].strip() == "반도체 제조용 기계" else None

    for labels, day, header, measure, cell in sheet.cells("month", get_domain):
        if number(cell) is not None:
            yield get_domain(*labels), day, measure, number(cell), header.endswith(
                " p)"
            )


def equipment_investment(files):
    return [row[:-1] for row in equipment_figures(files)]


@per_file("software")
def software_spending(sheet):
    for labels, day, _, measure, cell in sheet.cells(
        "year", lambda _, expense: expense == "컴퓨터 소프트웨어"
    ):
        if "연구개발비 (백만원)" in measure and number(cell) is not None:
            yield labels[0], day.year, number(cell)


@per_file("power")
def power_profile(sheet):
    cells = sheet.cells("year", lambda *_: True)
    return [
        (*labels, day.year, number(cell))
        for labels, day, _, measure, cell in cells
        if "컴퓨터 프로그래밍" in measure
    ]


def export_file_audit(files):
    for file, sheet in zip(files, map(Sheet, files)):
        numeric_count = sum(
            number(cell) is not None for _, cells in sheet.rows for *_, cell in cells
        )
        counts = (
            (len(sheet.rows), len(sheet.headers), numeric_count)
            if sheet.status == "ok"
            else (None, None, None)
        )
        has_bom = (file["file_bytes"] or b"").startswith(b"\xef\xbb\xbf")
        yield file["file_id"], file[
            "dataset"
        ], sheet.charset, has_bom, sheet.status, *counts


def melt_exports(files):
    for file in files:
        for row_no, (labels, cells) in enumerate(Sheet(file).rows, start=1):
            occurrences = Counter()
            row_labels = "|".join(map(clean, labels))
            for col_no, (header, measure, cell) in enumerate(cells, start=1):
                label = header.removesuffix(" p)")
                column_metadata = (
                    label,
                    label != header,
                    measure,
                    occurrences[label, measure],
                )
                yield file[
                    "file_id"
                ], row_no, col_no, row_labels, *column_metadata, number(cell)
                occurrences[label, measure] += 1


def latest_loan_rates(files):
    fetched_at = {file["file_id"]: file["fetched_at"] for file in files}
    rates = means(
        ((fetched_at[file_id], file_id, area_id, day), rate)
        for file_id, area_id, day, rate in loan_rate_monthly(files)
    )
    latest_rates = {
        (area_id, day): (rate, file_id)
        for (_, file_id, area_id, day), rate in sorted(rates.items())
    }
    return [(*key, *record) for key, record in latest_rates.items()]


def merged_equipment_releases(files):
    fetched_at = {file["file_id"]: file["fetched_at"] for file in files}
    releases = defaultdict(lambda: defaultdict(list))
    for (
        file_id,
        area_id,
        domain,
        day,
        index_type,
        value,
        is_provisional,
    ) in equipment_figures(files):
        releases[area_id, domain, index_type, day][fetched_at[file_id], file_id].append(
            (value, is_provisional)
        )
    for key, by_file in releases.items():
        (original_values, _), (latest_values, provisional_flags) = zip(
            *by_file[min(by_file)]
        ), zip(*by_file[max(by_file)])
        yield *key, fmean(latest_values), fmean(original_values), any(
            provisional_flags
        ), max(by_file)[1], len(by_file)


def manifest_entries(manifest: list[dict], files: list[dict]) -> list[dict]:
    """Return the manifest entries with ``status``, ``data_rows`` and ``points`` added."""
    latest_files = {
        (file["area_id"], file["file_name"]): file
        for file in sorted(files, key=lambda file: file["upload_id"])
    }
    entries, loaded_series = [], set()
    for entry in sorted(manifest, key=lambda entry: -entry["entry_id"]):
        file = latest_files.get((entry["area_id"], entry["file_name"]))
        lines = file and decode(file["file_bytes"])[1]
        header = [cell.strip() for cell in lines[0]] if lines else []
        failures = {
            "missing_file": file is None,
            "unsupported": not (entry["file_name"] or "").lower().endswith(".csv"),
            "unreadable": lines is None,
            "missing_column": entry["date_col"] not in header
            or entry["data_col"] not in header,
            "empty": len(lines or []) < 2,
        }
        load_result = {
            "status": next((name for name in failures if failures[name]), None),
            "data_rows": None,
            "points": None,
        }
        if not load_result["status"]:
            date_idx, value_idx = header.index(entry["date_col"]), header.index(
                entry["data_col"]
            )
            rows = [pad_or_truncate(len(header), line) for line in lines[1:]]
            points = [(period(row[date_idx]), number(row[value_idx])) for row in rows]
            series_key = entry["area_id"], entry["series_name"]
            load_result = {
                "status": "replaced" if series_key in loaded_series else "loaded",
                "data_rows": len(rows),
            }
            load_result["points"] = [point for point in points if None not in point]
            loaded_series.add(series_key)
        entries.append(entry | load_result)
    return entries
