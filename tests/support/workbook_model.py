"""Plain Python reference implementation of the workbook rules, applied per file to verify the Spark jobs."""

import datetime as dt
import html
import io
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from pathlib import Path

import pyarrow.parquet as pq

Sheet = dict[tuple[int, int], tuple[str, str]]
COSTS = ("COGS", "Sales & Marketing", "G&A", "R&D")


def parse_number(text: str | None) -> Decimal | None:
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return None
    value = Decimal(text)
    return (
        value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if value.copy_abs() < 10**16
        else None
    )


def parse_month(cell_type: str, text: str) -> dt.date | None:
    pattern, date_format = (
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
        if cell_type == "date"
        else (r"[A-Za-z]{3}/\d\d", "%b/%y")
    )
    try:
        month = dt.datetime.strptime(text, date_format).date().replace(day=1)
    except ValueError:
        return None
    return month if re.fullmatch(pattern, text, re.ASCII) else None


def _text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)</t>", xml)))


def _attribute(name: str, xml: str) -> str | None:
    match = re.search(rf'\b{name}="([^"]*)"', xml)
    return match and html.unescape(match[1])


def read_sheets(content: bytes | None) -> dict[str, Sheet] | None:
    """Parse each sheet's cells with regular expressions, or return None if the file is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    parts = {
        name: archive.read(name).decode(errors="replace") for name in archive.namelist()
    }
    strings = [
        _text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    date_formats = {
        "14",
        "17",
        *re.findall(
            r'<numFmt numFmtId="(\d+)" formatCode="[^"]*yy', parts["xl/styles.xml"]
        ),
    }
    formats = re.findall(
        r'numFmtId="(\d+)"', parts["xl/styles.xml"].partition("<cellXfs")[2]
    )
    epoch = (
        dt.date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else dt.date(1899, 12, 30)
    )
    targets = dict(
        re.findall(
            r'Id="([^"]*)"[^>]*Target="(?:/xl/)?([^"]*)"',
            parts["xl/_rels/workbook.xml.rels"],
        )
    )

    def parse_cell(attributes: str, body: str) -> tuple[str, str]:
        cell_type = _attribute("t", attributes)
        raw_value = html.unescape("".join(re.findall(r"<v>([^<]*)</v>", body)))
        if (
            cell_type is None
            and formats[int(_attribute("s", attributes) or 0)] in date_formats
        ):
            return "date", str(epoch + dt.timedelta(int(float(raw_value))))
        if cell_type in ("s", "inlineStr"):
            return "text", strings[int(raw_value)] if cell_type == "s" else _text(body)
        if cell_type == "b":
            return "bool", str(raw_value == "1").upper()
        return {None: "number", "str": "text", "e": "error"}[cell_type], raw_value

    sheets = {}
    for sheet_tag in re.findall(r"<sheet [^>]*>", parts["xl/workbook.xml"]):
        xml = parts[f"xl/{targets[_attribute('r:id', sheet_tag)]}"]
        if not xml.endswith("</worksheet>"):
            return None
        cells = {}
        for letters, row, attributes, body in re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', xml, re.S
        ):
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            cells[int(row), column] = parse_cell(attributes, body)
        sheets[_attribute("name", sheet_tag)] = {
            address: cell for address, cell in cells.items() if cell[1]
        }
    return sheets


class Grid:
    """A sheet's cells from the header row onward, excluding error cells."""

    def __init__(self, sheet: Sheet, header_row: int) -> None:
        self.cells = {
            pos: cell
            for pos, cell in sheet.items()
            if pos[0] >= header_row and cell[0] != "error"
        }
        self.headings = {
            column: self.cells.get((header_row, column), ("text", ""))
            for _, column in self.cells
        }
        self.rows = sorted({row for row, _ in self.cells if row > header_row})

    def column(self, header: str) -> int | None:
        return min(
            (column for column, (_, text) in self.headings.items() if text == header),
            default=None,
        )

    def text(self, row: int, column: int | str) -> str | None:
        return self.cells.get(
            (row, self.column(column) if isinstance(column, str) else column),
            (None, None),
        )[1]


@dataclass
class ReferenceWorkbook:
    workbook_id: int
    entity: str
    file_path: str
    saved_at: dt.datetime
    content: bytes | None

    @cached_property
    def sheets(self) -> dict[str, Sheet] | None:
        return read_sheets(self.content)

    @cached_property
    def _pnl(self) -> Grid:
        return Grid(self.sheets["P&L"], 4)

    @cached_property
    def _months(self) -> dict[int, dt.date | None]:
        label_cols = (self._pnl.column("Business Unit"), self._pnl.column("Account"))
        return {
            column: parse_month(*cell)
            for column, cell in self._pnl.headings.items()
            if column not in label_cols
        }

    @cached_property
    def verdict(self) -> str:
        if self.sheets is None:
            return "unreadable"
        if not {"P&L", "Budget FY"} <= set(self.sheets):
            return "missing_sheet"
        budget = Grid(self.sheets["Budget FY"], 3)
        label_cols = [
            grid.column(name)
            for grid in (self._pnl, budget)
            for name in ("Business Unit", "Account")
        ]
        if None in (*label_cols, budget.column("Full-Year Budget")):
            return "missing_heading"
        if None in self._months.values() or len(set(self._months.values())) < len(
            self._months
        ):
            return "bad_month"
        amounts = [budget.text(row, "Full-Year Budget") for row in budget.rows]
        return (
            "bad_budget"
            if any(text and parse_number(text) is None for text in amounts)
            else "ok"
        )

    @cached_property
    def typed_facts(self) -> list[tuple]:
        facts, unit = [], None
        for row in self._pnl.rows:
            unit = self._pnl.text(row, "Business Unit") or unit
            if account := self._pnl.text(row, "Account"):
                for column, month in self._months.items():
                    facts.append(
                        (row, month, unit, account, self._pnl.text(row, column))
                    )
        return facts

    @cached_property
    def facts(self) -> list[tuple]:
        return [
            (*key, parse_number(raw_value) or Decimal(0))
            for _, *key, raw_value in self.typed_facts
        ]

    @cached_property
    def figures(self) -> dict[tuple, Decimal]:
        totals = defaultdict(Decimal)
        for *key, value in self.facts:
            totals[tuple(key)] += value
        return dict(totals)

    @cached_property
    def months(self) -> list[dt.date]:
        return sorted({month for month, *_ in self.facts})

    @cached_property
    def budget(self) -> list[tuple]:
        grid = Grid(self.sheets["Budget FY"], 3)
        headers = ("Business Unit", "Account", "Full-Year Budget")
        rows = [[grid.text(row, header) for header in headers] for row in grid.rows]
        return [
            (unit, account, parse_number(amount))
            for unit, account, amount in rows
            if unit or account or amount
        ]

    def _total(self, months: list[dt.date], *accounts: str) -> Decimal:
        values = [
            value
            for month, _, account, value in self.facts
            if account in accounts and month in months
        ]
        return sum(values, Decimal(0))

    def statement(self, month: dt.date) -> list[tuple[str, Decimal]]:
        """Return the month's five P&L line items as (name, amount) pairs."""
        revenue, cogs, costs = (
            self._total([month], *accounts)
            for accounts in (["Revenue"], ["COGS"], COSTS)
        )
        amounts = revenue, cogs, revenue - cogs, costs - cogs, revenue - costs
        return list(
            zip(
                ("revenue", "cogs", "gross_profit", "opex", "ebitda"),
                amounts,
                strict=True,
            )
        )

    def kpis(self, month: dt.date) -> tuple:
        """Compute the nine KPIs from the history up to and including `month`."""
        history = [period for period in self.months if period <= month]
        ytd_months = [period for period in history if period.year == month.year]
        revenue = self._total([month], "Revenue")
        ytd_revenue = self._total(ytd_months, "Revenue")
        ebitda = revenue - self._total([month], *COSTS)
        prev_revenue, prev_year_revenue = (
            self._total(history[-1 - lag : -lag], "Revenue") for lag in (1, 12)
        )
        annual_budget = sum(
            amount or 0 for _, account, amount in self.budget if account == "Revenue"
        )
        ratio_terms = [
            (revenue - self._total([month], "COGS"), revenue),
            (ebitda, revenue),
            (revenue - prev_revenue, prev_revenue),
            (revenue - prev_year_revenue, prev_year_revenue),
            (
                ytd_revenue * 12 - annual_budget * len(ytd_months),
                annual_budget * len(ytd_months),
            ),
        ]
        *ratios, vs_budget = [
            float(num / denom) if denom else None for num, denom in ratio_terms
        ]
        return (
            revenue,
            ebitda,
            *ratios,
            ytd_revenue,
            ytd_revenue - self._total(ytd_months, *COSTS),
            vs_budget,
        )


def read_reference_workbooks(data_dir: str | Path) -> list[ReferenceWorkbook]:
    return [
        ReferenceWorkbook(**row)
        for row in pq.read_table(Path(data_dir, "workbooks.parquet")).to_pylist()
    ]


def versions(workbooks: list[ReferenceWorkbook]) -> list[list[ReferenceWorkbook]]:
    """Group valid workbooks by company, oldest first."""
    by_company = defaultdict(list)
    for workbook in sorted(
        workbooks, key=lambda workbook: (workbook.saved_at, workbook.workbook_id)
    ):
        if workbook.verdict == "ok":
            by_company[workbook.entity].append(workbook)
    return list(by_company.values())


def current(workbooks: list[ReferenceWorkbook]) -> list[ReferenceWorkbook]:
    return [history[-1] for history in versions(workbooks)]
