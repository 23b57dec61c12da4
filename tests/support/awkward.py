"""Generate a directory of edge-case input tables. All data, including the corrupt files, is synthetic."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.tables import workbook_row, line, money, restatement, write_folder
from tests.support.workbook_model import read_sheets
from tests.support.xlsx import (
    BUDGET_HEADINGS,
    ERROR,
    revenue_workbook,
    template_sheets,
    xlsx,
)

# The last two sort differently by code point than by UTF-16 code unit.
UNITS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "0420",
    "Retail",
    "retail ",
    'A, "B" & <C>',
    "Two\nlines",
    "Ｚone",
    "🌱",
]
ACCOUNTS = [
    "Revenue",
    "COGS",
    "Sales & Marketing",
    "G&A",
    "R&D",
    "revenue",
    "g & a",
    "Turnover",
    "Interest",
    "",
    "&",
]
AMOUNTS = [
    None,
    "0",
    "0.0001",
    "-0.3",
    "2.5",
    "10",
    "30",
    "-100",
    "1234.5",
    "2000",
    "98765432.1234",
]
RAW_CELL_TEXTS = [
    None,
    "",
    " ",
    "12",
    " 12 ",
    "+7.25",
    "-7.5",
    "2e2",
    ".5",
    "5.",
    "0.00005",
    "-0.00005",
    "1E+30",
    "1,234",
]
RAW_CELL_TEXTS += ["(5)", "$5", "12d", "NaN", "inf", "１２", "12\n", "\t12", "n/a"]


def _ledger(rng: random.Random) -> list[tuple]:
    rows = []
    for journal_id in range(1500):
        # Skew the data so that one company has about half of the rows.
        entity = rng.choice(["big", "big", "big", "Big", "loop-a", "stranger"])
        posting_date = dt.date(2022, 11, 1) + dt.timedelta(rng.randrange(1035))
        booking_date = posting_date + dt.timedelta(
            rng.choice([-3, 0, 0, 7, 8, 40, 400])
        )
        date = None if rng.random() < 0.02 else str(posting_date)
        account = rng.choice([None, *ACCOUNTS, *ACCOUNTS[:2] * 4])
        memo = rng.choice([None, "", "accrual"])
        row = line(
            date,
            rng.choice(AMOUNTS),
            account,
            rng.choice(UNITS),
            entity,
            str(booking_date),
            journal_id,
            memo,
        )
        rows += [row] * rng.choice([1] * 18 + [2, 3])
    for month in range(1, 25):
        date = f"{2023 + (month - 1) // 12}-{(month - 1) % 12 + 1:02d}"
        rows += [
            line(date, 1000, unit="Flat", entity="steady"),
            line(date, 70 * month, unit="All variable", entity="steady"),
            line(date, 21 * month, "COGS", "All variable", "steady"),
            line(date, f"{month}.1", unit="Never ahead", entity="steady"),
            line(date, f"{month + 5}.3", "G&A", "Never ahead", "steady"),
        ]
    return [
        *rows,
        *[
            line(date, 10, entity="rare")
            for date in ("1999-12-31", "2001-06-01", "2024-12-31", "2025-01-01")
        ],
        line("2025-01-05", 5, entity="unassigned/last"),
        line("2025-02-05", 7, unit=None, entity="unassigned/last"),
        line(
            "2025-05-31",
            9,
            "Interest",
            entity="loop-b",
            booked="2025-06-07T23:59:59.999999",
        ),
        line("2025-05-31", -4, entity="tail", booked="2025-06-08"),
        line("2025-06-30", 3, entity="tail", booked="2025-07-01"),
        line(None, 1, entity="undated"),
    ]


def _budgets(rng: random.Random) -> list[tuple]:
    rows = [
        (
            entity,
            rng.choice(UNITS),
            rng.choice([None, "Revenue", *ACCOUNTS]),
            money(rng.choice(AMOUNTS)),
        )
        for entity in ["big", "Big", "loop-a", "unposted"] * 25
    ]
    return [
        *rows,
        *rows[:9],
        ("steady", "Flat", "Revenue", money(-12)),
        ("rare", None, "Revenue", None),
    ]


def _restatements(rng: random.Random) -> list[tuple]:
    rows = [
        restatement(
            restatement_id,
            rng.choice(["2021-01-31", "2024-02-01", "2024-02-29"]),
            rng.choice(AMOUNTS),
            rng.choice(["2025-01-01", "2025-01-02", "2025-03-01"]),
            rng.random() < 0.3,
            rng.choice(["Revenue", "COGS", "Interest"]),
            rng.choice(UNITS[:4]),
            rng.choice(["big", "unposted"]),
        )
        for restatement_id in rng.sample(range(1000), 150)
    ]
    return [*rows, *rows[:20]]


def _workbooks(rng: random.Random) -> list[tuple]:
    months = ["DEC/99", dt.date(2000, 1, 31), "mar/00", "Jan/69", "Jan/68"]
    messy_rows = [
        [
            rng.choice([None, *ACCOUNTS, ERROR]),
            rng.choice([*UNITS, *[None] * 20, ERROR, 420]),
        ]
        + [
            rng.choice([*RAW_CELL_TEXTS, ERROR, True, dt.date(2020, 1, 1), 1234.56785])
            for _ in months[:-1]
        ]
        for _ in range(60)
    ]
    budget_rows = [
        ["x", " 1.2e3 ", "Revenue", None, "words"],
        [None, None, "Revenue", "NA"],
        ["only a note"],
        [None, ERROR],
    ]
    budget_headers = ["Note", *reversed(BUDGET_HEADINGS), "Full-Year Budget"]
    one_row = [["Retail", "Revenue", 1, 2]]
    valid_sheets = template_sheets(["Jan/24", "Feb/24"], one_row)
    contents = {
        "messy": xlsx(
            template_sheets(
                months,
                [["Revenue", None, 5], *messy_rows],
                budget_rows,
                ["Account", "Business Unit"],
                budget_headers,
            )
        ),
        "no-months": xlsx(
            template_sheets([], [["Retail", "Revenue"]], [["Retail", "Revenue", 5]])
        ),
        "null": None,
        "empty": b"",
        "text": b"Business Unit,Account",
        "cut-off": xlsx(valid_sheets)[:400],
        "broken-notes": xlsx(valid_sheets | {"Notes": "<worksheet><sheetData><row"}),
        "no-budget": xlsx({"P&L": valid_sheets["P&L"]}),
        "renamed": xlsx(
            {"P&L ": valid_sheets["P&L"], "Budget FY": valid_sheets["Budget FY"]}
        ),
        "only-notes": xlsx({"Notes": [["hello"]]}),
        "blank-sheet": xlsx(valid_sheets | {"Budget FY": []}),
        "moved": xlsx(valid_sheets | {"P&L": valid_sheets["P&L"][1:]}),
        "total": xlsx(
            template_sheets(
                ["Jan/24", "Total"], one_row, [["Retail", "Revenue", "tbd"]]
            )
        ),
        "unheaded": xlsx(template_sheets(["Jan/24"], one_row)),
        "errors-only": xlsx(
            template_sheets(["Jan/24", ERROR], [["Retail", "Revenue", 1, ERROR]])
        ),
        "month-twice": xlsx(template_sheets(["Jan/24", dt.date(2024, 1, 15)], one_row)),
        "label-twice": xlsx(template_sheets(["Jan/24", "Account"], one_row)),
        "words": xlsx(
            template_sheets(["Jan/24", "Feb/24"], one_row, [["Retail", "Revenue", " "]])
        ),
    }
    rolling_versions = [
        ("2024-03-01", revenue_workbook({"Jan/24": 10, "Feb/24": 20})),
        ("2024-05-01", revenue_workbook({"Mar/24": 0, "Apr/24": 40}, unit="Online")),
        ("2024-04-01", revenue_workbook({"Feb/24": 25, "Mar/24": 30})),
        ("2024-04-01", revenue_workbook({"Feb/24": 25, "Mar/24": 30})),
        ("2024-06-01", contents["total"]),
    ]
    return [
        *[
            workbook_row(workbook_id, content, entity)
            for workbook_id, (entity, content) in enumerate(contents.items(), 10)
        ],
        *[
            workbook_row(workbook_id, content, "rolling", saved_at)
            for workbook_id, (saved_at, content) in zip(
                (1, 2, 50, 51, 52), rolling_versions, strict=True
            )
        ],
        workbook_row(3, xlsx(template_sheets(["Jan/24"], [])), "emptied", "2024-02-02"),
        workbook_row(60, xlsx(valid_sheets), "emptied", "2024-02-01"),
    ]


def _sheet_cells(workbooks: list[tuple]) -> list[tuple]:
    cells = [
        (f"{entity}-{workbook_id}", sheet_name, *address, *cell)
        for workbook_id, entity, _, _, content in workbooks
        for sheet_name, sheet in (read_sheets(content) or {}).items()
        for address, cell in sheet.items()
    ]
    return [
        *cells,
        ("messy-10", "P&L", 10**12, 1, "text", "COGS"),
        ("messy-10", "P&L", 5, 30, "text", ""),
        ("messy-10", "P&L", 4, 31, "date", None),
    ]


def _wide(rng: random.Random) -> pa.Table:
    rows = [
        {
            "entity": entity,
            "row_idx": row_idx,
            "business_unit": rng.choice(UNITS) if rng.random() < 0.1 else None,
            "account": rng.choice([None, *ACCOUNTS]),
            **{
                month: rng.choice(RAW_CELL_TEXTS)
                for month in ("dec_99", "jan_00", "feb_24")
            },
        }
        for entity, row_idx_limit in (("long", 500_000), ("short", 150))
        for row_idx in rng.sample(range(1, row_idx_limit), 120)
    ]
    return pa.Table.from_pylist(rows)


def _sales(rng: random.Random) -> dict[str, pa.Table]:
    line_items = [
        {
            "l_orderkey": i // 3,
            "l_suppkey": rng.choice([None, 1, 1, 1, 2, 3, 4, 5, 99]),
            "l_shipdate": rng.choice(
                [None, *[dt.datetime(1999, 1, 31, 23) + dt.timedelta(i)] * 9]
            ),
            "l_extendedprice": rng.choice(
                [None, float("nan"), float("-inf"), 1.005, 2.675, -10.0, 901.82, 5e9]
            ),
            "l_quantity": rng.choice([None, 1.0, 2.0, 50.0]),
            "l_discount": rng.choice([0.0, 0.045, 0.1]),
            "l_tax": rng.choice([0.0, 0.08]),
        }
        for i in range(600)
    ]
    return {
        "lineitem": pa.Table.from_pylist(line_items),
        "supplier": pa.table(
            {"s_suppkey": [1, 2, 3, 4, 5], "s_nationkey": [0, 1, 2, None, 77]}
        ),
        "nation": pa.table(
            {
                "n_nationkey": [0, 1, 2],
                "n_name": ["PERU", "BRAZIL", "KENYA"],
                "n_regionkey": [0, 0, 1],
            }
        ),
        "region": pa.table({"r_regionkey": [0, 1], "r_name": ["AMERICA", "AFRICA"]}),
    }


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    workbooks = _workbooks(rng)
    for name, table in {"wide_pnl": _wide(rng), **_sales(rng)}.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return write_folder(
        folder,
        ledger=_ledger(rng),
        budgets=_budgets(rng),
        restatements=_restatements(rng),
        workbooks=workbooks,
        sheet_cells=_sheet_cells(workbooks),
        companies=[
            ("big", "Big & <Bold>", None, "retail", "standard"),
            ("Big", None, "big", None, "trading"),
            ("steady", "Steady", "Big", "retail", None),
            ("rare", "Rare", "nobody", "mining", "unknown"),
            ("loop-a", "Loop", "loop-b", "mining", "trading"),
            ("loop-b", "Loop", "loop-a", None, None),
            ("tail", "Tail", "loop-a", None, None),
            ("messy", "Self-owned", "messy", None, None),
        ],
        role_schemes=[
            ("standard", "Revenue", "revenue"),
            ("standard", "COGS", "cogs"),
            ("standard", "G&A", "opex"),
            ("standard", "G+A", "opex"),
            ("standard", "+", "opex"),
            ("trading", "Turnover", "revenue"),
            ("trading", "G&A", "cogs"),
        ],
        fiscal_calendars=[
            ("big", 4),
            ("Big", 12),
            ("steady", 13),
            ("rare", None),
            ("loop-a", 1),
            ("unposted", 7),
        ],
        fiscal_budgets=[
            (*row, rng.choice([None, 2023, 2024, 2025])) for row in _budgets(rng) * 3
        ],
        account_labels=[
            (1, "big", "Sales", "revenue", dt.datetime(2024, 1, 1)),
            (2, "big", "", None, dt.datetime(2024, 1, 1)),
        ],
    )
