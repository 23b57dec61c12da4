"""Lay out the management report as marks on A4 pages.

The first page holds the KPI tiles, two charts and the start of the unit table, which shows the third chart's bars
next to the unit names. Long tables are paginated, so no unit is omitted and no name is truncated.
Characters the font does not support are escaped as code points, never dropped or replaced with similar glyphs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.formats.pdf_writer import SUPPORTED_CHARACTERS, ESCAPE_FORMAT
from ledgerkit.functions.markup import render_template, escape_code_points, wrap_text
from ledgerkit.operators.units import format_figures
from ledgerkit.rendering import charts
from ledgerkit.rendering.content import (
    SUBTITLE,
    TILES,
    NULL_PLACEHOLDER,
    UNIT_HEADINGS,
    ReportContent,
)
from ledgerkit.rendering.marks import (
    NOTE_COLOUR,
    PANEL_COLOUR,
    SIGN_COLOURS,
    TEXT_COLOUR,
    box,
    draw,
    label,
    rule,
)

_LEFT, _RIGHT = 40, 555
_TILE_TOP, _TILE_BOTTOM, _TILE_GAP = 96, 156, 10
_FIRST_TABLE_TOP = 524
_LATER_TABLE_TOP = 104
_TABLE_BOTTOM = 790
_BAR_EDGES = 225, 365
_METRIC_RIGHT_EDGES = {"revenue": 430, "ebitda": 490, "ebitda_margin": _RIGHT}
_HEADING_WRAP_WIDTH = 42
_UNSUPPORTED_CHAR_PATTERN = (
    "[^\\r\\n"
    + "".join(f"\\u{ord(character):04x}" for character in SUPPORTED_CHARACTERS)
    + "]"
)
_PAGE_KEYS = ("entity", "page")


def _table_top() -> Column:
    return F.when(F.col("page") == 1, _FIRST_TABLE_TOP).otherwise(_LATER_TABLE_TOP)


def _escape_unsupported_chars(column_name: str) -> Column:
    return escape_code_points(
        F.col(column_name), _UNSUPPORTED_CHAR_PATTERN, ESCAPE_FORMAT
    )


def _heading_lines() -> Column:
    return wrap_text(_escape_unsupported_chars("company"), _HEADING_WRAP_WIDTH)


def _table_lines(headlines: DataFrame, units: DataFrame) -> DataFrame:
    """Assign each table line a `page` and baseline `y`, prepending the company name if it overflows the heading."""
    long_names = headlines.where(F.size(_heading_lines()) > 1)
    caption_rows = long_names.select(
        "entity",
        render_template("Units of {company}").alias("business_unit"),
        F.lit(0).alias("position"),
    )
    lines = charts.wrap_unit_names(
        units.unionByName(caption_rows, allowMissingColumns=True),
        _escape_unsupported_chars("business_unit"),
    )
    lines_per_page = (_TABLE_BOTTOM - _LATER_TABLE_TOP) // charts.LINE_HEIGHT
    line_idx = (
        F.col("position")
        - 1
        + (_FIRST_TABLE_TOP - _LATER_TABLE_TOP) // charts.LINE_HEIGHT
    )
    return lines.withColumns(
        {
            "page": F.floor(line_idx / lines_per_page) + 1,
            "y": _LATER_TABLE_TOP
            + (line_idx % lines_per_page + 1) * charts.LINE_HEIGHT,
        }
    )


def _table_marks(lines: DataFrame) -> DataFrame:
    y = F.col("y")
    is_unit_start = (F.col("part") == 0) & (F.col("rank") > 0)
    formatted = format_figures(
        lines.withColumn("bar", charts.unit_bar(*_BAR_EDGES, y))
    ).fillna(NULL_PLACEHOLDER, "ebitda_margin")
    metric_labels = [
        label(edge, y, F.col(name), 8, TEXT_COLOUR, "end")
        for name, edge in _METRIC_RIGHT_EDGES.items()
    ]
    first_line_marks = [
        F.when(is_unit_start, mark)
        for mark in (rule(_LEFT, _RIGHT, y - 10), F.col("bar"), *metric_labels)
    ]
    return draw(
        formatted,
        label(_LEFT, y, F.col("name"), 8, TEXT_COLOUR),
        *first_line_marks,
        keep=_PAGE_KEYS,
    )


def _header_footer_marks(pages: DataFrame) -> DataFrame:
    """Draw the page header, table headings and page number on every page."""
    heading = F.concat(
        _heading_lines()[0], F.when(F.size(_heading_lines()) > 1, "…").otherwise("")
    )
    return draw(
        pages,
        label(_LEFT, 56, heading, 15, TEXT_COLOUR, bold=True),
        label(_RIGHT, 56, F.col("period"), 11, TEXT_COLOUR, "end"),
        label(_LEFT, 72, SUBTITLE, 9),
        rule(_LEFT, _RIGHT, 82),
        label(_LEFT, _table_top(), UNIT_HEADINGS["business_unit"], 8),
        label(_BAR_EDGES[0], _table_top(), charts.UNIT_TITLE, 8),
        *[
            label(edge, _table_top(), UNIT_HEADINGS[name], 8, anchor="end")
            for name, edge in _METRIC_RIGHT_EDGES.items()
        ],
        label(_RIGHT, _TABLE_BOTTOM + 22, render_template("Page {page}"), anchor="end"),
        keep=_PAGE_KEYS,
    )


def _sign_colour(sign_column: str | None, default_colour: str) -> Column | str:
    if sign_column is None:
        return default_colour
    return F.when(F.col(sign_column) == "pos", SIGN_COLOURS["pos"]).otherwise(
        SIGN_COLOURS["neg"]
    )


def _tile_marks(headlines: DataFrame) -> DataFrame:
    stride = (_RIGHT - _LEFT + _TILE_GAP) / len(TILES)
    marks = []
    for index, tile in enumerate(TILES):
        left = _LEFT + index * stride
        value_colour = _sign_colour(tile.value_sign, TEXT_COLOUR)
        marks += [
            box(left, _TILE_TOP, left + stride - _TILE_GAP, _TILE_BOTTOM, PANEL_COLOUR),
            label(left + 8, _TILE_TOP + 15, tile.title, 8),
            label(
                left + 8,
                _TILE_TOP + 36,
                render_template(tile.value),
                15,
                value_colour,
                bold=True,
            ),
            label(
                left + 8,
                _TILE_TOP + 51,
                render_template(tile.note),
                colour=_sign_colour(tile.note_sign, NOTE_COLOUR),
            ),
        ]
    return draw(headlines.fillna(NULL_PLACEHOLDER), *marks)


def document_marks(content: ReportContent) -> DataFrame:
    """Build all marks for each company's report, keyed by `entity` and `page`."""
    headlines, pnl, units = content
    lines = _table_lines(headlines, units)
    pages = (
        headlines.select("entity", F.lit(1).alias("page"))
        .unionByName(lines.select(*_PAGE_KEYS))
        .distinct()
    )
    first_page_marks = [
        _tile_marks(headlines),
        charts.trend_chart(pnl, tips=False),
        charts.margin_chart(pnl, tips=False),
    ]
    return (
        reduce(DataFrame.unionByName, first_page_marks)
        .withColumn("page", F.lit(1))
        .unionByName(_header_footer_marks(pages.join(headlines, "entity")))
        .unionByName(_table_marks(lines))
    )
