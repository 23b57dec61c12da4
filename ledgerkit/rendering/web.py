"""Render the management report as one self-contained HTML page per company.

A page is a sequence of *fragments*, one per table row or chart mark. Fragments are rendered in parallel and only
need to be combined when the page is written.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.markup import escape_markup, render_template, concat_ordered
from ledgerkit.functions.months import PICKER_LABEL
from ledgerkit.operators.units import format_figures
from ledgerkit.rendering import charts, marks
from ledgerkit.rendering.content import (
    SUBTITLE,
    TILES,
    NULL_PLACEHOLDER,
    UNIT_HEADINGS,
    ReportContent,
    Tile,
)

_STYLE = f"""
@page {{ size: A4; margin: 14mm }}
body {{ font: 13px/1.4 Helvetica, Arial, sans-serif; color: {marks.TEXT_COLOUR}; background: white;
       max-width: 182mm; margin: 2em auto }}
h1 {{ margin: 0 }}
h2 {{ font-size: 1em; margin: 2em 0 .5em }}
header p, dt, small {{ color: {marks.NOTE_COLOUR} }}
dl {{ display: grid; grid-auto-flow: column; grid-auto-columns: 1fr; gap: 1em; margin: 1.5em 0 }}
dl div {{ background: {marks.PANEL_COLOUR}; padding: .8em }}
dd {{ margin: 0 }}
dd b {{ display: block; font-size: 1.6em }}
.pos {{ color: {marks.SIGN_COLOURS["pos"]} }}
.neg {{ color: {marks.SIGN_COLOURS["neg"]} }}
svg {{ max-width: 100%; margin-top: 1em; stroke-linecap: round }}
table {{ width: 100%; border-spacing: 0 }}
tr > * {{ padding: .25em .5em; border-bottom: 1px solid {marks.GRID_COLOUR}; text-align: right }}
tr > :first-child {{ text-align: left; white-space: pre-wrap; overflow-wrap: anywhere }}
"""
_PAGE_HEADER = (
    '<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"><title>{company}, {period}</title>'
    "<style>{style}</style></head>\n<body><header><h1>{company}</h1>\n<p>{period} · {subtitle}</p></header>\n"
)
_TABLE_ROW = "<tr><td>{name}</td> <td>{revenue}</td> <td>{ebitda}</td> <td>{ebitda_margin}</td></tr>\n"


def _tile_html(tile: Tile) -> str:
    value_class, note_class = (
        f' class="{{{sign}}}"' if sign else ""
        for sign in (tile.value_sign, tile.note_sign)
    )
    body = f"<b{value_class}>{tile.value}</b> <small{note_class}>{tile.note}</small>"
    return f"<div><dt>{tile.title}</dt> <dd>{body}</dd></div>\n"


def _svg_open_tag(frame: charts.Frame, height: float | str) -> str:
    return f'<svg role="img" width="{frame.width}pt" viewBox="{frame.left} {frame.top} {frame.width} {height}">'


def _svg_elements(marks_df: DataFrame) -> DataFrame:
    return marks_df.select(
        "entity", F.col("layer").alias("rank"), marks.as_svg().alias("html")
    )


def _chart(frame: charts.Frame, marks_df: DataFrame) -> list[str | DataFrame]:
    return [_svg_open_tag(frame, frame.height), _svg_elements(marks_df), "</svg>\n"]


def _unit_chart(headlines: DataFrame, units: DataFrame) -> list[str | DataFrame]:
    lines = charts.wrap_unit_names(units, F.col("business_unit"))
    height = charts.UNIT_FRAME.height + F.zeroifnull("count") * charts.LINE_HEIGHT
    open_tag = render_template(
        _svg_open_tag(charts.UNIT_FRAME, "{height}"), height=height
    ).alias("html")
    line_counts = headlines.join(lines.groupBy("entity").count(), "entity", "left")
    return [
        line_counts.select("entity", F.lit(0).alias("rank"), open_tag),
        _svg_elements(charts.unit_chart(lines)),
        "</svg>\n",
    ]


def _table(
    title: str, first_heading: str, df: DataFrame, row_label: Column, sort_key: Column
) -> list[str | DataFrame]:
    headings = " ".join(
        f"<th>{text}</th>"
        for text in (UNIT_HEADINGS | {"business_unit": first_heading}).values()
    )
    formatted = format_figures(df).fillna(NULL_PLACEHOLDER, ["ebitda_margin"])
    body = formatted.select(
        "entity",
        sort_key.alias("rank"),
        render_template(_TABLE_ROW, name=row_label).alias("html"),
    )
    return [
        f"<h2>{title}</h2>\n<table><thead><tr>{headings}</tr></thead><tbody>\n",
        body,
        "</tbody></table>\n",
    ]


def build_page_fragments(content: ReportContent) -> DataFrame:
    """Build the `html` fragments of each company's page, to be concatenated in `section` and `rank` order."""
    headlines, pnl, units = content
    page_parts = [
        f"{_PAGE_HEADER}<dl>{''.join(map(_tile_html, TILES))}</dl>\n",
        *_chart(charts.TREND_FRAME, charts.trend_chart(pnl)),
        *_table(
            "Business units",
            "Business unit",
            units,
            escape_markup("business_unit"),
            F.col("position"),
        ),
        *_chart(charts.MARGIN_FRAME, charts.margin_chart(pnl)),
        *_unit_chart(headlines, units),
        *_table(
            "Month by month",
            "Month",
            pnl,
            F.date_format("date", PICKER_LABEL),
            F.unix_date("date"),
        ),
        "</body></html>\n",
    ]
    template_vars = {
        "style": F.lit(_STYLE),
        "subtitle": F.lit(SUBTITLE),
        "company": escape_markup("company"),
    }
    template_structs, fragment_dfs = [], []
    for section, part in enumerate(page_parts):
        if isinstance(part, str):
            template_structs.append(
                F.struct(
                    F.lit(section).alias("section"),
                    render_template(part, **template_vars).alias("html"),
                )
            )
        else:
            fragment_dfs.append(part.withColumn("section", F.lit(section)))
    template_df = headlines.fillna(NULL_PLACEHOLDER).select(
        "entity", F.lit(0).alias("rank"), F.inline(F.array(*template_structs))
    )
    return reduce(DataFrame.unionByName, fragment_dfs, template_df)


def assemble_pages(fragments: DataFrame) -> DataFrame:
    """Concatenate each company's fragments into a single `page` string."""
    return fragments.groupBy("entity").agg(
        concat_ordered(F.col("html"), "section", "rank").alias("page")
    )
