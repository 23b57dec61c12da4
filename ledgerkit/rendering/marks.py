"""Drawing primitives (boxes, lines and labels) as rows, with coordinates in points from the top left of an A4 page.

Charts are computed once as marks and then rendered to either SVG or PDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.markup import escape_markup, render_template

Number = Column | float

REVENUE_COLOUR = "#2a78d6"
EBITDA_COLOUR = "#eb6834"
TEXT_COLOUR = "#0b0b0b"
NOTE_COLOUR = "#52514e"
GRID_COLOUR = "#e1e0d9"
PANEL_COLOUR = "#f6f6f3"
SIGN_COLOURS = {"pos": "#006300", "neg": "#d03b3b"}

DRAWING_ORDER = ("layer", "y", "x")
_MARK_SCHEMA = (
    "struct<layer int, kind string, x double, y double, x2 double, y2 double,"
    " colour string, size double, text string, anchor string, bold boolean>"
)


def _mark(
    layer: int,
    kind: str,
    coords: tuple[Number, Number, Number, Number],
    colour: Column | str,
    size: Number = 0,
    text: Column | str = "",
    anchor: str = "start",
    bold: bool = False,
) -> Column:
    return F.struct(
        *map(F.lit, (layer, kind, *coords, colour, size, text, anchor, bold))
    ).cast(_MARK_SCHEMA)


def rule(left: Number, right: Number, y: Number) -> Column:
    """Build a light horizontal rule on the bottom layer."""
    return _mark(0, "line", (left, y, right, y), GRID_COLOUR, size=0.6)


def box(
    left: Number,
    top: Number,
    right: Number,
    bottom: Number,
    colour: str,
    tooltip: Column | str = "",
) -> Column:
    """Build a filled rectangle that shows `tooltip` on hover."""
    return _mark(1, "box", (left, top, right, bottom), colour, text=tooltip)


def line(
    x: Number,
    y: Number,
    x2: Number,
    y2: Number,
    colour: str,
    tooltip: Column | str = "",
) -> Column:
    """Build a line segment, drawn above boxes. It has round caps, so a zero-length segment renders as a dot."""
    return _mark(2, "line", (x, y, x2, y2), colour, size=1.8, text=tooltip)


def label(
    x: Number,
    y: Number,
    text: Column | str,
    size: Number = 7,
    colour: Column | str = NOTE_COLOUR,
    anchor: str = "start",
    bold: bool = False,
) -> Column:
    """Build a single-line label with the `start`, `middle` or `end` of its baseline anchored at the given point."""
    return _mark(3, "label", (x, y, x, y), colour, size, text, anchor, bold)


def draw(
    df: DataFrame, *marks: Column, keep: tuple[str, ...] = ("entity",)
) -> DataFrame:
    """Explode each input row into one row per mark, dropping marks that are null or have null coordinates or text."""
    marks_df = df.select(*keep, F.inline(F.array(*marks))).dropna(
        subset=["x", "y", "x2", "y2", "text"]
    )
    return marks_df.withColumns(
        {name: F.rint(F.col(name) * 10) / 10 for name in ("x", "y", "x2", "y2")}
    )


def as_svg() -> Column:
    """Render a mark row as an SVG element."""
    kind, text = F.col("kind"), escape_markup("text")
    rect_element = render_template(
        '<rect x="{x}" y="{y}" width="{width}" height="{height}" fill="{colour}"><title>{text}</title></rect>',
        width=F.round(F.col("x2") - F.col("x"), 1),
        height=F.round(F.col("y2") - F.col("y"), 1),
        text=text,
    )
    path_element = render_template(
        '<path d="M{x} {y}L{x2} {y2}" stroke="{colour}" stroke-width="{size}"><title>{text}</title></path>',
        text=text,
    )
    text_element = render_template(
        '<text x="{x}" y="{y}" font-size="{size}" font-weight="{weight}" text-anchor="{anchor}" fill="{colour}">'
        "{text}</text>",
        weight=F.when(F.col("bold"), "bold").otherwise("normal"),
        text=text,
    )
    return (
        F.when(kind == "box", rect_element)
        .when(kind == "line", path_element)
        .otherwise(text_element)
    )
