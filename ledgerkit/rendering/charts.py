"""The report's three charts as marks: revenue and EBITDA, EBITDA margin, and revenue by business unit."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.display import format_amount, format_money, format_percent
from ledgerkit.functions.markup import wrap_text
from ledgerkit.functions.months import CHART_CAPTION, SHEET_HEADING
from ledgerkit.functions.ratios import margin
from ledgerkit.operators.ordering import number_rows
from ledgerkit.operators.skew import join_lookup
from ledgerkit.rendering.marks import (
    EBITDA_COLOUR,
    REVENUE_COLOUR,
    TEXT_COLOUR,
    box,
    draw,
    label,
    line,
    rule,
)
from ledgerkit.scratch import materialize


class Frame(NamedTuple):
    """A bounding box in page coordinates."""

    left: float
    top: float
    right: float
    bottom: float

    @property
    def width(self) -> float:
        return self.right - self.left

    @property
    def height(self) -> float:
        return self.bottom - self.top

    def plot(self, label_width: float = 44, right_margin: float = 12) -> "Frame":
        """Return the plot area, excluding the title and axis labels."""
        return Frame(
            self.left + label_width,
            self.top + 24,
            self.right - right_margin,
            self.bottom - 16,
        )


TREND_FRAME = Frame(40, 170, 555, 340)
MARGIN_FRAME = Frame(40, 352, 555, 502)
# Covers only the unit chart's title and margins. Each line of a wrapped unit name adds `LINE_HEIGHT`.
UNIT_FRAME = Frame(40, 0, 555, 30)
UNIT_TITLE = "Revenue by business unit, $ thousands"
LINE_HEIGHT = 14

_NAME_WRAP_WIDTH = 34
_MONTH_LABEL_WIDTH = 40
_GRID_STEPS = 4


def _title(frame: Frame, text: str) -> Column:
    return label(
        frame.left, frame.top + 10, text, size=9, colour=TEXT_COLOUR, bold=True
    )


def _with_axes(pnl: DataFrame, plot: Frame, *series: str) -> DataFrame:
    """Add each month's `x` and `slot` width, and a per-company y-axis that has round tick steps and includes 0."""
    company_window = Window.partitionBy("entity")
    values = [F.col(name).cast("double") for name in series]
    with_bounds = pnl.withColumns(
        {
            "low": F.min(F.least(F.lit(0.0), *values)).over(company_window),
            "high": F.max(F.greatest(F.lit(0.0), *values)).over(company_window),
            "months_before": F.months_between(
                "date", F.min("date").over(company_window)
            ),
            "months_after": F.months_between(
                F.max("date").over(company_window), "date"
            ),
        }
    )
    raw_step = (
        F.coalesce(F.nullif(F.col("high") - F.col("low"), F.lit(0.0)), F.lit(1.0))
        / _GRID_STEPS
    )
    magnitude = F.pow(10, F.floor(F.log10(raw_step)))
    rounded_step = F.coalesce(
        *[
            F.when(raw_step <= magnitude * factor, magnitude * factor)
            for factor in (1, 2, 5)
        ],
        magnitude * 10,
    )
    step = F.col("step")
    slot_width = plot.width / (F.col("months_before") + F.col("months_after") + 1)
    first_tick = F.floor(F.col("low") / step)
    return with_bounds.withColumn("step", rounded_step).withColumns(
        {
            "first_tick": first_tick,
            "last_tick": F.greatest(F.ceil(F.col("high") / step), first_tick + 1),
            "slot": slot_width,
            "x": plot.left + (F.col("months_before") + 0.5) * slot_width,
        }
    )


def _y_position(value: Column, plot: Frame) -> Column:
    tick_offset = value.cast("double") / F.col("step") - F.col("first_tick")
    return (
        plot.bottom
        - tick_offset / (F.col("last_tick") - F.col("first_tick")) * plot.height
    )


def _tooltip(series_name: str, formatted_value: Column) -> Column:
    return F.concat(
        F.date_format("date", CHART_CAPTION), F.lit(f" {series_name} "), formatted_value
    )


def _time_series_chart(
    monthly_df: DataFrame,
    plot: Frame,
    line_series: str,
    line_tip: Column | str,
    tick_text: Callable[[Column], Column],
    headings: list[Column],
    bars: list[Column],
) -> DataFrame:
    """Draw the axes, `headings`, a line for `line_series` and any `bars` from the output of `_with_axes`."""
    date_window = Window.partitionBy("entity").orderBy("date")
    points = monthly_df.withColumn("y", _y_position(F.col(line_series), plot))
    previous_point = F.lag(F.when(F.col("y").isNotNull(), F.struct("x", "y"))).over(
        date_window
    )
    points = points.withColumn("before", F.coalesce(previous_point, F.struct("x", "y")))
    is_labelled = (
        F.col("months_after") % F.ceil(_MONTH_LABEL_WIDTH / F.col("slot")) == 0
    )
    monthly_marks = draw(
        points,
        *bars,
        line(
            F.col("before.x"),
            F.col("before.y"),
            F.col("x"),
            F.col("y"),
            EBITDA_COLOUR,
            line_tip,
        ),
        F.when(
            is_labelled,
            label(
                F.col("x"),
                plot.bottom + 11,
                F.date_format("date", SHEET_HEADING),
                anchor="middle",
            ),
        ),
    )

    latest_per_company = monthly_df.where(F.col("months_after") == 0)
    ticks = latest_per_company.withColumn(
        "tick", F.explode(F.sequence("first_tick", "last_tick"))
    )
    tick_value = F.col("tick") * F.col("step")
    axis_marks = draw(
        ticks.withColumn("y", _y_position(tick_value, plot)),
        rule(plot.left, plot.right, F.col("y")),
        label(plot.left - 4, F.col("y") + 2.5, tick_text(tick_value), anchor="end"),
        *[F.when(F.col("tick") == F.col("last_tick"), heading) for heading in headings],
    )
    return monthly_marks.unionByName(axis_marks)


def trend_chart(pnl: DataFrame, tips: bool = True) -> DataFrame:
    """Draw monthly revenue bars and an EBITDA line on a shared axis. `tips` enables tooltips (screen only)."""
    plot = TREND_FRAME.plot()
    right = TREND_FRAME.right
    legend_y = TREND_FRAME.top + 10
    x = F.col("x")
    half_width = F.least(F.col("slot") * 0.35, F.lit(9.0))
    revenue = F.col("revenue")
    top = _y_position(F.greatest(revenue, F.lit(0)), plot)
    bottom = _y_position(F.least(revenue, F.lit(0)), plot)
    bar_tooltip = _tooltip("revenue", format_money(revenue)) if tips else ""
    return _time_series_chart(
        _with_axes(pnl, plot, "revenue", "ebitda"),
        plot,
        line_series="ebitda",
        line_tip=_tooltip("EBITDA", format_money(F.col("ebitda"))) if tips else "",
        tick_text=lambda value: F.call_function(
            "format_number", value, F.lit("#,##0.####")
        ),
        headings=[
            _title(TREND_FRAME, "Revenue and EBITDA, $ thousands"),
            box(right - 108, legend_y - 6, right - 102, legend_y, REVENUE_COLOUR),
            label(right - 98, legend_y, "Revenue"),
            line(right - 56, legend_y - 3, right - 46, legend_y - 3, EBITDA_COLOUR),
            label(right - 41, legend_y, "EBITDA"),
        ],
        bars=[
            box(
                x - half_width, top, x + half_width, bottom, REVENUE_COLOUR, bar_tooltip
            )
        ],
    )


def margin_chart(pnl: DataFrame, tips: bool = True) -> DataFrame:
    """The monthly EBITDA margin as a line, broken where there is no revenue. Only a screen can show the `tips`."""
    plot = MARGIN_FRAME.plot()
    return _time_series_chart(
        _with_axes(pnl, plot, "ebitda_margin"),
        plot,
        line_series="ebitda_margin",
        line_tip=_tooltip("margin", format_percent(margin("ebitda"))) if tips else "",
        tick_text=lambda value: F.call_function("format_number", value, F.lit("0.##%")),
        headings=[_title(MARGIN_FRAME, "EBITDA margin")],
        bars=[],
    )


def wrap_unit_names(units: DataFrame, unit_name: Column) -> DataFrame:
    """Explode a materialized `unit_table` into one row per line of each wrapped `unit_name`.

    `part` is the 0-based line index within the name and `position` is the 1-based line number within the company.
    `low` and `high` are the bounds of the company's revenue axis.
    """
    revenue = F.col("revenue").cast("double")
    zero = F.lit(0.0)
    bounds = F.least(F.min(revenue), zero).alias("low"), F.greatest(
        F.max(revenue), zero
    ).alias("high")
    axes = materialize(units.groupBy("entity").agg(*bounds), "revenue-axes")
    ranked = join_lookup(units, axes, ["entity"], ["position"]).withColumnRenamed(
        "position", "rank"
    )
    lines = ranked.select(
        "*", F.posexplode(wrap_text(unit_name, _NAME_WRAP_WIDTH)).alias("part", "name")
    )
    return number_rows(lines, ["entity"], ["rank", "part"])


def unit_bar(left: float, right: float, baseline: Column) -> Column:
    """Build the revenue bar for a unit's first `wrap_unit_names` row, on an axis from `left` to `right`."""
    revenue = F.col("revenue").cast("double")
    low = F.col("low")
    scale = F.coalesce(
        F.try_divide(F.lit(right - left), F.col("high") - low), F.lit(0.0)
    )
    start, end = (
        left + (bound_fn(revenue, F.lit(0.0)) - low) * scale
        for bound_fn in (F.least, F.greatest)
    )
    bar = box(
        start,
        baseline - 7,
        end,
        baseline + 1,
        REVENUE_COLOUR,
        format_money(F.col("revenue")),
    )
    return F.when(F.col("part") == 0, bar)


def unit_chart(lines: DataFrame) -> DataFrame:
    """Draw each unit's full name and horizontal revenue bar, largest first, from the output of `wrap_unit_names`."""
    plot = UNIT_FRAME.plot(label_width=190, right_margin=60)
    y = 20 + F.col("position") * LINE_HEIGHT
    return draw(
        lines,
        F.when(F.col("position") == 1, _title(UNIT_FRAME, UNIT_TITLE)),
        label(UNIT_FRAME.left, y, F.col("name")),
        unit_bar(plot.left, plot.right, y),
        F.when(
            F.col("part") == 0,
            label(UNIT_FRAME.right, y, format_amount(F.col("revenue")), anchor="end"),
        ),
    )
