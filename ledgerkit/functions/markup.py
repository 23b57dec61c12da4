"""Column expressions for building HTML and XML strings."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}


def escape_markup(text: Column | str) -> Column:
    """Escape HTML and XML special characters in `text`."""
    result = F.col(text) if isinstance(text, str) else text
    for character, entity in _ENTITIES.items():
        result = F.replace(result, F.lit(character), F.lit(entity))
    return result


def render_template(template: str, **values: Column) -> Column:
    """Replace each `{name}` in `template` with `values[name]`, falling back to the column of that name.

    Values are not escaped, and the result is null if any value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat(*parts)


def wrap_text(text: Column, width: int) -> Column:
    """Wrap `text` into one or more lines of up to `width` characters, breaking at whitespace where possible."""
    lines = F.regexp_extract_all(
        text, F.lit(rf"[^\r\n]{{1,{width}}}(?:\s|\z)|[^\r\n]{{1,{width}}}"), 0
    )
    return F.when(F.size(lines) > 0, lines).otherwise(F.array(F.lit("")))


def escape_code_points(text: Column, pattern: str, escape_format: str) -> Column:
    """Replace each character of `text` that matches `pattern` with its code point, formatted with `escape_format`."""

    def escape_character(character: Column) -> Column:
        return F.when(
            character.rlike(pattern), F.format_string(escape_format, F.ascii(character))
        ).otherwise(character)

    return F.when(
        text.rlike(pattern),
        F.array_join(F.transform(F.split(text, ""), escape_character), ""),
    ).otherwise(text)


def concat_ordered(text: Column, *order_by: Column | str) -> Column:
    """Aggregate function: concatenate the group's `text` values, sorted by `order_by`."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text.alias("_text"))))["_text"],
        "",
    )
