"""Convert between company codes and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_NAME_BYTES = 255
# Characters that some file systems disallow in names, plus the percent sign used to escape them.
_UNSAFE_CHAR_PATTERN = r'[\x00-\x1f\x7f/\\:*?"<>|%]'
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def _percent_encode(character: Column) -> Column:
    return F.when(
        character.rlike(_UNSAFE_CHAR_PATTERN), F.concat(F.lit("%"), F.hex(character))
    ).otherwise(character)


def file_name(extension: str) -> Column:
    """Build the `file_name` column from `entity`, e.g. `Müller AG.pdf`; null if the name exceeds the byte limit.

    Only unsafe characters and prefixes that would hide the file are percent-encoded: `a%2Fb.pdf`, `%5Fdraft.pdf`.
    """
    entity = F.col("entity")
    characters = F.regexp_extract_all(entity, F.lit("(?s)."), 0)
    stem = F.when(
        entity.rlike(_UNSAFE_CHAR_PATTERN),
        F.array_join(F.transform(characters, _percent_encode), ""),
    ).otherwise(entity)
    for pattern, escape in {r"\A\.": "%2E", r"\A_": "%5F"}.items():
        stem = F.regexp_replace(stem, pattern, escape)
    name = F.concat(stem, F.lit(f".{extension}"))
    return F.when(F.octet_length(name) <= _MAX_NAME_BYTES, name).alias("file_name")


def parse_entity_from_path(path: Column | str) -> Column:
    """Decode the company code from a file's stem. A stem with invalid encoding, like `100%`, is returned unchanged."""
    stem = F.regexp_extract(path, r"([^/]*)\.[^./]*\z", 1)
    is_valid = ~F.try_url_decode(
        F.replace(stem, F.lit(_REPLACEMENT_CHAR), F.lit("?"))
    ).contains(_REPLACEMENT_CHAR)
    return F.when(
        is_valid, F.try_url_decode(F.replace(stem, F.lit("+"), F.lit("%2B")))
    ).otherwise(stem)
