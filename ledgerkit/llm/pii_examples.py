"""Generate labelled training examples from an unlabelled corpus by injecting synthetic PII into its excerpts.

The values include formats that the strict patterns miss, such as national phone numbers and mistyped card numbers.
Non-PII look-alikes are injected as unlabelled hard negatives so that the tagger learns to ignore them. Either may
follow a context cue, and some formats can be distinguished only by that cue.
"""

import itertools
import re
import string
from collections.abc import Sequence
from functools import cache
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerkit.llm.frames import bounded_sample, sanitize_text
from ledgerkit.llm.pii import EXAMPLE_CHARS, MAX_EXAMPLES, SPANS_TYPE

# Digit groupings excluded from negative examples because they match North American phone numbers or IP addresses.
_PII_SHAPE_PATTERN = r"^(#.)?###[^#]###[^#]####$|#\.(#{1,3}\.){2}#"


class Topic(NamedTuple):
    """Templates for one PII `kind` (None for negatives), sampled by `weight`. Templates and cues are `|`-delimited."""

    kind: str | None
    weight: int
    cues: str
    forms: str
    forms_after_cue: str = ""


def _generate_digit_formats(
    prefix: str,
    digit_counts: range,
    sizes: Sequence[int],
    separators: str,
    exclude_pattern: str = "$^",
) -> str:
    """Return all templates that start with `prefix` and have `digit_counts` digits in two to five groups of `sizes`."""
    groupings = (
        x
        for n in range(2, 6)
        for x in itertools.product(sizes, repeat=n)
        if sum(x) in digit_counts
    )
    templates = (
        separator.join("#" * size for size in grouping)
        for grouping in groupings
        for separator in separators
    )
    matching = (
        template
        for template in templates
        if template.startswith("#" * len(prefix))
        and not re.search(exclude_pattern, template)
    )
    return "|".join(prefix + template[len(prefix) :] for template in matching)


# Template placeholders: `#` digit, `D` nonzero digit, `C` first digit of a card, `n` number < 256, `N` number >= 256,
# `Y` year, `M` month, `T` day, `w` word, `W` capitalized word, `U` word in any script, `h` hex digits,
# `R` repeated character, `~` word from the corpus.
TOPICS = (
    Topic(
        "email",
        5,
        "mail|Email:|write to|from|contact",
        "w@w.com|w.w@w.org|w.n@w#.w.com|~.n@w#.w.net|w_wn@w-w.edu|W.W@w.co.uk|w+w@w.w.de|wéw.n@w.fr|~@w.w|~.w@w.es",
    ),
    Topic("ip", 3, "host|IP|server|address|from", "n.n.n.n"),
    Topic(
        "card",
        8,
        "card|Card:|CARD|Visa|card number|credit card|Mastercard|paid with",
        "################|C###############|C##############|C### #### #### ####|C###-####-####-####|C### ###### #####"
        "|C###.####.####.####|C####### ########|C###-######-####|################|C### #### #### ####",
    ),
    Topic(
        "phone",
        16,
        "call|Call me on|Tel.|tel:|phone|Phone:|mobile|fax|ring|dial|reach us at|Telefon|téléphone|teléfono",
        "+D (###) ###-####|+1 (###) ###-####|+D# D# #### ####|+D##########|+D-###-###-####|+D# D ## ## ## ##"
        "|+D# (0)D# #######|00D# D## ### ###|(D##) ###-####|(D##)-###-####|(D##)### ####"
        "|D##-###-####|D##-###-####|D##.###.####|D## ### ####"
        "|1-D##-###-####|0D# #### ####|0D## ### ####|0D### ######|0D ## ## ## ##|0D.##.##.##.##|0D# ########"
        "|0D##/#######|(0D#) ### ## ##|0D-####-####|0D## ### ###|0D#-### ## ##|(0D) #### ####|0D## ## ## ##"
        "|0D#-#######|0D# / ### ####|0D###-#####|(0D###) ######|(0D##) ### ####|0D #### ####|0D-##-##-##-##",
        "D#########|0D#########|D##-####|D## ### ###|D## ## ## ##|D#### #####",
    ),
    Topic("card", 2, "card|paid with", "################"),
    Topic(
        "card",
        3,
        "card|Amex",
        _generate_digit_formats("C###", range(14, 17), (3, 4, 5, 6), " -"),
    ),
    Topic(
        "phone",
        5,
        "call|tel|phone",
        _generate_digit_formats("0D", range(9, 12), (2, 3, 4, 6), " -."),
    ),
    Topic(
        None,
        7,
        "no.|code|number",
        _generate_digit_formats(
            "D", range(5, 13), (1, 2, 3, 4, 5), " -.,/", _PII_SHAPE_PATTERN
        ),
    ),
    Topic(
        None,
        2,
        "ISBN",
        _generate_digit_formats("978", range(13, 14), (1, 2, 3, 4, 5), "- "),
    ),
    Topic(
        None,
        4,
        "ISBN|ISBN:|ISBN-13|ISSN|EAN|isbn",
        "978-#-###-#####-#|978-#-##-######-#|979-#-####-####-#|978##########|#-###-#####-#|#-##-######-X|####-####",
    ),
    Topic(
        None,
        6,
        "order|Order no.|invoice|serial|tracking|ID|ref.|ticket|SKU|item|patent|case|part|timestamp",
        "D####|D######|D#######|D#########|D###########|D############|W-#####|W-Y-######|w#|Y/####|#D#-##|w###-##-w",
        "D##-#######|D###-####-##|0#######|###-#######-#######",
    ),
    Topic(
        None,
        6,
        "about|is|pi|total|costs|population|EUR|up|=|at",
        "n|N|n%|+n|-n.#|$n.##|n.######|#.##############|0.################|0.#########|n,###,###|D.###.###.###"
        "|n.###.###,##|n ###|D ### ### ###|D# ### ###|n,###,###,###.##|+n.####, -n.####|#.###e-##|n + n = N|n/N",
    ),
    Topic(
        None,
        5,
        "in|on|since|years|from|dated",
        "Y|(Y)|Y-Y|Y, Y|Y Y|Y Y Y|Y Y Y Y|Y-M-T|M/T/Y|T.M.Y|T M Y|M:T|M:T:##|Y-M-T M:T|T.M.## M:T|M:T-T:##|Y/Y"
        "|T-M-Y|M-T-##|Y Y Y Y Y|Y Y Y Y|Y/Y/Y",
    ),
    Topic(
        None,
        4,
        "version|Version|build|release|section|Chrome|kernel",
        "#.#.|#.#.#|v#.n|n.#.N.n|n.#.N.n|n.N.n.N|#.#.N.N|n.#.#####|W/n.#.N.n|#.n.#-n-w|Y.M.#",
    ),
    Topic(
        None,
        3,
        "pages|pp.|scores|sizes|numbers|row",
        "n-n|N-N|n n n|D# D# D# D# D#|n, n, n, n|D D D D D D D D|D00 D00 D00|n n N N|[n]|n(#):N-N|N x N",
    ),
    Topic(
        None,
        6,
        "see|doi:|DOI|follow|key|commit",
        "10.N/w.Y.M.###|10.N/w#####-0##-####-#|10.N/######|@w|w @ n|w@#.n.#|w.w.com|w://w.org/w/N|w.w|w.n|Y.#####"
        '|w = "hhhhh"|hhhh|h-h-h|w_w|w-w|W (w)|W. W,|W!!|w***|w%%%|w$$$|U|U U U|U U|w|wéw',
    ),
    Topic(None, 3, "so|ah", "R|R|wR|wwwwww|WW#wW#WwW"),
)
_COMMON_WORDS = "a and are as at be by for has I in is it me my number of on or our the this to was we with you".split()
_VALUE_PREFIXES = ("",) * 16 + ("(", "<", '"', "to:")
_VALUE_SUFFIXES = (" ",) * 10 + (
    "\n",
    "\n",
    ". ",
    ". ",
    ".\n",
    ", ",
    ") ",
    "; ",
    "? ",
    "!! ",
    "### ",
    "%%% ",
    "*** ",
    " | ",
)


def _random_foreign_word(random: Random) -> str:
    base_code_point = random.choice(
        (
            0xA0,
            0xC0,
            random.randrange(0x100, 0x800),
            random.randrange(0x800, 0xD000),
            0x1F600,
        )
    )
    return "".join(
        chr(base_code_point + random.randrange(64)) for _ in range(random.randint(1, 9))
    )


_PLACEHOLDER_GENERATORS = {
    "#": lambda random: random.choice(string.digits),
    "D": lambda random: random.choice("123456789"),
    "C": lambda random: random.choice("344556"),
    "n": lambda random: str(random.randrange(random.choice((10, 256, 256, 256)))),
    "N": lambda random: str(random.randrange(256, random.choice((1000, 10_000)))),
    "Y": lambda random: str(random.randrange(random.choice((1800, 1980, 2000)), 2040)),
    "M": lambda random: f"{random.randint(1, 12):02d}",
    "T": lambda random: f"{random.randint(1, 31):02d}",
    "w": lambda random: "".join(
        random.choices(string.ascii_lowercase, k=random.randint(1, 11))
    ),
    "W": lambda random: "".join(
        random.choices(string.ascii_lowercase, k=random.randint(1, 9))
    ).title(),
    "U": _random_foreign_word,
    "R": lambda random: random.choice(string.printable + 20 * "aeiox")
    * random.randint(20, 60),
    "h": lambda random: random.randbytes(4).hex(),
}


@cache
def _split_choices(listed: str) -> list[str]:
    return listed.split("|")


def filled(template: str, random: Random) -> str:
    """Generate a synthetic value by filling the placeholders in `template`."""
    value = "".join(
        (
            _PLACEHOLDER_GENERATORS[char](random)
            if char in _PLACEHOLDER_GENERATORS
            else char
        )
        for char in template
    )
    return value.upper() if random.random() < 0.1 else value


def _generate_example(
    excerpt: str, random: Random, topics: Sequence[Topic]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Interleave words from `excerpt` with synthetic values, dropping any words that could be real PII."""
    words = [
        word for word in re.findall(r"\S+\s", excerpt) if not re.search("[0-9@]", word)
    ]
    names = re.findall(r"[^\W\d]{1,20}", excerpt) or _COMMON_WORDS
    text = ""
    spans = []
    density = random.choice((0.1, 0.5, 0.8))
    length = (
        EXAMPLE_CHARS if random.random() < 0.95 else random.randrange(EXAMPLE_CHARS)
    )
    while len(text) < length:
        if random.random() < density:
            topic = random.choices(topics, [topic.weight for topic in topics])[0]
            has_cue = random.random() < 0.45
            templates = (
                has_cue and random.random() < 0.3 and topic.forms_after_cue
            ) or topic.forms
            prefix = (
                f"{random.choice(_split_choices(topic.cues))} "
                if has_cue
                else random.choice(_VALUE_PREFIXES)
            )
            value = filled(random.choice(_split_choices(templates)), random).replace(
                "~", random.choice(names)
            )
            start = len(text) + len(prefix)
            if start + len(value) <= EXAMPLE_CHARS:
                is_repeated = (
                    " " not in value
                    and start + 2 * len(value) < EXAMPLE_CHARS
                    and random.random() < 0.2
                )
                starts = [start, start + len(value) + 1][: 1 + is_repeated]
                spans += [
                    (topic.kind, offset, offset + len(value))
                    for offset in starts
                    if topic.kind
                ]
                text += (
                    prefix
                    + " ".join([value] * len(starts))
                    + random.choice(_VALUE_SUFFIXES)
                )
        text += (
            words.pop(0)
            if words and random.random() < 0.7
            else f"{random.choice(_COMMON_WORDS)} "
        )
    return text[:EXAMPLE_CHARS], spans


def generate_synthetic_examples(
    docs: DataFrame,
    count: int = MAX_EXAMPLES,
    text_col: str = "text",
    topics: Sequence[Topic] = TOPICS,
) -> DataFrame:
    """Generate `count` short labelled examples, as `text` and `spans`, from at most `count` excerpts of `docs`."""
    full_text = sanitize_text(text_col)
    draws = F.sequence(F.lit(0), F.lit(min(count // max(docs.count(), 1), 100)))
    excerpt = F.substring(
        full_text,
        F.pmod(F.xxhash64(full_text, "draw"), F.length(full_text) + 1).cast("int"),
        EXAMPLE_CHARS,
    )
    candidates = docs.select(text_col, F.explode(draws).alias("draw")).select(
        excerpt.alias("excerpt")
    )
    sample = bounded_sample(candidates, ["excerpt"], count)
    excerpts = [row.excerpt for row in sample] or [""]
    random = Random(0)
    schema = DataType.fromDDL(f"text string, spans {SPANS_TYPE}")
    examples = [
        _generate_example(excerpts[index % len(excerpts)], random, topics)
        for index in range(count)
    ]
    rows = pa.array(examples, pa.struct(to_arrow_schema(schema)))
    return docs.sparkSession.createDataFrame(pa.Table.from_struct_array(rows), schema)
