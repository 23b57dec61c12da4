"""Main text extraction from web pages by removing each site's template.

Every element subtree is hashed in two ways, and the hashes are counted per host:

- By text. Text repeated verbatim on most of a host's pages is removed, regardless of its position.
- By slot, meaning its structure and position in the page. This detects menus, ads and comments whose text
  varies between pages. The main content also has a recurring slot, so a slot is removed only if it is outside the
  main content on most pages that have it. The same applies to text repeated on a smaller share of the site.

This step does not rely on tags or class names. They are used afterwards for what frequency counts miss: boilerplate
on hosts with few pages, and infrequent elements. On a host with many pages, a class name
is trusted only if it appears on several of them.

Pages are parsed twice, once for counting and once for extraction, so that counting shuffles only hashes.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import to_python_strings
from ledgerkit.llm.frames import iter_slices, sanitize_text, with_computed_columns
from ledgerkit.llm.html_outline import Outline, outline, text_digest
from ledgerkit.llm.page_layout import Layout, get_block_indices
from ledgerkit.operators.skew import join_lookup
from ledgerkit.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class TemplateRule:
    """Inclusive thresholds on how many of a host's distinct pages must contain a subtree for it to count as template."""

    min_pages: int = 5
    # Articles quote and copy each other, so text that could be main content must appear on most pages.
    share_in_content: float = 0.6
    # Outside the main content, a lower threshold also catches the templates of small site sections.
    share_beside_content: float = 0.02
    # Minimum ratio of occurrences outside the main content to occurrences inside it.
    beside_odds: int = 2
    # On hosts with at least this many pages, a class or id name is trusted only if it recurs.
    pages_to_judge_names: int = 20


class PageHashes(NamedTuple):
    """A page's distinct hashes, grouped by kind and by whether they occur inside or outside the main content."""

    texts_within: list[int]
    texts_beside: list[int]
    slots_within: list[int]
    slots_beside: list[int]
    names: list[int]


class _Template(NamedTuple):
    everywhere: set[int] | None
    beside_story: set[int] | None
    trusted_names: set[int] | None


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


def _get_block_texts(page: Outline, blocks: set[int]) -> list[str]:
    return [page.blocks[index] for index in sorted(blocks)]


def page_census(markup: str) -> tuple[int, PageHashes]:
    """Return a hash of the page's content, extracted without a site template, and the hashes of its subtrees."""
    page = outline(markup)
    layout = Layout(page)
    content = layout.story(layout.furniture)
    content_subtrees = list(filter(layout.count_in(content.blocks), page.subtrees))
    texts = {x.digest for x in content_subtrees}
    slots = {x.slot for x in content_subtrees}
    other_texts = {x.digest for x in page.subtrees} - texts
    other_slots = {x.slot for x in page.subtrees} - slots
    hashes = (
        texts,
        other_texts,
        slots,
        other_slots,
        {x.name for x in page.subtrees if x.hint},
    )
    return text_digest(
        _get_block_texts(page, layout.cleaned(content, set()))
    ), PageHashes(*map(sorted, hashes))


def _compute_hash_columns(markup: pa.Array) -> list[tuple]:
    return list(zip(*map(page_census, to_python_strings(markup)), strict=True))


def detect_site_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return the hashes to remove (`everywhere`, `beside_story`) and the `trusted_names` of each `host` with enough pages.

    Pages are deduplicated by content so that copies of an article are not mistaken for a template. The share thresholds
    bound each host's arrays by a multiple of its mean subtree count per page, regardless of its page count.
    """
    with_host = pages.select(
        extract_host(sanitize_text("url")).alias("host"), "html"
    ).where("host is not null")
    schema = f"identity long, census struct<{', '.join(f'{name}: array<long>' for name in PageHashes._fields)}>"
    hashed = with_computed_columns(
        with_host, sanitize_text("html"), _compute_hash_columns, schema
    )
    distinct_pages = materialize(
        hashed.groupBy("host", "identity").agg(F.min("census").alias("census")),
        "subtrees",
    )
    hosts = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    hosts = materialize(hosts.where(F.col("host_pages") >= rule.min_pages), "hosts")

    def build_hash_struct(name: str) -> Column:
        kind, _, region = name.partition("_")
        hashes = F.col("census")[name].alias("hashes")
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(region == "beside").alias("is_beside"),
            hashes,
        )

    kind, page_count, outside_count, host_pages = map(
        F.col, ("kind", "pages", "beside", "host_pages")
    )
    recurring = (
        distinct_pages.select(
            "host", F.inline(F.array(*map(build_hash_struct, PageHashes._fields)))
        )
        .select("host", "kind", "is_beside", F.explode("hashes").alias("hash"))
        .groupBy("host", "kind", "hash")
        .agg(F.count("*").alias("pages"), F.count_if("is_beside").alias("beside"))
        .where(page_count >= F.when(kind == "names", 2).otherwise(rule.min_pages))
    )
    conditions = _Template(
        everywhere=(kind == "texts")
        & (page_count / host_pages >= rule.share_in_content),
        beside_story=outside_count >= rule.beside_odds * (page_count - outside_count),
        trusted_names=kind == "names",
    )
    with_host_counts = join_lookup(recurring, hosts, ["host"], ["hash"])
    frequent = with_host_counts.where(
        page_count / host_pages >= rule.share_beside_content
    )
    templates = frequent.groupBy("host").agg(
        *(
            F.collect_list(F.when(condition, F.col("hash"))).alias(name)
            for name, condition in conditions._asdict().items()
        )
    )
    trusted_names = F.when(
        host_pages >= rule.pages_to_judge_names, F.coalesce("trusted_names", F.array())
    )
    return (
        hosts.join(templates, "host", "left")
        .withColumn("trusted_names", trusted_names)
        .drop("host_pages")
    )


def _extract_page_text(page: Outline, template: _Template) -> dict:
    layout = Layout(page, template.trusted_names)
    outside_hashes = template.beside_story or ()
    removed = get_block_indices(
        x for x in page.subtrees if x.digest in (template.everywhere or ())
    )
    recurring = [
        x
        for x in page.subtrees
        if x.digest in outside_hashes or x.slot in outside_hashes
    ]
    # If the recurring slots contain all the prose, this page has its main content where most pages have boilerplate.
    boilerplate = removed | layout.furniture
    candidates = get_block_indices(recurring)
    content = layout.story(
        boilerplate | candidates
        if layout.has_prose(boilerplate | candidates)
        else boilerplate
    )
    count_in_content = layout.count_in(content.blocks)
    removed |= get_block_indices(x for x in recurring if not count_in_content(x))
    retained = layout.cleaned(content, removed)
    chars = [
        sum(map(len, texts))
        for texts in (
            page.blocks,
            _get_block_texts(page, removed),
            _get_block_texts(page, retained),
        )
    ]
    return {
        "text": " ".join(_get_block_texts(page, retained)),
        "template_chars": chars[1],
        "markup_chars": chars[0] - sum(chars[1:]),
    }


def _extract_partition(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["html"])
    ):
        records = [
            _extract_page_text(
                outline(markup),
                _Template(*(None if x is None else set(x.tolist()) for x in hashes)),
            )
            for markup, *hashes in zip(
                *(
                    to_python_strings(chunk[name])
                    for name in ("html", *_Template._fields)
                ),
                strict=True,
            )
        ]
        texts = pa.RecordBatch.from_pylist(records)
        yield pa.record_batch(
            [chunk["page_id"], chunk["url"], *texts.columns],
            ["page_id", "url", *texts.schema.names],
        )


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Extract the main content of each (`page_id`, `url`, `html`) row as `text`, joining blocks with a single space.

    `template_chars` counts characters removed as site template, and `markup_chars` those then removed based on markup.

    Null HTML and pages containing only template and boilerplate produce empty text. A page without a host has no
    template. The thresholds in `rule` are inclusive, and if two elements have equal shares of the prose, neither is
    selected as the sole main content. Duplicate rows each produce a result, other columns are ignored,
    and empty input produces empty output. Runtime is linear in page length, regardless of nesting depth.
    """
    templates = materialize_with_cleanup(
        lambda: detect_site_templates(pages, rule), "templates"
    )
    with_host = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
        extract_host(sanitize_text("url")).alias("host"),
    )
    return join_lookup(with_host, templates, ["host"], ["page_id"], "left").mapInArrow(
        _extract_partition,
        "page_id long, url string, text string, template_chars long, markup_chars long",
    )
