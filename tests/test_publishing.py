"""Tests that published HTML and PDF reports are well-formed and have the expected content."""

import re
from html.parser import HTMLParser
from pathlib import Path

import pyarrow as pa
import pytest

from ledgerkit.formats.pdf_writer import PAGE_HEIGHT, PAGE_WIDTH
from ledgerkit.formats.tasks import FILE_NAME_TOO_LONG_WARNING, deliver_files, pack_text
from ledgerkit.jobs.publishing import publish_documents, publish_pages
from ledgerkit.operators.pnl import profit_and_loss
from ledgerkit.rendering import charts
from ledgerkit.sinks.files import files_folder
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import get_latest_valid_workbooks
from tests.support.pdf import parse_pdf_pages
from tests.support.tables import workbook_row, fact, table
from tests.support.xlsx import revenue_workbook, template_sheets, xlsx

# Synthetic names that would inject HTML if they were not escaped.
COMPANY = "Acme <script>alert(1)</script> & {Sons}"
SLY_UNIT = '</td><img src="x">'
LONG_UNIT = " ".join(f"word{i}" for i in range(40))
BRANCHES = [f"Branch {i:02d}" for i in range(70)]


@pytest.fixture(scope="module")
def inputs(spark):
    rows = [
        ["Retail", "Revenue", 1000, 1234.5],
        [None, "COGS", 600, 700],
        [SLY_UNIT, "G&A", 1, 0.3],
        ["東部", "Revenue", 0, 15.5],
    ]
    branch_rows = [
        [unit, "Revenue", 100 - i] for i, unit in enumerate([LONG_UNIT, *BRANCHES])
    ]
    files = [
        workbook_row(
            1,
            xlsx(
                template_sheets(
                    ["Jan/24", "Feb/24"], rows, [["Retail", "Revenue", 15000]]
                )
            ),
        ),
        workbook_row(2, xlsx(template_sheets(["Jan/24"], branch_rows)), "chain"),
        workbook_row(3, revenue_workbook({"Jan/24": 0}, unit=None), "idle"),
        workbook_row(4, None, "silent"),
    ]
    companies = table(spark, "companies", [("acme", COMPANY, None, None, None)])
    return get_latest_valid_workbooks(table(spark, "workbooks", files)), companies


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.texts = []
        self.tags = set()
        self.open_tags = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        assert not {"src", "href"} & dict(attrs).keys()
        self.tags.add(tag)
        if tag != "meta":
            self.open_tags.append(tag)

    def handle_endtag(self, tag):
        assert self.open_tags.pop() == tag

    def handle_data(self, data):
        if data.strip():
            self.texts.append((self.open_tags[-1], data))

    def within(self, tag):
        return [text for parent_tag, text in self.texts if parent_tag == tag]


@pytest.fixture(scope="module")
def published_pages(spark, inputs, tmp_path_factory):
    out = Output(spark, tmp_path_factory.mktemp("pages"))
    return {row.entity: row for row in publish_pages(*inputs, out).collect()}, out


def test_publishes_one_row_and_file_per_company_with_facts(spark, published_pages):
    rows, out = published_pages
    expected_kpis = (
        "February 2024",
        "$1,250k",
        "$550k",
        "44.0%",
        "44.0%",
        "+25.0%",
        None,
        "-10.0%",
        "pos",
        "neg",
    )
    assert rows["acme"][:-1] == ("acme", COMPANY, *expected_kpis)
    assert rows["idle"][:-1] == (
        "idle",
        "idle",
        "January 2024",
        "$0k",
        "$0k",
        *[None] * 5,
        "neg",
        "neg",
    )
    written_pages = {
        path.stem: path.read_text("utf-8")
        for path in Path(files_folder(out, "pages")).iterdir()
    }
    assert written_pages == {
        entity: rows[entity].page for entity in ("acme", "chain", "idle")
    }
    assert [
        row.entity for row in spark.read.parquet(out.path("rejected")).collect()
    ] == ["silent"]


def test_page_renders_metrics_and_escapes_names(published_pages):
    page = Page(published_pages[0]["acme"].page)
    assert not page.open_tags and "script" not in page.tags
    assert page.within("h1") == [COMPANY]
    assert page.within("b") == ["$1,250k", "$550k", "44.0%", "-10.0%"]
    assert page.within("small")[0] == "+25.0% MoM, n/a YoY"
    assert page.within("td") == [
        *("Retail", "$1,234k", "$534k", "43.3%"),
        *("東部", "$16k", "$16k", "100.0%"),
        *(SLY_UNIT, "$0k", "$-0k", "n/a"),
        *("Jan 2024", "$1,000k", "$399k", "39.9%"),
        *("Feb 2024", "$1,250k", "$550k", "44.0%"),
    ]


def test_page_has_table_row_and_fully_labelled_bar_per_unit(published_pages):
    page = Page(published_pages[0]["chain"].page)
    assert page.within("td")[::4] == [LONG_UNIT, *BRANCHES, "Jan 2024"]
    chart = published_pages[0]["chain"].page.split("<svg")[-1].partition("</svg>")[0]
    labels = sorted(
        (float(y), text)
        for y, text in re.findall(r'<text x="40.0" y="(.*?)".*?>(.*?)<', chart)
    )
    assert "".join(text for _, text in labels[1:]) == "".join([LONG_UNIT, *BRANCHES])
    assert labels[-1][0] < float(re.search(r'viewBox="[^"]* (\S+?)">', chart)[1])
    widths = sorted(map(float, re.findall('<rect .*? width="(.*?)"', chart)))
    assert widths == pytest.approx(
        [widths[-1] * revenue / 100 for revenue in range(30, 101)], abs=0.11
    )


@pytest.fixture(scope="module")
def documents(spark, inputs, tmp_path_factory):
    out = Output(spark, tmp_path_factory.mktemp("documents"))
    manifest = publish_documents(*inputs, out).collect()
    contents = {
        row.entity: Path(files_folder(out, "documents"), row.file_name).read_bytes()
        for row in manifest
    }
    assert all(len(contents[row.entity]) == row.size for row in manifest)
    return {entity: parse_pdf_pages(content) for entity, content in contents.items()}


def test_typical_pdf_has_one_page_with_three_charts(documents):
    assert {entity: len(pages) for entity, pages in documents.items()} == {
        "acme": 1,
        "chain": 3,
        "idle": 1,
    }
    titles = {
        "Revenue and EBITDA, $ thousands",
        "EBITDA margin",
        "Revenue by business unit, $ thousands",
    }
    assert {COMPANY, "February 2024", "$1,250k", "-10.0%", *titles} <= {
        text for *_, text in documents["acme"][0]
    }


def test_long_unit_table_paginates_without_truncation(documents):
    labels = [label for page in documents["chain"] for label in page]
    assert all(0 < x < PAGE_WIDTH and 0 < y < PAGE_HEIGHT for x, y, _ in labels)
    texts = [text for *_, text in labels]
    names = [
        text
        for text in texts[texts.index("Business unit") :]
        if text.startswith(("word", "Branch"))
    ]
    assert "".join(names) == "".join([LONG_UNIT, *BRANCHES])


def test_pdf_preserves_names_and_warns_on_escaped_characters(spark, out):
    names = {
        "western": "Café Müller",
        "polish": "Łódź",
        "cyrillic": "Север",
        "cjk": "東部事業🌱",
        "long": "Long" * 75,
    }
    files = [
        workbook_row(i, revenue_workbook({"Jan/24": 1}, name), code)
        for i, (code, name) in enumerate(names.items())
    ]
    companies = table(
        spark,
        "companies",
        [(code, f"{name} Ltd", None, None, None) for code, name in names.items()],
    )
    manifest = publish_documents(
        get_latest_valid_workbooks(table(spark, "workbooks", files)), companies, out
    ).collect()
    assert {row.entity for row in manifest if row.warning} == {
        "polish",
        "cyrillic",
        "cjk",
    }
    for row in manifest:
        (page,) = parse_pdf_pages(
            Path(files_folder(out, "documents"), row.file_name).read_bytes()
        )
        left_margin_text = "".join(text for x, _, text in page if x == 40)
        unescaped = re.sub(
            r"<U\+(\w+)>", lambda match: chr(int(match[1], 16)), left_margin_text
        )
        assert f"{names[row.entity]} Ltd" in unescaped and unescaped.endswith(
            names[row.entity]
        )


@pytest.mark.parametrize(
    ("publish", "name"), [(publish_pages, "pages"), (publish_documents, "documents")]
)
def test_only_file_names_over_the_length_limit_are_skipped_with_a_warning(
    spark, out, publish, name
):
    codes = ["acme", "東" * 80, "東" * 90, "x" * 300]
    files = [
        workbook_row(i, revenue_workbook({"Jan/24": 1}), code)
        for i, code in enumerate(codes)
    ]
    assert (
        publish(
            get_latest_valid_workbooks(table(spark, "workbooks", files)),
            table(spark, "companies", []),
            out,
        ).count()
        == 4
    )
    assert {path.stem for path in Path(files_folder(out, name)).iterdir()} == set(
        codes[:2]
    )
    skipped_df = (
        spark.read.parquet(out.path(name))
        .where("file_name is null")
        .select("entity", "warning")
    )
    assert dict(skipped_df.collect()) == dict.fromkeys(
        codes[2:], FILE_NAME_TOO_LONG_WARNING
    )


def test_failed_task_publishes_no_partial_file_and_can_be_retried(tmp_path):
    def generate_batches(fail):
        yield pa.record_batch(
            {
                "entity": ["a", "b"],
                "file_name": ["a.html", "b.html"],
                "html": ["whole", "first "],
            }
        )
        if fail:
            raise InterruptedError
        yield pa.record_batch(
            {"entity": ["b"], "file_name": ["b.html"], "html": ["second"]}
        )

    def read_published_files():
        return {path.name: path.read_text() for path in tmp_path.glob("*.html")}

    with pytest.raises(InterruptedError):
        list(deliver_files(generate_batches(fail=True), tmp_path.as_uri(), pack_text))
    assert read_published_files() == {"a.html": "whole"}
    list(deliver_files(generate_batches(fail=False), tmp_path.as_uri(), pack_text))
    assert read_published_files() == {"a.html": "whole", "b.html": "first second"}


def test_trend_chart_scales_bars_and_leaves_gaps_for_missing_months(spark):
    pnl = profit_and_loss(
        table(
            spark,
            "facts",
            [fact("2024-01", 300), fact("2024-02", -100), fact("2024-04", 150)],
        )
    )
    marks = charts.trend_chart(pnl).orderBy("x").collect()
    frame = charts.TREND_FRAME
    january, february, april = (
        mark for mark in marks if mark.kind == "box" and mark.text
    )
    assert january.y2 == february.y == april.y2
    heights = [bar.y2 - bar.y for bar in (january, february, april)]
    assert heights == pytest.approx(
        [heights[0], heights[0] / 3, heights[0] / 2], abs=0.2
    )
    assert april.x - february.x == pytest.approx(2 * (february.x - january.x), abs=0.3)
    assert all(
        frame.left <= mark.x <= mark.x2 <= frame.right
        and frame.top <= mark.y <= frame.bottom
        for mark in marks
    )
