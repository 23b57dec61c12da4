"""All addresses and numbers in these tests are synthetic."""

import itertools
import re
from random import Random

import numpy as np
import pytest

from ledgerkit.llm import tagger
from ledgerkit.llm.pii import (
    MARGIN_CHARS,
    SPANS_TYPE,
    WINDOW_CHARS,
    find_personal_data,
    redact,
    train_tagger,
)
from ledgerkit.llm.pii_examples import TOPICS, filled, generate_synthetic_examples
from ledgerkit.llm.pii_patterns import certain_spans
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_sample_texts

# Formats held out from the test model's training data.
UNSEEN_FORMATS = {
    "phone": [
        "0D## ## ####",
        "0D#.####.####",
        "(0D#) ####-####",
        "0D ### ## ## ##",
        "00D# D## #######",
    ]
    + ["(D##)###-####"],
    "card": ["C### ###### ####", "C###-####-####-###"],
    "email": ["wöw_w@w.w.at"],
    None: [
        "979-##-###-####-#",
        "n.###########",
        "Y-M-T Y-M-T",
        "D#.###.###.###",
        "n.n.N.N",
        "10.N/w.w.N",
    ]
    + ["N,N", "Y M T"],
}


@pytest.fixture(scope="module")
def model(spark, samples):
    held_out_formats = {fmt for formats in UNSEEN_FORMATS.values() for fmt in formats}
    topics = [
        x._replace(
            forms="|".join(
                fmt for fmt in x.forms.split("|") if fmt not in held_out_formats
            )
        )
        for x in TOPICS
    ]
    assert not held_out_formats & {
        fmt for topic in topics for fmt in topic.forms_after_cue.split("|")
    }
    return train_tagger(
        generate_synthetic_examples(
            documents(spark, [*read_sample_texts(samples), *EDGE_CASE_TEXTS]),
            topics=topics,
        )
    )


def reference_pii_matches(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_checksum(value):
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
        )

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and not luhn_checksum(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, x)
        for kind, (pattern, is_valid) in enumerate(detectors)
        for x in re.finditer(pattern, text)
        if is_valid(x[0])
    )
    return sorted((x.start(), kind, x.end()) for kind, x in matches)


def path_scores(model, symbols):
    """Score every tag sequence with a reference LSTM that processes one character at a time."""
    scores = 0
    for direction, order in enumerate((slice(None), slice(None, None, -1))):
        hidden = cell = np.zeros(model.output.shape[2])
        outputs = []
        for character in symbols[order]:
            z = model.gates[direction] @ np.concatenate(
                [hidden, model.embedding[:, character], [1]]
            )
            input_gate, forget_gate, output_gate, _ = np.split(
                0.95 / (1 + np.exp(-2 * z)), 4
            )
            cell = forget_gate * cell + input_gate * np.tanh(np.split(z, 4)[3])
            hidden = output_gate * np.tanh(cell)
            outputs.append(model.output[direction] @ hidden)
        scores = scores + np.array(outputs)[order]
    paths = itertools.product(range(len(model.transition)), repeat=len(symbols))
    return {
        x: scores[range(len(x)), x].sum() + model.transition[(0, *x), (*x, 0)].sum()
        for x in paths
    }


def random_tagger(rng):
    return tagger.Tagger(
        *(rng.normal(size=weights.shape) for weights in tagger.init_tagger(1, rng))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = random_tagger(rng)
    symbols = rng.integers(9, size=5)
    tags = (0, 1, 2, 0, 1)
    gradients = tagger.compute_gradients(
        model, symbols[:, None], np.array(tags)[:, None]
    )
    for name, weights in model._asdict().items():
        delta = rng.normal(size=weights.shape) * 1e-7
        scores_plus, scores_minus = (
            path_scores(model._replace(**{name: weights + x}), symbols)
            for x in (delta, -delta)
        )
        losses = [
            np.logaddexp.reduce(list(scores.values())) - scores[tags]
            for scores in (scores_plus, scores_minus)
        ]
        assert (getattr(gradients, name) * delta).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-4
        )


def test_decode_returns_highest_scoring_path():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 6, 1, 5, 2])
    for _ in range(20):
        model = random_tagger(rng)
        symbols = rng.integers(9, size=20)
        starts = rng.integers(14, size=5)
        decoded = tagger.decode(model, symbols, starts, lengths)
        for window, (start, length) in enumerate(zip(starts, lengths, strict=True)):
            scores = path_scores(model, symbols[start : start + length])
            assert tuple(decoded.get(window, [0] * length)) == max(
                scores, key=scores.get
            )


def test_certain_spans_match_reference_regexes():
    rng = Random(0)
    fragments = ["a", "b.c", "@", ".", "-", " ", "+", "(", "é", "٣"]
    fragments += ["1", "0", "255", "256", "1.2.3", "555 0100", "4111" + "1" * 12]
    for text in ("".join(rng.choices(fragments, k=12)) for _ in range(20_000)):
        assert certain_spans(text) == reference_pii_matches(text), text
    assert certain_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1") == []


def test_tagger_redacts_pii_missed_by_patterns_without_false_positives(spark, model):
    texts = {
        "Call me on (415) 555-0134 or mail jo.doe@example.org today": "Call me on [PHONE] or mail [EMAIL] today",
        "😀 My card is 4111 1111 1111 1112 and my host 192.0.2.17 now": "😀 My card is [CARD] and my host [IP] now",
        **{
            text: text
            for text in [
                "Version 2.0.1 came out on 2024-03-15 and costs $12.50, up 15% since 2019."
            ]
        },
        **{text: text or "" for text in EDGE_CASE_TEXTS},
    }
    assert [
        row.text for row in redact(documents(spark, texts), model).collect()
    ] == list(texts.values())


def test_keeps_non_pii_numbers_and_redacts_national_phone_numbers(spark, model):
    non_pii_texts = [
        "The book has ISBN 978-0-306-40615-7 on its cover.",
        "Pi is roughly 3.14159265358979 and never ends.",
        "The club won in 2019 2020 2021 2022 and then lost.",
        "Update the browser to 120.0.6099.109 today.",
        "Der Bau kostete 1.234.567.890 Euro.",
        "The paper is at doi:10.1016/j.cell.2019.05.031 in full.",
        "Your order 4155550134 left",
        "a" * 3000,
    ]
    phones = ["020 7946 0958", "01 23 45 67 89", "030 12345678", "0161 496 0000"]
    texts = {
        f"The desk is on {phone} all day": "The desk is on [PHONE] all day"
        for phone in phones
    }
    texts |= {text: text for text in non_pii_texts} | {
        "Please call 4155550134 now": "Please call [PHONE] now"
    }
    assert [
        row.text for row in redact(documents(spark, texts), model).collect()
    ] == list(texts.values())


def test_precision_and_recall_on_held_out_formats(spark, model, record_property):
    rng = Random(0)
    contexts = [
        ("", ""),
        ("Somebody left ", " behind."),
        ("Dort steht ", ", sonst nichts"),
        ("Notes\n", "\nEnd"),
    ] * 10
    cases = [
        (kind, filled(fmt, rng), *x)
        for kind, formats in UNSEEN_FORMATS.items()
        for fmt in formats
        for x in contexts
    ]
    rows = find_personal_data(
        documents(spark, [prefix + x + suffix for _, x, prefix, suffix in cases]), model
    ).collect()
    predicted = {
        (row.doc_id, n)
        for row in rows
        for x in row.spans
        for n in range(x.start, x.end)
    }
    expected = {
        (doc_id, len(prefix) + n)
        for doc_id, (kind, x, prefix, _) in enumerate(cases)
        if kind
        for n in range(len(x))
    }
    precision = len(predicted & expected) / len(predicted)
    recall = len(predicted & expected) / len(expected)
    record_property("precision and recall", (precision, recall))
    assert precision >= 0.9 and recall >= 0.9


def test_learns_short_letter_specific_spans_from_labels(spark):
    rng, rows = Random(0), []
    for prefix, suffix in (
        (" ".join(prose(rng, 3)), " ".join(prose(rng, 3))) for _ in range(300)
    ):
        rows += (
            f"{prefix} QX {suffix}",
            [("email", len(prefix) + 1, len(prefix) + 3)],
        ), (f"{prefix} AB {suffix}", [])
    trained_model = train_tagger(
        spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}"), steps=200
    )
    redacted_df = redact(
        documents(spark, ["please write QX and never AB again"]), trained_model
    )
    assert redacted_df.first().text == "please write [EMAIL] and never AB again"


def test_hard_example_mining_returns_exactly_the_mispredicted_examples():
    rng = np.random.default_rng(2)
    model = random_tagger(rng)
    symbols = rng.integers(9, size=(4, 12))
    tags = np.array(
        [
            max((scores := path_scores(model, column)), key=scores.get)
            for column in symbols.T
        ]
    ).T
    tags[0, [3, 8]] = (tags[0, [3, 8]] + 1) % 3
    assert tagger.find_hard_examples(model, symbols, tags).tolist() == [3, 8]


def test_detects_span_once_across_window_boundary(spark, model):
    filler = " ".join(prose(Random(0), 400))
    boundary = WINDOW_CHARS - 2 * MARGIN_CHARS
    starts = range(boundary - 2 * MARGIN_CHARS, boundary + 2 * MARGIN_CHARS)
    docs = documents(
        spark,
        [f"{filler[: start - 2]}x 415-555-0134 {filler}" for start in starts],
        "spans",
    )
    assert [row.spans for row in find_personal_data(docs, model).collect()] == [
        [("phone", n, n + 12)] for n in starts
    ]


def test_accuracy_on_unseen_documents(spark, samples, model):
    pii_pattern = re.compile(
        r"\b[0-9]{16}\b|[\w.]+@[\w.]+|\+1 \([0-9]{3}\) [0-9-]{8}|(?:[0-9]+\.){3}[0-9]+"
    )
    rows = find_personal_data(
        documents(spark, read_sample_texts(samples, "sf0.01")), model
    ).collect()
    expected = {
        (row.doc_id, n)
        for row in rows
        for x in pii_pattern.finditer(row.text)
        for n in range(*x.span())
    }
    predicted = {
        (row.doc_id, n)
        for row in rows
        for x in row.spans
        for n in range(x.start, x.end)
    }
    assert len(predicted & expected) >= 0.98 * len(predicted | expected)
    assert all(set(row.certain_spans) <= set(row.spans) for row in rows)
    assert any(row.certain_spans != row.spans for row in rows)


def test_handles_empty_inputs(spark, model):
    assert find_personal_data(documents(spark, []), model).collect() == []
    assert generate_synthetic_examples(documents(spark, []), count=5).count() == 5
    with pytest.raises(ValueError, match="no labelled spans"):
        train_tagger(
            spark.createDataFrame(
                [(None, None), ("a", [("name", 0, 1)])],
                f"text string, spans {SPANS_TYPE}",
            )
        )
