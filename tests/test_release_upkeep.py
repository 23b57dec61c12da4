"""Tests for verifying, restoring and comparing releases, using synthetic files and simulated corruption."""

import hashlib
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerkit.jobs.releasing import roll_back
from ledgerkit.operators.ledger import postings
from ledgerkit.operators.pnl import profit_and_loss
from ledgerkit.operators.revisions import diff_statements
from ledgerkit.paths import ClusterPath
from ledgerkit.sinks import releases as release_store
from ledgerkit.sinks.releases import ReleaseStore
from ledgerkit.sinks.seals import find_checksum_mismatches, write_checksums
from ledgerkit.sinks.tables import Output
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.stops import stopping_at
from tests.support.tables import day, line, table

FILES = {
    "kept.pdf": b"kept",
    "lost 100%.pdf": b"lost",
    "東京.pdf": b"same size",
    "empty.csv": b"",
    "raw.gz": b"no gzip",
}


def publish(out, value, open_draft=ReleaseStore.adding):
    with open_draft(ReleaseStore(out), "numbers") as draft:
        draft.write("value", out.spark.range(value, value + 1, numPartitions=1))


def read_live_value(out):
    return ReleaseStore(out).get().read("value").first().id


def test_checksums_detect_all_mismatch_types_and_block_rollback(out):
    with ReleaseStore(out).adding("numbers") as draft:
        folder = Path(draft.folder)
        for name, content in FILES.items():
            (folder / name).write_bytes(content)
        checksums = write_checksums(draft)
    assert_same_rows(
        checksums,
        [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in FILES.items()
        ],
    )
    publish(out, 2)

    (folder / "lost 100%.pdf").unlink()
    (folder / "東京.pdf").write_bytes(b"SAME SIZE")
    (folder / "odd.pdf").write_bytes(b"x")
    (folder / ".side-file").write_bytes(b"x")
    expected = [
        ("lost 100%.pdf", "missing", 4, None),
        ("東京.pdf", "altered", 9, 9),
        ("odd.pdf", "unexpected", None, 1),
    ]
    assert_same_rows(find_checksum_mismatches(ReleaseStore(out).get(1)), expected)
    with pytest.raises(ValueError, match="lost 100%.pdf is missing"):
        roll_back(out, 1)
    assert read_live_value(out) == 2


def test_checksums_are_written_and_verified_on_mounted_path(spark, mounted):
    store = ReleaseStore(Output(spark, f"{mounted}/out put"))
    with store.adding("numbers") as draft:
        draft.write("value", spark.range(2, numPartitions=2))
        assert write_checksums(draft).count() == 2
    assert collect_rows(find_checksum_mismatches(store.get())) == []


def test_rollback_is_atomic_and_idempotent(out):
    publish(out, 1)
    publish(out, 2)
    with stopping_at(ClusterPath, "move_to"):
        roll_back(out, 1)
    assert read_live_value(out) == 2
    assert [roll_back(out, 1).number for _ in range(2)] == [3, 3]
    assert read_live_value(out) == 1
    assert collect_rows(ReleaseStore(out).get(2).read("value")) == [(2,)]
    publish(out, 4)
    assert (ReleaseStore(out).numbers(), read_live_value(out)) == ([1, 2, 3, 4], 4)
    with pytest.raises(LookupError, match="holds no release 9"):
        roll_back(out, 9)


def test_restored_release_is_not_overwritten_while_live(spark, out, monkeypatch):
    for value in (1, 2):
        publish(out, value, ReleaseStore.replacing)
        monkeypatch.setattr(release_store, "_made_here", {})
    roll_back(out, 1)
    with ReleaseStore(out).replacing("numbers") as draft:
        draft.write("value", spark.range(4, 5))
        assert read_live_value(out) == 1
    assert read_live_value(out) == 4
    with pytest.raises(LookupError, match="release 2 has been replaced"):
        roll_back(out, 2)


def test_diff_statements_matches_hand_computed_amounts(spark):
    def build_statements(*lines):
        return profit_and_loss(
            postings(table(spark, "ledger", [line("2024-02-01", 100), *lines]))
        )

    before = build_statements(line("2024-01-31", 7), line("2024-02-01", 30, "COGS"))
    after = build_statements(
        line("2024-02-01", "29.9999", "COGS"), line("2024-02-09", "0.0001", "G&A")
    )
    jan = day("2024-01")
    feb = day("2024-02")
    delta = Decimal("0.0001")
    dropped = {"revenue": 7, "cogs": 0, "gross_profit": 7, "opex": 0, "ebitda": 7}
    expected = [
        *(
            ("acme", jan, name, amount, None, -amount, "dropped")
            for name, amount in dropped.items()
        ),
        ("acme", feb, "cogs", 30, 30 - delta, -delta, "revised"),
        ("acme", feb, "gross_profit", 70, 70 + delta, delta, "revised"),
        ("acme", feb, "opex", 0, delta, delta, "revised"),
    ]
    assert_same_rows(diff_statements(before, after), expected)
