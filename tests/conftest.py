import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerkit.operators import ordering, skew
from ledgerkit.session import get_or_create_session
from ledgerkit.sinks.tables import Output
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample datasets `sf0.001`, `sf0.01` and `sf0.1`."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data folder consisting mostly of edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> Output:
    return Output(spark, tmp_path / "monthly output")


@pytest.fixture
def mounted(spark: SparkSession, tmp_path: Path) -> str:
    """Mount `tmp_path` at a ViewFS URI that only the session's Hadoop configuration can resolve."""
    mount_table = f"store-{uuid.uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mount.links.as.symlinks", "false")
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def as_on_a_cluster(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force small inputs through the large-input code paths, with no broadcast joins or partition coalescing."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)
