"""Publish multiple tables and their files atomically, so readers never see a mix of two refreshes.

A release is first written to a directory that is not visible to readers. Its manifest, a small JSON file, is then
renamed to `releases/published/<number>.json`. That single rename is the commit, and the highest number is the live
release. A job that fails before the commit makes no changes visible to readers.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerkit.paths import ClusterPath, subpath
from ledgerkit.sinks.tables import Output

_RELEASES = "releases"
# Marker file containing the ID of the release most recently started in a directory.
_RELEASE_MARKER = "_release"
# Paths created by this process, keyed by release ID. No other paths are ever deleted.
_made_here: dict[str, list[ClusterPath]] = {}


class Draft(Output):
    """The output directory of an uncommitted release. Records each written table for the manifest."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: dict[str, dict],
        prefix: str = "",
    ) -> None:
        super().__init__(spark, folder)
        self._tables, self._prefix = tables, prefix

    def section(self, name: str) -> "Draft":
        """Return a draft for a subdirectory of this release, whose tables are registered as `<name>/<table>`."""
        return Draft(
            self.spark, self.path(name), self._tables, subpath(self._prefix, name)
        )

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        written_df = super().write(name, df, file_format)
        self._tables[subpath(self._prefix, name)] = {
            "format": file_format,
            "schema": written_df.schema.jsonValue(),
        }
        return written_df


class Release:
    """A published release. All reads through one instance come from the same consistent snapshot."""

    def __init__(self, root: Output, manifest: dict) -> None:
        self.id: str = manifest["id"]
        self.number: int = manifest["number"]
        self.published_at: str = manifest["published_at"]
        self.inputs: str | None = manifest["inputs"]
        self.restored_from: int | None = manifest.get("restored_from")
        self.tables: dict[str, dict] = manifest["tables"]
        self.folder = root.path(manifest["folder"])
        self._stored = Output(root.spark, self.folder)

    def path(self, name: str) -> str:
        """Return the path of table `name`."""
        return self._stored.path(name)

    def is_intact(self) -> bool:
        """Return whether the directory still holds this release. A replaced release may no longer exist."""
        marker = ClusterPath(self._stored.spark, self.path(_RELEASE_MARKER))
        return marker.exists() and marker.read_text() == self.id

    def read(self, name: str) -> DataFrame:
        """Read table `name` using the schema it was written with."""
        if name not in self.tables:
            raise LookupError(
                f"release {self.number} has no table {name!r}, only {', '.join(sorted(self.tables))}"
            )
        metadata = self.tables[name]
        try:
            return self._stored.read(
                name, StructType.fromJson(metadata["schema"]), metadata["format"]
            )
        finally:
            # Check after the files are listed, to ensure they do not belong to a later release.
            if not self.is_intact():
                raise LookupError(
                    f"release {self.number} has been replaced; ask for the live one again"
                )


class ReleaseStore:
    """Manages one job's releases in an output directory, numbered from 1. Single writer only."""

    def __init__(self, out: Output) -> None:
        self._out = out
        self._home = Output(out.spark, out.path(_RELEASES))

    def numbers(self) -> list[int]:
        """Return all published release numbers in ascending order."""
        published = self._place("published")
        names = (
            (entry.name.removesuffix(".json") for entry in published.children())
            if published.exists()
            else ()
        )
        return sorted(int(name) for name in names if name.isdecimal())

    def get(self, number: int | None = None) -> Release:
        """Return release `number`, defaulting to the live release."""
        manifest_path = self._manifest(
            self._last_number() if number is None else number
        )
        if not manifest_path.exists():
            raise LookupError(
                f"{self._out.folder} holds no release {'yet' if number is None else number}"
            )
        return Release(self._home, json.loads(manifest_path.read_text()))

    def live(self) -> Release | None:
        """Return the live release, or None if nothing has been published."""
        number = self._last_number()
        return self.get(number) if number else None

    def adding(
        self, job: str, inputs: str | None = None
    ) -> AbstractContextManager[Draft]:
        """Publish the block's writes as the next release, recording its `inputs`. Earlier releases are retained."""
        number = self._last_number() + 1
        return self._publishing(
            f"every release of {job}",
            number,
            f"{number}-{uuid.uuid4().hex[:8]}",
            inputs,
        )

    @contextmanager
    def replacing(self, job: str) -> Iterator[Draft]:
        """Publish the block's writes, replacing the live release.

        Writes alternate between two directories, which caps storage at two releases. The replaced release is deleted
        immediately if this process wrote it. Otherwise it remains unused until the next release overwrites it.
        """
        previous = self.live()
        number = previous.number + 1 if previous else 1
        with self._publishing(
            f"the latest release of {job}", number, "odd" if number % 2 else "even"
        ) as draft:
            yield draft
        if previous:
            _remove_release_paths(previous.id)

    def restore(self, number: int) -> Release:
        """Roll back to an earlier release by republishing its directory under the next number. No data is copied.

        The new manifest records the `inputs` of the rolled-back release, so a job that publishes only when its
        inputs change does not immediately republish it. Restoring the live release is a no-op.
        """
        live, target = self.get(), self.get(number)
        if not target.is_intact():
            raise LookupError(
                f"release {number} has been replaced and cannot be restored"
            )
        if target.id == live.id:
            return live
        manifest = json.loads(self._manifest(number).read_text())
        manifest |= {
            "number": live.number + 1,
            "inputs": live.inputs,
            "restored_from": number,
        }
        self._commit(manifest, self._place("_restoring.json"))
        return self.get(live.number + 1)

    @contextmanager
    def _publishing(
        self, usage: str, number: int, folder: str, inputs: str | None = None
    ) -> Iterator[Draft]:
        self._out.claim(_RELEASES, usage)
        release_id = uuid.uuid4().hex
        tables = {}
        marker = self._place(folder, _RELEASE_MARKER)
        is_new_dir = not self._place(folder).exists()
        marker.write_text(release_id)

        def owns_directory() -> bool:
            return marker.exists() and marker.read_text() == release_id

        try:
            yield Draft(self._out.spark, self._home.path(folder), tables)
            if self._manifest(number).exists() or not owns_directory():
                raise FileExistsError(
                    f"another job is publishing release {number} in {self._out.folder}"
                )
        except Exception:
            if is_new_dir and owns_directory():
                self._place(folder).remove()
            raise
        manifest = {
            "id": release_id,
            "number": number,
            "inputs": inputs,
            "folder": folder,
        }
        self._commit(
            manifest | {"tables": dict(sorted(tables.items()))},
            self._place(folder, "_manifest.json"),
        )
        owned_paths = [marker, *(self._place(folder, name) for name in tables)]
        _made_here[release_id] = (
            [marker, self._place(folder)] if is_new_dir else owned_paths
        )

    def _commit(self, manifest: dict, temp_path: ClusterPath) -> None:
        now = datetime.now(UTC).isoformat(timespec="seconds")
        temp_path.write_text(json.dumps(manifest | {"published_at": now}))
        temp_path.move_to(self._manifest(manifest["number"]))

    def _last_number(self) -> int:
        return max(self.numbers(), default=0)

    def _manifest(self, number: int) -> ClusterPath:
        return self._place("published", f"{number:08d}.json")

    def _place(self, *names: str) -> ClusterPath:
        return ClusterPath(self._out.spark, subpath(self._home.folder, *names))


def _remove_release_paths(release_id: str) -> None:
    for path in _made_here.pop(release_id, ()):
        path.remove()
