"""Tables whose every version appears at once and stays readable.

A version's files are written first, into folders of their own. Then one small
file, the manifest, names the folders that make up the version. Readers go by
manifests alone, so they see a whole version or none. No folder is renamed,
which object stores can't do in one step, and none is changed or removed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from roadwatch.session import unique
from roadwatch.streaming.publish import file_system


class VersionedTable:
    """Versions under the folder ``base``, in order of their names. One writer at a time."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def _manifests(self) -> dict[str, dict[str, list[str]]]:
        """The parts of each version; a manifest that is still being written, or was left half-written, doesn't count."""
        fs, folder, jvm = file_system(self.spark, f"{self.base}/manifests")
        found = {}
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            stream = fs.open(status.getPath())
            try:
                manifest = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except ValueError:
                continue
            finally:
                stream.close()
            found[manifest["version"]] = manifest["parts"]
        return dict(sorted(found.items()))

    def versions(self) -> list[str]:
        return list(self._manifests())

    def parts(self, version: str | None = None) -> dict[str, list[str]]:
        """The folders of each part of ``version``, or of the latest one; none if there is no version."""
        found = self._manifests()
        return found[version] if version else next(reversed(found.values()), {})

    def write(self, df: DataFrame, name: str) -> str:
        """``df`` in a new folder, which no reader sees before a manifest names it."""
        folder = f"{self.base}/data/{unique(name)}"
        df.write.parquet(folder)
        return folder

    def commit(self, version: str, parts: dict[str, list[str]]) -> None:
        """Make ``version`` visible."""
        fs, path, _ = file_system(self.spark, f"{self.base}/manifests/{unique('manifest')}.json")
        stream = fs.create(path, False)
        stream.write(bytearray(json.dumps({"version": version, "parts": parts}).encode()))
        stream.close()

    def read(self, part: str, schema: str, version: str | None = None) -> DataFrame:
        folders = self.parts(version).get(part)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
