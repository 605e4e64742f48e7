"""Versioned outputs that stay readable during overwrites and after failed writes.

Each write goes to a new numbered folder and is committed by a marker file written last. Readers
resolve the latest marker, so they never see a partial write. Cleanup of superseded folders is
left to the storage retention policy.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators.rows import get_latest_per_key, union_all
from riskframe.session import map_concurrently
from riskframe.sources import files
from riskframe.sources.buckets import read_bucketed, write_bucketed
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.workspace import collect_if_small

# Compact once this many appends or upserts have accumulated, to keep reads cheap.
MAX_CHANGE_SETS = 16
# Lookups of up to this many keys use a filter, which enables bucket pruning and page skipping.
MAX_FILTER_KEYS = 256

_VERSION_ENTRY_PATTERN = re.compile(r"v([0-9]+)(\.json)?")


@dataclass(frozen=True)
class Version:
    """A committed snapshot of an output, with writer metadata in ``notes``.

    ``folders`` lists the base folder followed by its change sets, oldest first.
    """

    folders: list[str]
    numbers: list[int]
    token: str
    size: int
    notes: dict[str, Any]

    @property
    def base(self) -> int:
        return self.numbers[0]

    @property
    def newest_folder(self) -> str:
        return self.folders[-1]


@dataclass(frozen=True)
class VersionedOutput:
    """A folder of committed versions. Assumes a single writer at a time."""

    spark: SparkSession
    path: str
    _seen: list[int] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        last_committed, _ = self._newest_numbers()
        if not last_committed:
            return None
        marker = json.loads(files.read_bytes(self.spark, self._marker(last_committed)))
        return Version([self._folder(number) for number in marker["numbers"]], **marker)

    def require(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError``."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(
                f"no finished output in {self.path}; run its job first"
            )
        return version

    def is_built_from(self, source: str) -> bool:
        """Return whether the latest version records ``source`` as its source and is intact."""
        version = self.current()
        if version is None or version.notes.get("source") != source:
            return False
        sizes = [files.total_bytes(self.spark, folder) for folder in version.folders]
        return None not in sizes and sizes[-1] == version.size

    @contextmanager
    def publish(
        self, parent: Version | None = None, n_retained: int | None = None, **notes: Any
    ) -> Iterator[str]:
        """Yield a new output folder and commit it if the block succeeds.

        Without a ``parent`` version, the folder replaces the output's content. Otherwise it is
        appended to the parent's folders, or to just the first ``n_retained`` of them if given.
        """
        number = 1 + self._newest_numbers()[1]
        yield self._folder(number)
        retained_numbers = []
        if parent is not None:
            retained_numbers = parent.numbers[:n_retained]
            notes = {**parent.notes, **notes}
        marker = {
            "numbers": [*retained_numbers, number],
            "token": uuid.uuid4().hex,
            "size": files.total_bytes(self.spark, self._folder(number)),
            "notes": notes,
        }
        files.write_bytes(self.spark, self._marker(number), json.dumps(marker).encode())

    def _newest_numbers(self) -> tuple[int, int]:
        """Return the highest committed and highest used version numbers, each 0 if none exists.

        The folder is listed once. Later calls only probe numbers above the cached one, so the cost
        does not grow with the version history of a long-running job.
        """
        if self._seen and files.exists(self.spark, self._folder(self._seen[0])):
            last_committed = last_used = self._seen[0]
            while files.exists(self.spark, self._folder(last_used + 1)):
                last_used += 1
                last_committed = (
                    last_used
                    if files.exists(self.spark, self._marker(last_used))
                    else last_committed
                )
        else:
            names = files.list_names(self.spark, self.path)
            entries = [
                match for match in map(_VERSION_ENTRY_PATTERN.fullmatch, names) if match
            ]
            last_committed = max(
                (int(match[1]) for match in entries if match[2]), default=0
            )
            last_used = max((int(match[1]) for match in entries), default=0)
        self._seen[:] = [last_committed] if last_committed else []
        return last_committed, last_used

    def _folder(self, number: int) -> str:
        return files.join(self.path, f"v{number:08d}")

    def _marker(self, number: int) -> str:
        return f"{self._folder(number)}.json"


@dataclass(frozen=True)
class VersionedTable(VersionedOutput):
    """A Parquet or CSV table with atomic overwrite, append and upsert.

    With ``compress``, CSV is written with gzip and unbucketed Parquet with Zstandard. Readers
    detect the codec automatically.
    """

    compress: bool = False

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at ``version``, which defaults to the latest."""
        version = version or self.require()
        return self._merged(version, version.folders)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows of a bucketed table that match ``keys``. Only the keys are shuffled."""
        version = self.require()
        key = version.notes["bucket_by"]
        collected_keys = collect_if_small(keys.select(key).distinct(), MAX_FILTER_KEYS)

        def read_matching_rows(folder: str) -> DataFrame:
            df = read_bucketed(self.spark, folder, _get_version_schema(version), key)
            if collected_keys is None:
                return df.join(keys, key, "left_semi").select(df.columns)
            return df.filter(F.col(key).isin(collected_keys[key].to_pylist()))

        return _merge_parts_by_key(
            [*map(read_matching_rows, version.folders)], version.notes.get("key")
        )

    def overwrite(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        bucket_by: str | None = None,
        **notes: Any,
    ) -> None:
        """Replace the table's content with ``rows``. Parquet can be bucketed for ``look_up``."""
        layout = {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "bucket_by": bucket_by,
        }
        with self.publish(**layout, **notes) as folder:
            _write(rows, folder, file_format, bucket_by, self.compress)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to the table.

        Once ``MAX_CHANGE_SETS`` change sets have accumulated, the rows are compacted with the most
        recent folders, starting at the first that is smaller than all later ones combined (or at
        the last folder if none is). This limits write amplification: a row is rewritten only a few
        times while the table grows by orders of magnitude.
        """
        version = self.current()
        if version is None:
            self.overwrite(rows, **notes)
            return
        rows = rows.select(_get_version_schema(version).names)
        n_retained = None
        bucket_by = None
        if len(version.folders) > MAX_CHANGE_SETS:
            sizes = [
                files.total_bytes(self.spark, folder) for folder in version.folders
            ]
            compaction_starts = (
                i for i, size in enumerate(sizes) if size < sum(sizes[i + 1 :])
            )
            n_retained = next(compaction_starts, MAX_CHANGE_SETS)
            bucket_by = version.notes["bucket_by"]
            key = {**version.notes, **notes}.get("key")
            rows = _merge_parts_by_key(
                [self._merged(version, version.folders[n_retained:]), rows], key
            )
        with self.publish(version, n_retained, **notes) as folder:
            _write(rows, folder, version.notes["format"], bucket_by, self.compress)

    def upsert(self, rows: DataFrame, key: Sequence[str], **notes: Any) -> None:
        """Insert ``rows``, which must be unique by ``key``, replacing existing rows with that key.

        Only the changes are written, and they are compacted as in ``append``.
        """
        self.append(rows, key=list(key), **notes)

    def _merged(self, version: Version, folders: list[str]) -> DataFrame:
        if "key" not in version.notes:
            return self._load(version, folders)
        return _merge_parts_by_key(
            [self._load(version, [folder]) for folder in folders], version.notes["key"]
        )

    def _load(self, version: Version, folders: list[str]) -> DataFrame:
        if version.notes["format"] == "csv":
            return union_all(
                read_csv(self.spark, folder, _get_version_schema(version))
                for folder in folders
            )
        return self.spark.read.schema(_get_version_schema(version)).parquet(*folders)


class FeatureManifest(VersionedOutput):
    """The names of the selected features, one per line of ``features.txt``."""

    def overwrite(self, names: Sequence[str], **notes: Any) -> None:
        with self.publish(**notes) as folder:
            content = "".join(f"{name}\n" for name in names).encode()
            files.write_bytes(self.spark, files.join(folder, "features.txt"), content)

    def read(self) -> list[str]:
        path = files.join(self.require().newest_folder, "features.txt")
        return files.read_bytes(self.spark, path).decode().splitlines()


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each report to a table at ``<folder>/<name>`` and return the written tables by name."""
    if not reports:
        return {}
    spark = next(iter(reports.values())).sparkSession

    def write_report(name: str) -> DataFrame:
        table = VersionedTable(spark, files.join(folder, name))
        table.overwrite(reports[name])
        return table.read()

    return dict(
        zip(reports, map_concurrently(spark, write_report, reports), strict=True)
    )


def _get_version_schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"])


def _write(
    rows: DataFrame,
    folder: str,
    file_format: str,
    bucket_by: str | None,
    compress: bool,
) -> None:
    if file_format == "csv":
        write_csv(rows, folder, compress)
    elif file_format == "parquet" and bucket_by:
        write_bucketed(rows, folder, bucket_by)
    elif file_format == "parquet":
        rows.write.parquet(folder, compression="zstd" if compress else None)
    else:
        raise ValueError(f"a stored table is parquet or csv, not {file_format}")


def _merge_parts_by_key(parts: list[DataFrame], key: Sequence[str] | None) -> DataFrame:
    """Union ``parts``, given oldest first, dropping rows whose ``key`` appears in a later part."""
    base_df, *change_sets = parts
    if key is None or not change_sets:
        return union_all(parts)
    numbered_df = union_all(
        part.withColumn("_change_no", F.lit(i)) for i, part in enumerate(change_sets)
    )
    changes_df = get_latest_per_key(numbered_df, key, ["_change_no"]).drop("_change_no")
    changed_keys_df = changes_df.select(
        [F.col(name).alias(f"_changed_{name}") for name in key]
    )
    join_condition = [F.col(name).eqNullSafe(F.col(f"_changed_{name}")) for name in key]
    return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
        changes_df
    )
