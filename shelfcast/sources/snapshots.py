"""Versioned output tables with atomic overwrites.

Each write goes to a new version directory (``v000001``, ``v000002``, ...) and commits by writing a
manifest there. Readers use the highest version that has a manifest. A job can therefore read the
table it is overwriting, and a failed write leaves the previous version current.

A version may overwrite only a region of the table, such as a few weeks. Its manifest then lists the
earlier directories (layers) that hold the remaining rows. Old versions are never deleted
automatically; the table owner may expire any not returned by :meth:`SnapshotTable.live_folders`.
"""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import MissingInputError
from shelfcast.runtime import filesystem

MANIFEST_FILENAME = "_manifest.json"

# Maximum number of layers merged on read. A write that would exceed it compacts the table.
MAX_LAYERS = 32

# A row filter mapping column names to allowed values. A row must match on every listed column.
Region = Mapping[str, Collection]

_VERSION_PATTERN = re.compile(r"v(\d+)")

# The JSON writer truncates timestamps to milliseconds by default, so specify microseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_FORMAT_OPTIONS = {
    "json": {
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
        "timestampFormat": f"{_TIMESTAMP_FORMAT}X",
    }
}


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned, single-writer table at ``path``. ``options`` are passed to the file format."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, compare=False)

    def current_folder(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        for version in reversed(self._versions()):
            if filesystem.exists(
                self.spark, f"{self._folder(version)}/{MANIFEST_FILENAME}"
            ):
                return self._folder(version)
        return None

    def require_folder(self) -> str:
        """Like :meth:`current_folder`, but raise ``MissingInputError`` instead of returning None."""
        version_dir = self.current_folder()
        if version_dir is None:
            raise MissingInputError(f"No complete table is stored at {self.path}")
        return version_dir

    def next_folder(self) -> str:
        """Return the directory for the next write, skipping over uncommitted versions."""
        return self._folder(max(self._versions(), default=0) + 1)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.current_folder() is not None

    def read(
        self, version_dir: str | None = None, within: Region | None = None
    ) -> DataFrame:
        """Read the latest committed version, or the one in ``version_dir``.

        The result is isolated from later writes. If ``within`` is given, return only rows in that
        region and prune layers that do not overlap it.
        """
        version_dir = version_dir or self.require_folder()
        within = _serialize_region(within or {})
        schema = StructType.fromJson(self._manifest(version_dir)["schema"])
        layers = self._layers(version_dir)
        layer_dfs = []
        for index, (name, region) in enumerate(layers):
            if _regions_overlap(region, within):
                df = self._load(f"{self.path}/{name}", schema)
                for _, newer_region in layers[index + 1 :]:
                    df = (
                        df.filter(~_build_region_filter(newer_region, schema))
                        if _regions_overlap(region, newer_region)
                        else df
                    )
                layer_dfs.append(df)
        return reduce(DataFrame.union, layer_dfs).filter(
            _build_region_filter(within, schema)
        )

    def live_folders(self) -> list[str]:
        """Return the directories referenced by the latest committed version."""
        return [
            f"{self.path}/{name}" for name, _ in self._layers(self.require_folder())
        ]

    def details(self, version_dir: str | None = None) -> dict[str, Any]:
        """Return the commit metadata of the latest version, or the one in ``version_dir``."""
        return self._manifest(version_dir or self.require_folder())["details"]

    def with_stored(self, new_df: DataFrame) -> DataFrame:
        """Union the existing rows, if any, with ``new_df`` to form the input of an upsert."""
        if not self.exists():
            return new_df
        existing_df = self.read()
        return existing_df.unionByName(new_df.select(*existing_df.columns))

    def write(
        self,
        df: DataFrame,
        details: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        return self._load(self._commit(df, details, [], {}, partition_by), df.schema)

    def replace(
        self, region: Region, df: DataFrame, details: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Overwrite a region with ``df``, whose rows must be within it. Return the full table."""
        if not self.exists():
            return self.write(df, details)
        existing_df, region = self.read(), _serialize_region(region)
        df = df.select(existing_df.columns)
        layers = self._layers(self.require_folder())
        layers = [layer for layer in layers if not _region_covers(region, layer[1])]
        if len(layers) >= MAX_LAYERS:
            return self.write(
                existing_df.filter(
                    ~_build_region_filter(region, existing_df.schema)
                ).union(df),
                details,
            )
        return self.read(self._commit(df, details, layers, region))

    def _commit(
        self,
        df: DataFrame,
        details: Mapping[str, Any] | None,
        base_layers: list,
        region: Region,
        partition_by: Sequence[str] = (),
    ) -> str:
        version_dir = self.next_folder()
        df.write.save(
            version_dir, self.file_format, None, partition_by or None, **self._options
        )
        manifest = {"schema": df.schema.jsonValue(), "details": dict(details or {})}
        manifest |= {"below": base_layers, "region": region}
        filesystem.write_text_atomically(
            self.spark, f"{version_dir}/{MANIFEST_FILENAME}", json.dumps(manifest)
        )
        return version_dir

    def _layers(self, version_dir: str) -> list:
        """Return the directory name and region of each layer in a version, oldest first."""
        manifest = self._manifest(version_dir)
        return [
            *manifest.get("below", []),
            (version_dir.rpartition("/")[2], manifest.get("region", {})),
        ]

    @property
    def _options(self) -> dict[str, str]:
        return _FORMAT_OPTIONS.get(self.file_format, {}) | dict(self.options)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _versions(self) -> list[int]:
        names = filesystem.list_child_names(self.spark, self.path)
        return sorted(
            int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match
        )

    def _manifest(self, version_dir: str) -> dict[str, Any]:
        return json.loads(
            filesystem.read_text(self.spark, f"{version_dir}/{MANIFEST_FILENAME}")
        )

    def _load(self, version_dir: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(
            version_dir, self.file_format, schema, **self._options
        )


def _serialize_region(region: Region) -> Region:
    """Convert a region to its manifest format: sorted, distinct strings, with nulls preserved."""
    return {
        column: sorted(
            {None if value is None else str(value) for value in values}, key=repr
        )
        for column, values in region.items()
    }


def _build_region_filter(region: Region, schema: StructType) -> Column:
    """Build a null-safe predicate for a region's rows that can be pushed down to the scan."""
    predicate = F.lit(True)
    for name, values in region.items():
        column, data_type = F.col(name), schema[name].dataType
        in_values = column.isin(
            [F.lit(value).cast(data_type) for value in values if value is not None]
        )
        predicate &= (
            column.isNull() | in_values
            if None in values
            else column.isNotNull() & in_values
        )
    return predicate


def _regions_overlap(left: Region, right: Region) -> bool:
    return all(
        set(left[name]) & set(right[name]) for name in left.keys() & right.keys()
    )


def _region_covers(outer: Region, inner: Region) -> bool:
    is_empty = not all(inner.values())
    return is_empty or all(
        name in inner and set(inner[name]) <= set(outer[name]) for name in outer
    )
