"""Write-audit-publish Parquet tables with atomic commits.

A job writes to a new directory under ``data/``, then commits a numbered manifest to ``releases/``
listing the directories that make up the table. Readers use the latest manifest, so a job that is
interrupted or fails an audit has no visible effect. Files are never overwritten, and earlier
releases remain readable.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from leadledger.errors import ConcurrentWriteError
from leadledger.functions.keys import business_slug, slug_of
from leadledger.operators.records import filter_by_business
from leadledger.operators.relational import conform_to_schema
from leadledger.settings import SMALL_FILE_BYTES
from leadledger.sources import filesystem

log = logging.getLogger(__name__)

# Partition column for per-business directories. Its value is the business slug.
BUSINESS_FOLDER = "business"

# Partition column that separates closed SCD2 versions from open ones.
_CLOSED_FOLDER = "closed"


@dataclass(frozen=True)
class Release:
    """A table version: its directories by part name, job progress metadata and ISO publish timestamp."""

    number: int
    schema: StructType
    parts: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    published_at: str | None = None


class PublishedTable:
    """A versioned table at ``root``, pinned to the latest release as of when it was opened or last published.

    ``schema`` is used only until the first release; each release stores its own schema.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.release = Release(0, schema)
        if manifest_names := filesystem.list_names(spark, f"{self.root}/releases"):
            self.release = self._read_release(manifest_names[-1])

    def releases(self) -> Iterator[Release]:
        """Iterate over all stored releases, oldest first."""
        return map(
            self._read_release,
            filesystem.list_names(self.spark, f"{self.root}/releases"),
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one release."""
        return self.release.number > 0

    def read(self) -> DataFrame:
        """Read the current release, or return an empty DataFrame if there is none."""
        return self.read_parts(self.release.parts)

    def read_parts(self, parts: Mapping[str, str]) -> DataFrame:
        """Read the given parts, whether published or staged."""
        if not parts:
            return conform_to_schema(self.spark.range(0).select(), self.release.schema)
        return self.spark.read.schema(self.release.schema).parquet(
            *(f"{self.root}/{path}" for path in parts.values())
        )

    def stage(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory that is not yet visible to readers, and return the parts to publish."""
        folder = self._new_data_folder()
        df.write.parquet(f"{self.root}/{folder}", compression="snappy")
        return {folder.removeprefix("data/"): folder}

    def publish(
        self, parts: Mapping[str, str], schema: StructType | None = None, **notes: Any
    ) -> None:
        """Atomically commit ``parts`` as the full table. ``notes`` carry over to later releases until overwritten."""
        previous = self.release
        now = datetime.now(UTC).isoformat()
        release = Release(
            previous.number + 1,
            schema or previous.schema,
            dict(parts),
            {**previous.notes, **notes},
            now,
        )
        manifest_json = json.dumps(
            vars(release) | {"schema": release.schema.jsonValue()}, indent=1
        )
        try:
            filesystem.create_text_file(
                self.spark,
                f"{self.root}/releases",
                f"{release.number:010}.json",
                manifest_json,
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"Another job has published {exc}") from None
        self.release = release
        log.info(
            "Published release %d of %s with %d part(s)",
            release.number,
            self.root,
            len(parts),
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table's data and schema with ``df``, which may be derived from the table itself."""
        self.publish(self.stage(df), df.schema.toNullable(), **notes)

    def unused_folders(self, retained_releases: Iterable[Release] = ()) -> list[str]:
        """List directories not referenced by the latest release or ``retained_releases``.

        They are safe to delete only while no job is writing.
        """
        referenced_paths = {
            path
            for release in (self.release, *retained_releases)
            for path in release.parts.values()
        }
        ancestor_paths = {
            str(parent)
            for path in referenced_paths
            for parent in PurePosixPath(path).parents
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in filesystem.list_names(self.spark, f"{self.root}/{folder}"):
                if (path := f"{folder}/{name}") in ancestor_paths:
                    yield from find_unreferenced(path)
                elif path not in referenced_paths:
                    yield f"{self.root}/{path}"

        return list(find_unreferenced("data"))

    def _read_release(self, name: str) -> Release:
        manifest = json.loads(
            filesystem.read_text(self.spark, f"{self.root}/releases/{name}")
        )
        return Release(**manifest | {"schema": StructType.fromJson(manifest["schema"])})

    @staticmethod
    def _new_data_folder() -> str:
        return f"data/{uuid.uuid4().hex}"


class BusinessPartitionedTable(PublishedTable):
    """A published table partitioned by business, so each business can be read and overwritten independently.

    For SCD2 tables, the business partition holds only open versions. Closed versions are immutable,
    so each job appends the ones it closes as a new part that is never rewritten.

    ``seed`` bootstraps the table from data stored elsewhere. Reads use it until the first release,
    which copies over any seed rows that are not being replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        seed: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, root, schema)
        self._seed = seed

    @property
    def has_rows(self) -> bool:
        """Whether the table may contain rows."""
        return bool(self.release.parts) or self._is_seeded

    def read(self, businesses: Collection[str] | None = None) -> DataFrame:
        """Read the given businesses (``None`` for all). Other partitions are pruned before file listing."""
        if self._is_seeded:
            return filter_by_business(self._seed, businesses)
        return self.read_parts(
            _filter_parts_by_business(self.release.parts, businesses)
        )

    def stage(
        self, df: DataFrame, prepartitioned_df: DataFrame | None = None
    ) -> dict[str, str]:
        """Write ``df`` without publishing it. Parts are named by business slug, plus a unique id for closed versions.

        ``prepartitioned_df`` holds additional rows read from single-business files, which need no shuffle.
        """
        folder = self._new_data_folder()
        partition_cols = {BUSINESS_FOLDER: business_slug("business_id")}
        suffixes = {folder: ""}
        if "valid_to" in df.columns:
            partition_cols = {
                _CLOSED_FOLDER: col("valid_to").isNotNull(),
                **partition_cols,
            }
            partition_prefix = f"{folder}/{_CLOSED_FOLDER}"
            suffixes = {
                f"{partition_prefix}=false": "",
                f"{partition_prefix}=true": f"/{uuid.uuid4().hex}",
            }
        # Rebalance so that a small business gets a single file and a large one is split across tasks.
        output_df = df.withColumns(partition_cols).hint("rebalance", BUSINESS_FOLDER)
        if prepartitioned_df is not None:
            output_df = output_df.unionByName(
                prepartitioned_df.withColumns(partition_cols)
            )
        output_df.write.parquet(
            f"{self.root}/{folder}",
            partitionBy=list(partition_cols),
            compression="snappy",
        )
        return {
            name.removeprefix(f"{BUSINESS_FOLDER}=") + suffix: f"{parent}/{name}"
            for parent, suffix in suffixes.items()
            for name in filesystem.list_names(self.spark, f"{self.root}/{parent}")
        }

    def stage_versions(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        changed_businesses: Collection[str],
        covered: Collection[str] | None,
        split_fn: Callable[[DataFrame], tuple[DataFrame, DataFrame]] = lambda df: (
            df,
            df.limit(0),
        ),
    ) -> dict[str, str]:
        """Apply ``merge_fn`` to ``changed_businesses``, stage the result and return all parts of the ``covered`` businesses.

        ``merge_fn`` returns the updated history and must not modify closed versions or other businesses.
        It receives only open versions, except on the initial load, when the seed is processed in full.
        ``split_fn`` splits versions into those ``merge_fn`` may change and those that bypass it.
        """
        if self._is_seeded:
            affected_df, unaffected_df = split_fn(self.read(covered))
            return self.stage(merge_fn(affected_df).unionByName(unaffected_df))
        open_parts = {
            slug: self.release.parts[slug]
            for slug in map(slug_of, changed_businesses)
            if slug in self.release.parts
        }
        unchanged_parts = {
            name: path
            for name, path in self.release.parts.items()
            if name not in open_parts
        }
        if not open_parts:
            return _filter_parts_by_business(unchanged_parts, covered) | (
                self.stage(merge_fn(self.read_parts({}))) if changed_businesses else {}
            )
        in_small_file = col("_metadata.file_size") < SMALL_FILE_BYTES.of(self.spark)
        affected_df, unaffected_df = split_fn(
            self.read_parts(open_parts).withColumn("_small", in_small_file)
        )
        small_files_df, large_files_df = (
            unaffected_df.filter(condition).drop("_small")
            for condition in ("_small", "NOT _small")
        )
        return _filter_parts_by_business(unchanged_parts, covered) | self.stage(
            merge_fn(affected_df.drop("_small")).unionByName(small_files_df),
            large_files_df,
        )

    def publish_businesses(
        self,
        staged_parts: Mapping[str, str],
        businesses: Collection[str] | None,
        held_back: Collection[str],
        **notes: Any,
    ) -> None:
        """Overwrite the partitions of ``businesses`` (``None`` for all) with ``staged_parts``, skipping ``held_back``.

        All other businesses keep their existing rows.
        """

        def select_target_parts(parts: Mapping[str, str]) -> dict[str, str]:
            excluded_parts = _filter_parts_by_business(parts, held_back)
            return {
                name: path
                for name, path in _filter_parts_by_business(parts, businesses).items()
                if name not in excluded_parts
            }

        existing_parts = (
            self._stage_seed(businesses, held_back)
            if self._is_seeded
            else self.release.parts
        )
        stale_parts = select_target_parts(existing_parts)
        self.publish(
            {
                name: path
                for name, path in existing_parts.items()
                if name not in stale_parts
            }
            | select_target_parts(staged_parts),
            **notes,
        )

    @property
    def _is_seeded(self) -> bool:
        return self._seed is not None and not self.exists

    def _stage_seed(
        self, businesses: Collection[str] | None, held_back: Collection[str]
    ) -> dict[str, str]:
        if businesses is None:
            return (
                self.stage(filter_by_business(self._seed, held_back))
                if held_back
                else {}
            )
        replaced_businesses = sorted(set(businesses) - set(held_back))
        return self.stage(
            self._seed.filter(~self._seed["business_id"].isin(replaced_businesses))
        )


def slug_of_part(name: str) -> str:
    """Extract the business slug from a :class:`BusinessPartitionedTable` part name."""
    return name.partition("/")[0]


def _filter_parts_by_business(
    parts: Mapping[str, str], businesses: Collection[str] | None
) -> dict[str, str]:
    slugs = None if businesses is None else set(map(slug_of, businesses))
    return {
        name: path
        for name, path in parts.items()
        if slugs is None or slug_of_part(name) in slugs
    }
