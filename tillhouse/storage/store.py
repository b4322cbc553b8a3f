"""Atomic replacement of date ranges and whole tables on plain Parquet files.

Spark writes each result to a staging directory, where it is validated and then moved to a new directory under its
table. It becomes visible once the next release manifest, which lists the current directories of all tables,
references it. This lets a job overwrite the table it is reading, makes multi-table commits atomic, and means a
failed load only has to delete its own output to roll back.

    <root>/_releases/0000000007.json
    <root>/fact_sales/<write id>/stored_month=2025-01/part-*.parquet
"""

from __future__ import annotations

import json
import logging
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from copy import deepcopy
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.days import Days
from tillhouse.operators import sizing
from tillhouse.operators.constraints import (
    IntegrityError,
    require_disjoint_keys,
    require_unique,
)
from tillhouse.storage import files
from tillhouse.storage.layout import (
    UNDATED,
    Arrange,
    get_partition_folder,
    write_parquet,
)
from tillhouse.storage.table import Table

logger = logging.getLogger(__name__)

# The contents of a release manifest: "tables" and "marks", each keyed by name.
type _State = dict[str, dict[str, Any]]
# The inclusive (min, max) bounds of a set of IDs.
type IdRange = Sequence[str]

_UNCHECKED = "_unchecked"


class ConcurrentLoad(RuntimeError):
    """Raised on a commit conflict: another load committed after this one began."""


@dataclass(frozen=True)
class _WriteMetadata:
    """Metadata for one Spark write: row counts per active date, and the dates superseded by later writes.

    `ids` holds the min/max of the table's `id_column` for each partition.
    """

    folder: str
    folder_per: str | None = None
    days: dict[date | None, int] = field(default_factory=dict)
    replaced: frozenset[date | None] = frozenset()
    ids: dict[str, IdRange] = field(default_factory=dict)

    def path(self, day: date | None) -> str:
        return f"{self.folder}/{get_partition_folder(self.folder_per, day)}"

    def rows_by_path(self) -> Counter[str]:
        counts = Counter()
        for day, row_count in self.days.items():
            counts[self.path(day)] += row_count
        return counts

    def id_range(self, day: date | None) -> IdRange:
        return tuple(self.ids.get(get_partition_folder(self.folder_per, day), ()))

    def without(self, date_filter: Days) -> _WriteMetadata:
        remaining = {
            day: row_count
            for day, row_count in self.days.items()
            if day not in date_filter
        }
        return replace(
            self,
            days=remaining,
            replaced=self.replaced | (self.days.keys() - remaining.keys()),
        )

    def to_json(self) -> dict[str, Any]:
        return {
            "folder": self.folder,
            "folder_per": self.folder_per,
            "days": {
                str(day or UNDATED): row_count for day, row_count in self.days.items()
            },
            "replaced": sorted(str(day or UNDATED) for day in self.replaced),
            "ids": self.ids,
        }

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> _WriteMetadata:
        def parse_date(value: str) -> date | None:
            return None if value == UNDATED else date.fromisoformat(value)

        row_counts = {
            parse_date(day): row_count for day, row_count in entry["days"].items()
        }
        replaced = frozenset(map(parse_date, entry["replaced"]))
        return cls(
            entry["folder"],
            entry["folder_per"],
            row_counts,
            replaced,
            entry.get("ids", {}),
        )


class Release:
    """A snapshot of all tables as of one commit, isolated from later loads.

    `marks` holds small metadata values committed with the tables, such as a source's high-water mark.
    """

    def __init__(self, spark: SparkSession, root: str, number: int):
        self.spark = spark
        self.root = root
        self.number = number
        self._adopt(self._stored_state(number))

    def read(
        self,
        table: Table,
        date_filter: Days | None = None,
        ids: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by date. Only partitions containing the selected dates are scanned.

        Pass `ids`, a DataFrame with the table's `id_column`, to also prune partitions whose ID range contains
        none of those IDs.
        """
        return self._read(table, self._writes.get(table.name, []), date_filter, ids)

    def row_counts(
        self, table: Table, within: Days | None = None
    ) -> Counter[date | None]:
        """Return a date-partitioned table's row count per date from write metadata, without running a Spark job."""
        counts = Counter()
        for write in self._writes.get(table.name, []):
            counts.update(
                {
                    day: row_count
                    for day, row_count in write.days.items()
                    if within is None or day in within
                }
            )
        return counts

    def days(self, table: Table, within: Days | None = None) -> set[date | None]:
        """Return the dates for which a date-partitioned table has rows."""
        return set(self.row_counts(table, within))

    def fragmented_days(self, table: Table) -> set[date]:
        """Return the dates in months that span multiple directories or share files with superseded rows."""
        fragments_by_month: dict[date, set[tuple[str, bool]]] = {}
        for write in self._writes.get(table.name, []):
            active_paths = {write.path(day) for day in write.days}
            for day in (write.days.keys() | write.replaced) - {None}:
                if write.path(day) in active_paths:
                    fragments_by_month.setdefault(day.replace(day=1), set()).add(
                        (write.path(day), day in write.days)
                    )
        return {
            day
            for day in self.days(table) - {None}
            if len(fragments_by_month[day.replace(day=1)]) > 1
        }

    def is_loaded(self, table: Table) -> bool:
        """Return whether this release contains any writes to the table."""
        return bool(self._writes.get(table.name))

    def table_names(self) -> list[str]:
        return sorted(self._schemas)

    def folders(self) -> set[str]:
        """Return all data directories referenced by this release."""
        return {
            f"{self.root}/{write.folder}"
            for writes in self._writes.values()
            for write in writes
        }

    def _stored_state(self, number: int) -> _State:
        if number == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(
            files.read_text(self.spark, _get_release_path(self.root, number))
        )

    def _adopt(self, state: _State) -> None:
        tables = state["tables"]
        self.marks: dict[str, Any] = deepcopy(state["marks"])
        self._schemas = {name: entry["schema"] for name, entry in tables.items()}
        self._writes = {
            name: [_WriteMetadata.from_json(write) for write in entry["writes"]]
            for name, entry in tables.items()
        }

    def _state(self) -> _State:
        tables = {
            name: {
                "schema": schema,
                "writes": [write.to_json() for write in self._writes[name]],
            }
            for name, schema in self._schemas.items()
        }
        return {"tables": tables, "marks": deepcopy(self.marks)}

    def _read(
        self,
        table: Table,
        writes: list[_WriteMetadata],
        date_filter: Days | None,
        ids: DataFrame | None,
    ) -> DataFrame:
        pruned_ranges = (
            set() if ids is None else _find_prunable_id_ranges(table, writes, ids)
        )
        paths_by_exclusion: dict[frozenset[date | None], dict[str, int]] = {}
        for write in writes:
            selected_dates = (
                day for day in write.days if date_filter is None or day in date_filter
            )
            paths = {
                write.path(day)
                for day in selected_dates
                if write.id_range(day) not in pruned_ranges
            }
            excluded_dates = frozenset(
                day for day in write.replaced if write.path(day) in paths
            )
            row_counts = write.rows_by_path()
            for path in sorted(paths) if table.day else [write.folder]:
                paths_by_exclusion.setdefault(excluded_dates, {})[
                    f"{self.root}/{path}"
                ] = row_counts[path]
        if not paths_by_exclusion:
            return table.empty(self.spark)
        # Spark splits scans by bytes, and these files hold many rows for their size. Each scan gets about one task
        # per core, so cap the rows per scan to limit the rows per task.
        max_rows_per_scan = (
            sizing.ROWS_PER_TASK * self.spark.sparkContext.defaultParallelism
        )
        scans = [
            self._scan(table, batch, excluded_dates)
            for excluded_dates, paths in paths_by_exclusion.items()
            for batch in _batch_paths(paths, max_rows_per_scan)
        ]
        df = reduce(DataFrame.unionByName, scans)
        return (
            df if date_filter is None else df.filter(date_filter.condition(table.day))
        )

    def _scan(
        self,
        table: Table,
        paths: list[str],
        excluded_dates: frozenset[date | None] = frozenset(),
    ) -> DataFrame:
        df = (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        if None in excluded_dates:
            df = df.filter(F.isnotnull(table.day))
        if excluded_dates - {None}:
            df = df.filter(
                F.isnull(table.day)
                | ~Days.of(excluded_dates - {None}).condition(table.day)
            )
        return df


class Load(Release):
    """A transaction that builds the next release. It reads its own writes; other readers see them after `commit`.

    Different tables may be written from different threads. `keys_checked` tracks the tables this load has fully
    validated for key conflicts since it last wrote to them, so later steps can skip that check.
    """

    def __init__(self, spark: SparkSession, root: str, number: int):
        super().__init__(spark, root, number)
        self._base = self._state()
        self._own_folders: list[str] = []
        self.keys_checked: set[str] = set()

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not exist. Existing tables must match their declared schema."""
        for table in tables:
            declared_schema = table.schema.simpleString()
            self._writes.setdefault(table.name, [])
            if self._schemas.setdefault(table.name, declared_schema) != declared_schema:
                raise IntegrityError(
                    f"{table.name} is stored as {self._schemas[table.name]}, not as {declared_schema}"
                )

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.create(table)
        self._add(table, rows, kept=[])

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` and return them as read back from storage."""
        self.create(table)
        return self._add(table, rows, kept=self._writes[table.name])

    def replace_days(
        self,
        table: Table,
        rows: DataFrame,
        date_filter: Days,
        arrange: Arrange = Arrange.BY_DAY,
    ) -> None:
        """Overwrite only the dates in `date_filter` with `rows`. Selected dates with no new rows are cleared."""
        self.create(table)
        kept = [
            remaining
            for write in self._writes[table.name]
            if (remaining := write.without(date_filter)).days
        ]
        self._add(table, rows, kept, within=date_filter, arrange=arrange)

    def commit(self) -> None:
        """Publish this load's changes as a new release. This is a no-op if nothing changed."""
        state = self._state()
        if state == self._base:
            return
        # An interrupted commit may still have created the manifest, so a rollback must not delete its directories.
        pending_folders, self._own_folders = self._own_folders, []
        manifest_path = _get_release_path(self.root, self.number + 1)
        if not files.create_if_absent(
            self.spark, manifest_path, json.dumps(state, sort_keys=True)
        ):
            self._own_folders = pending_folders
            raise ConcurrentLoad(f"another load has changed {self.root}")
        self.number, self._base = self.number + 1, state
        logger.info("committed release %d of %s", self.number, self.root)

    def abandon(self) -> None:
        """Roll back by deleting this load's uncommitted directories."""
        while self._own_folders:
            files.remove(self.spark, self._own_folders.pop())

    def _add(
        self,
        table: Table,
        rows: DataFrame,
        kept: list[_WriteMetadata],
        within: Days | None = None,
        arrange: Arrange = Arrange.BY_DAY,
    ) -> DataFrame:
        """Stage and validate `rows`, then move them into the table alongside the existing writes in `kept`."""
        write_id = uuid4().hex
        staging_path = f"{self.root}/{_UNCHECKED}/{write_id}"
        folder = f"{table.name}/{write_id}"
        self._own_folders += [staging_path, f"{self.root}/{folder}"]
        write_parquet(table, table.conform(rows), staging_path, arrange)
        # If the key includes the date, rows for the overwritten dates cannot conflict with the retained dates.
        writes_to_check = [] if within and table.day in table.key else kept
        write = self._checked(
            table, self._scan(table, [staging_path]), folder, writes_to_check
        )
        unexpected_dates = (
            []
            if within is None
            else sorted(str(day) for day in write.days if day not in within)
        )
        if unexpected_dates:
            raise IntegrityError(
                f"{table.name} was given rows outside the days to replace, such as {unexpected_dates[0]}"
            )
        files.move(self.spark, staging_path, f"{self.root}/{folder}")
        written_df = self._scan(table, [f"{self.root}/{folder}"])
        if table.key and table.check_key and not kept:
            self.keys_checked.add(table.name)
        else:
            self.keys_checked.discard(table.name)
        if write.days or (not table.day and not (kept and written_df.isEmpty())):
            kept = [*kept, write]
            logger.info("wrote %s", folder)
        self._writes[table.name] = kept
        return written_df

    def _checked(
        self,
        table: Table,
        rows: DataFrame,
        folder: str,
        existing_writes: list[_WriteMetadata],
    ) -> _WriteMetadata:
        """Collect write metadata and, if key checks are enabled, reject null, duplicate or already stored keys."""
        if not (table.key and table.check_key):
            return _collect_write_metadata(table, rows, folder)
        write, _ = run_concurrently(
            self.spark,
            partial(_collect_write_metadata, table, rows, folder),
            partial(
                require_unique,
                rows,
                table.key,
                f"{table.name} would hold a key twice, or a null key",
            ),
        )
        if existing_writes:
            existing_df = self._read(table, existing_writes, None, rows)
            require_disjoint_keys(
                rows, existing_df, table.key, f"{table.name} already holds a key"
            )
        return write


class Store:
    """A directory of tables that are versioned and committed together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def release(self, number: int | None = None) -> Release:
        """Return the given release, or the latest by default. Use one release for consistent reads across tables."""
        return Release(
            self.spark, self.root, self._newest() if number is None else number
        )

    def read(self, table: Table, date_filter: Days | None = None) -> DataFrame:
        """Read a table from the latest release."""
        return self.release().read(table, date_filter)

    def begin(self) -> Load:
        """Start a load based on the latest release."""
        return Load(self.spark, self.root, self._newest())

    def run[Result](
        self, job: Callable[..., Result], *args: Any, attempts: int = 3, **kwargs: Any
    ) -> Result:
        """Call `job(load, ...)` and commit, retrying the job on a commit conflict."""
        while True:
            load = self.begin()
            try:
                result = job(load, *args, **kwargs)
                load.commit()
                return result
            except Exception as exc:
                load.abandon()
                attempts -= 1
                if attempts <= 0 or not isinstance(exc, ConcurrentLoad):
                    raise
                logger.warning(
                    "another load overtook this one in %s; starting over", self.root
                )

    def unused_folders(self, keep_releases: int = 1) -> list[str]:
        """List directories not referenced by the latest `keep_releases` releases.

        A retention job may delete them, but only while no load is running.
        """
        if keep_releases < 1:
            raise ValueError("at least the newest release must be kept")
        latest = self._newest()
        releases = [
            self.release(number)
            for number in range(latest, max(latest - keep_releases, 0), -1)
        ]
        referenced = set().union(*(release.folders() for release in releases))
        names = files.list_names(self.spark, self.root)
        table_paths = [
            f"{self.root}/{name}"
            for name in names
            if name == _UNCHECKED or not name.startswith("_")
        ]
        candidates = (
            f"{path}/{name}"
            for path in table_paths
            for name in files.list_names(self.spark, path)
        )
        return [
            folder
            for folder in candidates
            if re.search("/[0-9a-f]{32}$", folder) and folder not in referenced
        ]

    def _newest(self) -> int:
        """Find the latest release number by exponential search.

        Release numbers are contiguous, so this needs few existence checks even after many streaming commits.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, _get_release_path(self.root, number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _get_release_path(root: str, number: int) -> str:
    return f"{root}/_releases/{number:010d}.json"


def _batch_paths(rows_by_path: dict[str, int], max_rows: int) -> list[list[str]]:
    """Group paths into batches of at most `max_rows` rows. A path over the limit gets its own batch."""
    batches, batch_row_count = [], 0
    for path, row_count in rows_by_path.items():
        if not batches or batch_row_count + row_count > max_rows:
            batches.append([])
            batch_row_count = 0
        batches[-1].append(path)
        batch_row_count += row_count
    return batches


def _collect_write_metadata(
    table: Table, rows: DataFrame, folder: str
) -> _WriteMetadata:
    """Compute a write's row count per date and min/max ID per partition."""
    if not table.day:
        return _WriteMetadata(folder)
    write = _WriteMetadata(folder, table.folder_per)
    id_col = F.col(table.id_column) if table.id_column else F.lit(None)
    for day, row_count, *bounds in (
        rows.groupBy(table.day)
        .agg(F.count("*"), F.min(id_col), F.max(id_col))
        .collect()
    ):
        write.days[day] = row_count
        if None not in bounds:
            partition = get_partition_folder(table.folder_per, day)
            bounds += write.ids.get(partition, [])
            write.ids[partition] = [min(bounds), max(bounds)]
    return write


def _find_prunable_id_ranges(
    table: Table, writes: list[_WriteMetadata], ids: DataFrame
) -> set[IdRange]:
    """Return the ID ranges in `writes` that contain none of `ids`. Collects at most one row per range."""
    ranges = {tuple(bounds) for write in writes for bounds in write.ids.values()}
    if not ranges:
        return set()
    ranges_col = F.from_json(F.lit(json.dumps(sorted(ranges))), "array<array<string>>")
    matching_ranges = F.filter(
        ranges_col, lambda bounds: F.col(table.id_column).between(bounds[0], bounds[1])
    )
    return ranges - {
        tuple(bounds)
        for (bounds,) in ids.select(F.explode(matching_ranges)).distinct().collect()
    }
