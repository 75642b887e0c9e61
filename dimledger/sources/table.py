"""A versioned Parquet table with atomic commits.

Spark cannot overwrite files that the same job reads, and a failed overwrite loses the table. Each
run therefore writes to a new folder under ``data/``, then adds a small commit file to ``commits/``
that lists the folders of the new state and holds the run's log entry. Until that file exists,
readers see the previous state. Nothing is ever overwritten or deleted.

A state consists of named datasets. The table's own rows are ``ROWS`` plus ``CLOSED``: a Type 2
merge appends the versions it closes to ``CLOSED``, and later merges neither read nor rewrite them.
Older closed versions may have been moved to ``ARCHIVE``.
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, regexp_extract, url_decode
from pyspark.sql.types import IntegerType, StructField, StructType

from dimledger import settings
from dimledger.sources.files import Folder

logger = logging.getLogger(__name__)

ROWS = "rows"
CLOSED = "closed"
ARCHIVE = "archive"
HISTORY_DATASETS = (ROWS, CLOSED, ARCHIVE)
REJECTED = "rejected"
ACCEPTED = "accepted"
CHANGE_ROWS = "change_rows"

# The column that ``Draft.read_with_folder`` adds.
FOLDER = "__folder"

# These datasets describe a single run. All others carry over to later states until replaced.
_PER_RUN_DATASETS = (REJECTED, ACCEPTED, CHANGE_ROWS)

# Rejected rows from all runs, tagged with the run's version and appended to one dataset per schema.
_SET_ASIDE, _RUN = "set_aside-", "_rejected_in"

_COMMITS = "commits"
_DATA = "data"
_STREAM = "stream"
_RUN_FOLDER = re.compile(r"(?P<version>\d{8})-[0-9a-f]{12}")

# A partition with this fraction of a large write gets a reasonably sized file from every task.
_DENSE_PARTITION_FRACTION = 1 / 32


class ConcurrentWriteError(RuntimeError):
    """Raised when another run commits first. This run had no effect and is safe to retry."""


@dataclass(frozen=True)
class Dataset:
    """Parquet folders read as one dataset. Managed folder paths are relative to the table root.

    Attributes:
        partition_by: SQL partition expression, such as ``year(day) AS year``. A write creates one
            folder per value. The value is derived from the stored columns and is not one of them.
    """

    schema: dict[str, Any]
    folders: list[str]
    row_count: int | None
    partition_by: str | None = None

    @property
    def is_adopted(self) -> bool:
        return not all(map(_is_managed_folder, self.folders))


@dataclass
class TableState:
    """Metadata for one version of a table.

    Attributes:
        log: Log entry of the run that committed this state.
        marks: Progress markers for recurring jobs, carried over to later states.
    """

    version: int = 0
    datasets: dict[str, Dataset] = field(default_factory=dict)
    log: dict[str, Any] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A handle to the versioned table at ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.uri
        # Streaming checkpoint location, stored inside the table so neither outlives the other.
        self.stream_folder = f"{self.path}/{_STREAM}"

    def exists(self) -> bool:
        return self.folder.exists(_commit_file(1))

    def newest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so no file listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def state(self, version: int | None = None) -> TableState:
        """Return the given or latest state, or an empty version 0 if the table does not exist."""
        version = self.newest_version() if version is None else version
        if version == 0:
            return TableState()
        metadata = json.loads(self.folder.read_text(_commit_file(version)))
        datasets = {
            name: Dataset(**entry) for name, entry in metadata.pop("datasets").items()
        }
        return TableState(datasets=datasets, **metadata)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table's rows (``ROWS`` and ``CLOSED``)."""
        return self.scan(self.state(version), ROWS, CLOSED)

    def dataset(self, name: str, version: int | None = None) -> DataFrame:
        """Read an auxiliary dataset, such as a run's ``REJECTED`` rows."""
        return self.scan(self.state(version), name)

    def all_rejected(self) -> DataFrame | None:
        """Return all runs' rejected rows, with their version in ``_rejected_in``; None if empty."""
        state = self.state()
        rejected_dfs = [
            self.scan(state, name)
            for name in state.datasets
            if name.startswith(_SET_ASIDE)
        ]
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union_by_name, rejected_dfs) if rejected_dfs else None

    def scan(
        self,
        state: TableState,
        name: str,
        *optional_names: str,
        **partition_filters: Callable[[int], bool],
    ) -> DataFrame:
        """Read dataset ``name`` from ``state``, along with any of ``optional_names`` that exist.

        ``partition_filters`` maps integer partition columns to predicates for partition pruning.
        """
        if name not in state.datasets:
            raise FileNotFoundError(
                f"Version {state.version} of {self.path} has no {name}."
            )

        def matches_filters(folder: str) -> bool:
            partition_col, _, value = folder.rpartition("/")[2].partition("=")
            return partition_col not in partition_filters or partition_filters[
                partition_col
            ](int(value))

        datasets = [
            state.datasets[dataset_name]
            for dataset_name in (name, *optional_names)
            if dataset_name in state.datasets
        ]
        folders = [
            folder
            for dataset in datasets
            for folder in dataset.folders
            if matches_filters(folder)
        ]
        return self.read_folders(folders, StructType.fromJson(datasets[0].schema))

    def read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        paths = [
            f"{self.path}/{folder}" if _is_managed_folder(folder) else folder
            for folder in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def log(self, fields_ddl: str) -> DataFrame:
        """Return one row per commit, with its ``version`` and the log fields in ``fields_ddl``."""
        reader = self.spark.read.schema(f"version int, log struct<{fields_ddl}>")
        return reader.json(f"{self.path}/{_COMMITS}").select("version", "log.*")

    def begin(self) -> Draft:
        """Begin a transaction and return the draft of the next state."""
        base_state = self.state()
        if base_state.version == 0 and set(self.folder.names()) - {
            _COMMITS,
            _DATA,
            _STREAM,
        }:
            raise ValueError(
                f"{self.path} holds files that are not a versioned table. "
                "Choose an empty location; adopt() takes over existing Parquet files."
            )
        return Draft(self, base_state)

    def adopt(self, parquet_path: str, schema: StructType | None = None) -> None:
        """Register existing Parquet files as the first version, without copying them.

        The files are never modified, and are no longer needed once a merge has rewritten the rows.
        """
        if self.exists():
            raise ValueError(f"There is a table at {self.path} already.")
        schema = schema or self.spark.read.parquet(parquet_path).schema
        draft = self.begin()
        source_uri = Folder(self.spark, parquet_path).uri
        draft.state.datasets[ROWS] = Dataset(
            schema.jsonValue(), [source_uri], row_count=None
        )
        draft.commit(operation="adopt")

    def replace(
        self, rows: DataFrame, rejected_df: DataFrame | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the committed rows."""
        draft = self.begin()
        draft.drop(ARCHIVE)
        return draft.finish("replace", rows, rejected_df)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame | tuple[DataFrame, DataFrame]]
    ) -> DataFrame:
        """Replace the rows with the result of ``transform``: new rows, or a (rows, rejected) pair.

        Unlike a separate ``read`` and ``replace``, this cannot overwrite a concurrent load.
        """
        draft = self.begin()
        result = transform(draft.read(ROWS, CLOSED))
        rows, rejected_df = result if isinstance(result, tuple) else (result, None)
        return draft.finish("rewrite", rows, rejected_df)

    def expired_folders(self, keep: int) -> list[str]:
        """List the folders not referenced by the latest ``keep`` states, for an operator to delete.

        Includes output orphaned by failed runs, but not output of runs that may still commit. Age
        is not a safe criterion: a state still references closed versions from much older runs.
        """
        if keep < 1:
            raise ValueError("The newest state has to be kept.")
        latest_version = self.newest_version()
        folders_per_version = [
            {
                folder
                for dataset in self.state(version).datasets.values()
                for folder in dataset.folders
            }
            for version in range(1, latest_version + 1)
        ]
        managed_folders = set(
            filter(_is_managed_folder, set().union(*folders_per_version))
        )
        run_matches = filter(None, map(_RUN_FOLDER.fullmatch, self.folder.names(_DATA)))
        run_folders = {
            f"{_DATA}/{match[0]}"
            for match in run_matches
            if int(match["version"]) <= latest_version
        }
        orphaned_folders = run_folders - {
            "/".join(folder.split("/")[:2]) for folder in managed_folders
        }
        expired = (
            managed_folders.difference(*folders_per_version[-keep:]) | orphaned_folders
        )
        return sorted(f"{self.path}/{folder}" for folder in expired)


class Draft:
    """A transaction that stages the table's next state. It has no effect until committed."""

    def __init__(self, table: VersionedTable, base_state: TableState) -> None:
        self.table = table
        inherited_datasets = {
            name: dataset
            for name, dataset in base_state.datasets.items()
            if name not in _PER_RUN_DATASETS
        }
        self.state = TableState(
            base_state.version + 1, inherited_datasets, marks=dict(base_state.marks)
        )
        self._folder = f"{_DATA}/{self.state.version:08d}-{uuid.uuid4().hex[:12]}"

    def has(self, name: str) -> bool:
        return name in self.state.datasets

    def read(
        self,
        name: str,
        *optional_names: str,
        **partition_filters: Callable[[int], bool],
    ) -> DataFrame:
        """Read the named datasets, including this draft's uncommitted changes."""
        return self.table.scan(self.state, name, *optional_names, **partition_filters)

    def read_with_folder(
        self,
        name: str,
        *optional_names: str,
        **partition_filters: Callable[[int], bool],
    ) -> DataFrame:
        """Like ``read``, but add each row's source ``FOLDER``, which is empty for adopted files."""
        file_path = url_decode(F.replace("_metadata.file_path", lit("+"), lit("%2B")))
        managed_folder = regexp_extract(
            file_path, rf"^.*/({_DATA}/\d{{8}}-\w{{12}}/.*)/", 1
        )
        return self.read(name, *optional_names, **partition_filters).withColumn(
            FOLDER, managed_folder
        )

    def row_count(self, *names: str) -> int | None:
        """Return the datasets' total row count, or None if any has uncounted adopted files."""
        counts = [
            self.state.datasets[name].row_count for name in names if self.has(name)
        ]
        return None if None in counts else sum(counts)

    def write(
        self,
        name: str,
        rows: DataFrame,
        append: bool = False,
        partition_by: str | None = None,
        rereadable: bool = False,
    ) -> DataFrame:
        """Replace or append to dataset ``name``, and return the new rows read back from storage.

        Appended rows use the dataset's existing partitioning by default; see ``Dataset``.

        Args:
            rereadable: Whether ``rows`` is deterministic and cheap to recompute. If so, rows are
                first counted per partition, and only the sparse partitions are shuffled.
        """
        if append and self.has(name):
            partition_by = partition_by or self.state.datasets[name].partition_by
        folder = f"{self._folder}/{name}"
        observation = Observation()
        output_df = self._with_run(rows, name)
        partition_cols = []
        if partition_by:
            output_df = output_df.selectExpr("*", partition_by)
            partition_cols = output_df.columns[-1:]
            output_df = (_repartition_sparse if rereadable else _repartition_for_write)(
                output_df, *partition_cols
            )
        observed_df = output_df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(
            f"{self.table.path}/{folder}", partitionBy=partition_cols
        )
        folders = [folder]
        if partition_by:
            folders = [
                f"{folder}/{entry}"
                for entry in self.table.folder.names(folder)
                if "=" in entry
            ]
        self._record(
            name, rows.schema, folders, observation.get["rows"], append, partition_by
        )
        return self.table.read_folders(folders, rows.schema)

    def take_out(
        self,
        name: str,
        filter_rows: Callable[[DataFrame], DataFrame],
        **partition_filters: Callable[[int], bool],
    ) -> DataFrame:
        """Detach the folders with rows matching a filter or semi-join, and return all their rows.

        The caller must re-append any rows it wants to retain. Other folders are left unchanged.
        """
        matched_df = (
            filter_rows(self.read_with_folder(name, **partition_filters))
            .select(FOLDER)
            .distinct()
        )
        matched_folders = {folder for (folder,) in matched_df.collect()}
        folders = self.state.datasets[name].folders
        return self.take_folders(
            name,
            [
                f
                for f in folders
                if f in matched_folders
                or (matched_folders and not _is_managed_folder(f))
            ],
        )

    def take_folders(self, name: str, folders_to_detach: list[str]) -> DataFrame:
        """Detach the given folders from a dataset and return their rows. No files are deleted."""
        dataset = self.state.datasets[name]
        detached_df = self.table.read_folders(
            folders_to_detach, StructType.fromJson(dataset.schema)
        )
        if folders_to_detach:
            remaining_folders = [
                folder for folder in dataset.folders if folder not in folders_to_detach
            ]
            count = (
                dataset.row_count and dataset.row_count - detached_df.count()
                if remaining_folders
                else 0
            )
            self.state.datasets[name] = replace(
                dataset, folders=remaining_folders, row_count=count
            )
        return detached_df

    def set_aside(self, rejected_df: DataFrame) -> None:
        """Quarantine the run's rejected rows, rebalancing them to avoid a small file per task."""
        self.write(REJECTED, rejected_df.hint("rebalance"))

    def write_split(
        self,
        rows: DataFrame,
        condition: Column,
        matched_name: str,
        unmatched_name: str,
        append: Collection[str] = (),
    ) -> None:
        """Write two datasets in one pass: the rows that match ``condition``, and all others."""
        folder = f"{self._folder}/{matched_name}+{unmatched_name}"
        partition_col = f"dimledger_{matched_name}"
        observation = Observation()
        is_match = col(partition_col)
        output_df = self._with_run(rows, matched_name, unmatched_name)
        observed_df = output_df.withColumn(
            partition_col, condition.eqNullSafe(True)
        ).observe(
            observation,
            count_if(is_match).alias("true"),
            count_if(~is_match).alias("false"),
        )
        observed_df.write.parquet(
            f"{self.table.path}/{folder}", partitionBy=partition_col
        )
        counts = observation.get
        for name, partition_value in (
            (matched_name, "true"),
            (unmatched_name, "false"),
        ):
            partition_folder = f"{folder}/{partition_col}={partition_value}"
            self._record(
                name,
                rows.schema,
                [partition_folder],
                counts[partition_value],
                name in append,
            )

    def drop(self, name: str) -> None:
        """Drop a dataset from the new state. Its files are retained for earlier states."""
        self.state.datasets.pop(name, None)

    def finish(
        self, operation: str, rows: DataFrame, rejected_df: DataFrame | None
    ) -> DataFrame:
        """Replace the table's rows with ``rows``, commit, and return the committed rows."""
        self.drop(CLOSED)
        stored_df = self.write(ROWS, rows)
        if rejected_df is not None:
            self.set_aside(rejected_df)
        self.commit(operation=operation)
        return stored_df

    def commit(self, **log_fields: Any) -> TableState:
        """Commit the draft as the table's state. Fails if another run committed since it began."""
        self.state.log |= log_fields | {
            "rejected_rows": self.row_count(REJECTED),
            "table_rows": self.row_count(ROWS, CLOSED),
        }
        # Spark skips files that start with an underscore, so the log never shows a partial commit.
        temp_file = f"{_COMMITS}/_{uuid.uuid4().hex}"
        self.table.folder.write_text(temp_file, json.dumps(asdict(self.state)))
        try:
            self.table.folder.move(temp_file, _commit_file(self.state.version))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another run has written version {self.state.version} of {self.table.path}."
            ) from error
        logger.info(
            "%s: version %d: %s", self.table.path, self.state.version, self.state.log
        )
        return self.state

    def _with_run(self, rows: DataFrame, *names: str) -> DataFrame:
        return (
            rows.withColumn(_RUN, lit(self.state.version))
            if REJECTED in names
            else rows
        )

    def _record(
        self,
        name: str,
        schema: StructType,
        folders: list[str],
        count: int,
        append: bool,
        partition_by: str | None = None,
    ) -> None:
        if name == REJECTED and count:
            schema_with_run = StructType([*schema, StructField(_RUN, IntegerType())])
            schema_hash = f"{zlib.crc32(schema.simpleString().encode()):08x}"
            self._record(
                _SET_ASIDE + schema_hash, schema_with_run, folders, count, append=True
            )
        folders = folders if count else []
        total_rows = count
        if append and self.has(name):
            existing = self.state.datasets[name]
            folders = existing.folders + folders
            total_rows = (
                None if existing.row_count is None else existing.row_count + count
            )
        self.state.datasets[name] = Dataset(
            schema.jsonValue(), folders, total_rows, partition_by
        )


def _repartition_for_write(rows: DataFrame, label: str) -> DataFrame:
    """Rebalance by partition column ``label`` to avoid a small file per task in each partition."""
    return rows.hint("rebalance", label)


def _repartition_sparse(rows: DataFrame, label: str) -> DataFrame:
    """Like ``_repartition_for_write``, but skip the shuffle for a large write's dense partitions."""
    partition_counts = dict(rows.groupBy(label).count().collect())
    total_rows = sum(partition_counts.values())
    rows_per_task = settings.SORT_ROWS.get(rows.sparkSession)
    dense_counts = {
        value: count
        for value, count in partition_counts.items()
        if count >= total_rows * _DENSE_PARTITION_FRACTION
    }
    num_tasks = math.ceil(sum(dense_counts.values()) / rows_per_task)
    if num_tasks <= 1:
        return _repartition_for_write(rows, label)
    is_dense = col(label).isin(list(dense_counts)).eqNullSafe(True)
    return (
        rows.where(is_dense)
        .coalesce(num_tasks)
        .union(_repartition_for_write(rows.where(~is_dense), label))
    )


def _commit_file(version: int) -> str:
    return f"{_COMMITS}/{version:08d}.json"


def _is_managed_folder(folder: str) -> bool:
    """Return whether the folder was written by the table rather than adopted."""
    return folder.startswith(f"{_DATA}/")
