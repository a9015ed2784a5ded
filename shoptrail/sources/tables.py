"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so readers see missing data and a failed job loses
the table. Instead, Spark writes to a new folder, and a small JSON manifest then lists the folders
that make up the table:

    versions/0000000002.json
    data/write=<id>/<partition column>=<value>/part-*.parquet

The manifest also stores job progress metadata (`notes`), so data and metadata commit together.
"""

import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shoptrail.settings import InvalidInputError
from shoptrail.sources.files import HadoopFolder, OwnedFolder
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.sources.partitions import write_in_passes, write_partitioned
from shoptrail.sources.scratch import create_scratch_folder

# The folder name Spark uses for an empty string in a partition column.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

RETAINED_VERSIONS_KEY = "spark.shoptrail.keptVersions"

# An append compacts any partition that spans more folders than this.
MAX_PARTITION_FRAGMENTS = 8

# Data folders written by this application, keyed by path. Only these are ever deleted.
_own_writes: dict[str, OwnedFolder] = {}


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 represents a table that has never been written."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned table at `path` that supports a single writer and concurrent readers.

    Args:
        partition_by: A non-null partition column. Partitions are identified by its values as
            strings.
        sort_by: The sort order within the files of a partitioned table. If empty, rows are written
            directly to their files, so tasks do not have to buffer or spill them.
        kept_versions: The number of previous versions to retain for in-flight readers. Defaults to
            `spark.shoptrail.keptVersions`, or 0. Older data is deleted if this application wrote
            it, and `superseded` lists the rest.
        in_passes: Whether an unsorted write may scan its input several times, writing a subset of
            the partitions in each pass. This avoids a sort in tasks that write many partitions,
            and suits wide rows read from files.

    Writes do not shuffle, which suits input that is already grouped by day or shard.
    Pass shuffled input through `repartition_for_write` first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[Column | str] = (),
        kept_versions: int | None = None,
        in_passes: bool = False,
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.in_passes = in_passes
        default_retention = int(spark.conf.get(RETAINED_VERSIONS_KEY, "0"))
        self.kept_versions = (
            default_retention if kept_versions is None else kept_versions
        )
        self.name = self.path.rstrip("/").rpartition("/")[2]
        self._data = f"{self.path}/data"
        self._versions = HadoopFolder(spark, f"{self.path}/versions")
        self._views = HadoopFolder(spark, f"{self.path}/views")

    def version(self) -> TableVersion:
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""
        upper_bound = next(2**power for power in count() if self._lacks(2**power))
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )
        return self._load(latest) if latest else TableVersion()

    def exists(self) -> bool:
        return not self._lacks(1)

    def note(self, name: str, default=None):
        """Return the latest committed metadata value for `name`, or `default` if there is none."""
        return self.version().notes.get(name, default)

    def partitions(self) -> set[str]:
        return {_parse_partition_value(folder) for folder in self.version().folders}

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read a snapshot pinned to one version, by default all partitions of the latest."""
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self._data}/{folder}"
            for folder in version.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
        )
        if (
            version.partition_by
            and schema[version.partition_by].dataType == StringType()
        ):
            df = df.fillna({version.partition_by: ""})
        return df.select(*schema.names)

    def replace(self, df: DataFrame, **metadata) -> None:
        """Create the table, or overwrite all its rows and metadata."""
        self._commit(TableVersion(self.version().number), df, (), metadata)

    def append(self, df: DataFrame, **metadata) -> None:
        """Append rows, then compact the small folders of partitions over the fragment limit."""
        fragments = _get_partition_fragments(
            self._commit(self.version(), df, (), metadata)
        )
        over_limit = (
            folders for folders in fragments if len(folders) > MAX_PARTITION_FRAGMENTS
        )
        self._merge(
            [folder for folders in over_limit for folder in self._small_ones(folders)]
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], **metadata
    ) -> None:
        """Drop the given partitions and append `df` in a single commit."""
        base = self.version()
        dropped = {
            folder
            for folder in base.folders
            if _parse_partition_value(folder) in partitions
        }
        self._commit(base, df, dropped, metadata)

    def compact(self) -> None:
        """Compact the partitions that appends have fragmented across several folders."""
        fragmented = (
            folders
            for folders in _get_partition_fragments(self.version())
            if len(folders) > 1
        )
        self._merge([folder for folders in fragmented for folder in folders])

    def total_bytes(self) -> int:
        return sum(map(self._bytes, self.version().folders))

    def expose(self, database: str, query: str = "SELECT * FROM stored") -> None:
        """Register a SQL view, named after the table's folder, that is refreshed on every commit.

        `query` defines the view and refers to the table as `stored`.
        """
        if not re.fullmatch(r"[A-Za-z]\w*", database):
            raise InvalidInputError(f"{database!r} is not the name of a database")
        self._point(database, query, self.version())
        if not self._views.has(database):
            self._views.write_text(database, query)

    def superseded(self) -> list[str]:
        """List existing folders that only earlier versions use, for a retention job to expire."""
        latest = self.version()
        data_dir = HadoopFolder(self.spark, self._data)
        previous = {
            folder for n in range(1, latest.number) for folder in self._load(n).folders
        }
        unused = filter(data_dir.has, previous.difference(latest.folders))
        return sorted(f"{self._data}/{folder}" for folder in unused)

    def _lacks(self, number: int) -> bool:
        return not self._versions.has(_version_file_name(number))

    def _load(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )

    def _bytes(self, folder: str) -> int:
        return HadoopFolder(self.spark, f"{self._data}/{folder}").total_bytes()

    def _small_ones(self, folders: list[str]) -> list[str]:
        """Select the two newest folders, adding older ones until one exceeds the total so far."""
        sizes = [self._bytes(folder) for folder in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return folders[start:]

    def _merge(self, folders: list[str]) -> None:
        if folders:
            base = self.version()
            subset = TableVersion(base.number, base.schema, base.partition_by, folders)
            self._commit(base, self.read(version=subset), set(folders), {})

    def _commit(
        self,
        base: TableVersion,
        df: DataFrame,
        dropped: Collection[str],
        metadata: dict,
    ) -> TableVersion:
        if base.folders and base.partition_by != self.partition_by:
            raise ValueError(f"{self.path} is partitioned by {base.partition_by}")
        retained = [folder for folder in base.folders if folder not in dropped]
        version = TableVersion(
            number=base.number + 1,
            schema=df.schema.jsonValue(),
            partition_by=self.partition_by,
            folders=retained + self._write(df),
            notes=base.notes | metadata,
        )
        self._versions.write_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        for database in self._views.names():
            self._point(database, self._views.read_text(database), version)
        if (expired := version.number - self.kept_versions - 1) > 0:
            self._free(
                set(self._load(expired).folders) - set(self._load(expired + 1).folders)
            )
        return version

    def _free(self, folders: Collection[str]) -> None:
        for write_dir, _, partition in (folder.partition("/") for folder in folders):
            owned_folder = _own_writes.get(f"{self._data}/{write_dir}")
            if owned_folder and partition in owned_folder.names():
                owned_folder.remove(partition)
            if owned_folder and not (partition and owned_folder.names()):
                _own_writes.pop(owned_folder.path).remove()

    def _point(self, database: str, query: str, version: TableVersion) -> None:
        if version.number:
            scan_sql = _build_version_sql(
                version, HadoopFolder(self.spark, self._data).uri()
            )
            view = f"{database}.`{self.name}`"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS WITH stored AS ({scan_sql}) {query}"
            )

    def _write(self, df: DataFrame) -> list[str]:
        """Write `df` to a new, uncommitted location and return the folders written."""
        target = OwnedFolder(self.spark, self._data, "write=w")
        try:
            if not self.partition_by:
                df.write.mode("append").parquet(target.path)
            elif self.in_passes and not self.sort_by:
                write_in_passes(df, target.path, self.partition_by)
            else:
                write_partitioned(df, target.path, self.partition_by, self.sort_by)
        except Exception:
            target.remove()
            raise
        _own_writes[target.path] = target
        if not self.partition_by:
            return [target.name]
        return [f"{target.name}/{name}" for name in target.names()]


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by `column` so small partitions produce one file and large ones are split."""
    return df.hint("rebalance", column)


def collect_partition_values(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct values of a day or shard column as strings."""
    return {
        row[0] for row in df.select(F.col(column).cast("string")).distinct().collect()
    }


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output folder, falling back to a scratch folder if none is given."""
    return output_dir or create_scratch_folder(spark)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of table `name` under the folder from `resolve_output_folder`."""
    return f"{resolve_output_folder(spark, output_dir)}/{name}"


def save_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Create or replace the table `name`, and return the written rows."""
    table = Table(
        df.sparkSession, resolve_output_path(df.sparkSession, output_dir, name)
    )
    table.replace(df)
    return table.read()


def save_named_table(
    df: DataFrame, output_dir: str | None, name: str, database: str | None
) -> DataFrame:
    """Like `save_table`, but also register a view in `database`, or else a temporary view."""
    folder = resolve_output_folder(df.sparkSession, output_dir)
    saved_df = save_table(df, folder, name)
    if database:
        Table(df.sparkSession, f"{folder}/{name}").expose(database)
    else:
        saved_df.createOrReplaceTempView(name)
    return saved_df


def _build_version_sql(version: TableVersion, data_uri: str) -> str:
    """Build SQL that reads a version with one scan per write and supports partition pruning."""
    schema = StructType.fromJson(version.schema)
    key = version.partition_by
    dtypes = {f"`{field.name}`": field.dataType.simpleString() for field in schema}
    if not version.folders:
        nulls = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in dtypes.items())
        return f"SELECT {', '.join(nulls)} LIMIT 0"
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    )
    partitions = defaultdict(list)
    for folder in version.folders:
        # Spark infers partition types from folder names, so 007 would be read back as 7.
        if key and not re.fullmatch(
            r"0|-?[1-9][\d-]*|[A-Za-z]\w*", _parse_partition_value(folder)
        ):
            raise ValueError(f"a view cannot name the partition {folder}")
        partitions[folder.partition("/")[0]].append(
            repr(_parse_partition_value(folder))
        )
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.`{data_uri.replace('`', '``')}/{write_dir}`"
        + (f" WHERE CAST(`{key}` AS STRING) IN ({', '.join(values)})" if key else "")
        for write_dir, values in partitions.items()
    )


def _get_partition_fragments(version: TableVersion) -> Collection[list[str]]:
    """Return the folders of each partition, oldest first."""
    folders = defaultdict(list)
    for folder in version.folders:
        folders[_parse_partition_value(folder)].append(folder)
    return folders.values()


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    value = folder.partition("/")[2].partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
