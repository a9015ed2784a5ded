"""Reshard a stored corpus while minimizing the number of bytes moved.

Rows with identical text form a block and stay together. Resharding is modeled as a minimum-cost
flow with current shard sizes as supplies and capacities as demands. Each shard's blocks are then
sorted by file and split into ranges according to the flow. Only files that lose rows are rewritten;
the new layout references the others in place. Existing files are never modified or deleted.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.llm.stored import load_artifact, store
from shoptrail.operators.timeline import up_to_current_row, with_running
from shoptrail.sources.files import OwnedFolder
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.sources.scratch import staged

# Limited because the flow solver uses a dense matrix of source and target shards.
MAX_SHARDS = 1024
# Duplicate groups above 1 / PARTS_PER_SHARD of an average shard are assigned before the flow solve.
PARTS_PER_SHARD = 256
# Manifests with more files use a shuffle join instead of a broadcast join.
MAX_BROADCAST_FILES = 200_000


class ShardFile(NamedTuple):
    path: str
    shard: int
    rows: int


@dataclass(frozen=True)
class Layout:
    """An assignment of Parquet files with a common schema to shards.

    For a layout produced by `reshard`, `moved_bytes` is the number of bytes that changed shard and
    `folder` is the path to pass to `load`.
    """

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]
    moved_bytes: int = 0
    folder: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Layout":
        """Load a layout saved by `reshard` without opening its data files."""
        manifest, metadata = load_artifact(spark, folder, "manifest")
        entries = manifest.orderBy("file").select(*ShardFile._fields).collect()
        files = tuple(ShardFile(*entry) for entry in entries)
        return cls(
            spark,
            StructType.fromJson(metadata["schema"]),
            files,
            metadata["moved_bytes"],
            folder,
        )

    @classmethod
    def of(
        cls, spark: SparkSession, schema: StructType, shard_by_path: dict[str, int]
    ) -> "Layout":
        """Build a layout from a mapping of file paths, as listed by Spark, to shards."""
        uncounted_layout = cls(
            spark, schema, tuple(ShardFile(*pair, 0) for pair in shard_by_path.items())
        )
        row_counts = dict(uncounted_layout.read().groupBy("file").count().collect())
        files = (
            file._replace(rows=row_counts.get(i, 0))
            for i, file in enumerate(uncounted_layout.files)
        )
        return cls(spark, schema, tuple(file for file in files if file.rows))

    @classmethod
    def dealt(cls, documents: DataFrame, num_shards: int) -> "Layout":
        """Assign the documents' files to shards round-robin.

        Any input other than a plain scan of unpartitioned Parquet is staged in scratch space first.
        """
        stored_df = (
            documents if _is_plain_parquet_scan(documents) else staged(documents)
        )
        paths = sorted(stored_df.inputFiles())
        shard_by_path = {path: i % num_shards for i, path in enumerate(paths)}
        return cls.of(stored_df.sparkSession, stored_df.schema, shard_by_path)

    def manifest(self) -> DataFrame:
        """Return one row per file: its id (`file`), `path`, `shard`, `rows` and `first_slot`."""
        shard_offsets, entries = Counter(), []
        for file_id, file in enumerate(self.files):
            entries.append((file_id, *file, shard_offsets[file.shard]))
            shard_offsets[file.shard] += file.rows
        schema = "file int, path string, shard int, rows long, first_slot long"
        return create_small_dataframe(self.spark, entries, schema)

    def read(self, file_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given files (default all) as `document` structs with `file`, `shard` and `slot`.

        `slot` is the zero-based row index within a shard, in storage order.
        """
        files = (
            self.files
            if file_ids is None
            else [self.files[file_id] for file_id in file_ids]
        )
        if files:
            escaped_paths = (
                re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file.path)) for file in files
            )
            df = self.spark.read.schema(self.schema).parquet(*escaped_paths)
            file_metadata = df.metadataColumn("_metadata")
        else:
            df = create_small_dataframe(self.spark, [], self.schema)
            file_metadata = F.lit(None).cast("struct<file_path string, row_index long>")
        indexed_df = df.select(
            F.struct("*").alias("document"),
            _location(file_metadata["file_path"]).alias("path"),
            file_metadata["row_index"].alias("row"),
        )
        manifest = self.manifest().withColumn("path", _location(F.col("path")))
        if len(self.files) <= MAX_BROADCAST_FILES:
            manifest = F.broadcast(manifest)
        slot = (F.col("first_slot") + F.col("row")).alias("slot")
        return indexed_df.join(manifest, "path").select(
            "document", "file", "shard", slot
        )


def document_size(text: Column) -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus one for a terminator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def reshard(
    layout: Layout,
    capacities: Sequence[float],
    output_dir: str,
    costs: np.ndarray | None = None,
) -> Layout:
    """Return a layout of the same rows with shard sizes proportional to `capacities`.

    Each transfer is within half a block of its planned size. Rows with equal `text`, including
    null, are co-located unless no shard can hold them. Rows are identified by storage position, so
    ids may be duplicated or null. All columns are preserved. An empty layout stays empty.

    Args:
        capacities: Relative size of each target shard. Source shards beyond these are drained.
        output_dir: Parent of the new directory that holds the rewritten `data` and the `manifest`.
        costs: Per-byte cost from each source to each target shard. Defaults to 1, or 0 for staying.
    """
    num_source_shards = max((file.shard for file in layout.files), default=0) + 1
    if (
        max(num_source_shards, len(capacities)) > MAX_SHARDS
        or min(capacities) < 0
        or not sum(capacities)
    ):
        raise ValueError(
            f"need at most {MAX_SHARDS} shards, some room and no negative capacity"
        )
    costs = (
        1 - np.eye(num_source_shards, len(capacities))
        if costs is None
        else costs[:num_source_shards]
    )

    text = F.col("document.text")
    digest_and_size = F.xxhash64(text).alias("digest"), document_size(text).alias(
        "size"
    )
    row_metadata = staged(
        layout.read().select("file", "shard", "slot", *digest_and_size)
    )
    moves = staged(_plan_moves(row_metadata, capacities, costs))
    moved_by_file = dict(moves.groupBy("file").agg(F.sum("size")).collect())

    folder = OwnedFolder(layout.spark, output_dir, "shards-")
    unchanged_files = [
        file
        for file_id, file in enumerate(layout.files)
        if file_id not in moved_by_file
    ]
    rewritten_files = (
        _rewrite_files(layout, sorted(moved_by_file), moves, f"{folder.path}/data")
        if moved_by_file
        else ()
    )
    files = (*unchanged_files, *rewritten_files)
    moved_bytes = sum(moved_by_file.values())
    new_layout = Layout(layout.spark, layout.schema, files, moved_bytes, folder.path)
    metadata = {"schema": layout.schema.jsonValue(), "moved_bytes": moved_bytes}
    store(folder.path, "manifest", new_layout.manifest(), metadata)
    return new_layout


def solve_min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Compute the minimum-cost flow from sources to targets using successive shortest paths."""
    supply = supply.copy()
    capacity = capacity.copy()
    flow = np.zeros(costs.shape, np.int64)
    while supply.any():
        source_dist = np.where(supply > 0, 0.0, np.inf)
        target_dist = np.full(len(capacity), np.inf)
        source_pred = np.full(len(supply), -1)
        target_pred = np.full(len(capacity), -1)
        while _relax(source_dist + costs.T, target_dist, target_pred):
            # Reverse residual edges let a path undo an earlier transfer and recover its cost.
            _relax(
                np.where(flow > 0, target_dist - costs, np.inf),
                source_dist,
                source_pred,
            )
        targets = [np.argmin(np.where(capacity > 0, target_dist, np.inf))]
        while source_pred[target_pred[targets[-1]]] >= 0:
            targets.append(source_pred[target_pred[targets[-1]]])
        targets = np.array(targets)
        sources = target_pred[targets]
        bottleneck = min(
            supply[sources[-1]], capacity[targets[0]], *flow[sources[:-1], targets[1:]]
        )
        flow[sources, targets] += bottleneck
        flow[sources[:-1], targets[1:]] -= bottleneck
        supply[sources[-1]] -= bottleneck
        capacity[targets[0]] -= bottleneck
    return flow


def _relax(
    candidates: np.ndarray, distances: np.ndarray, predecessors: np.ndarray
) -> bool:
    """Update shortest distances and predecessors in place, and return whether any improved."""
    best = candidates.min(axis=1)
    improved = best < distances - 1e-9
    distances[improved], predecessors[improved] = (
        best[improved],
        candidates.argmin(axis=1)[improved],
    )
    return improved.any()


def _plan_moves(
    df: DataFrame, capacities: Sequence[float], costs: np.ndarray
) -> DataFrame:
    """Return the rows that change shard, with their `target` shard."""
    spark = df.sparkSession
    groups = staged(
        df.groupBy("digest").agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("copies"),
            F.mode("shard", deterministic=True).alias("home"),
            F.min("file").alias("file"),
        )
    )
    total_bytes = groups.agg(F.sum("bytes")).first()[0] or 0
    cumulative_capacity = np.cumsum([0, *capacities])
    free_bytes = np.diff(
        np.round(total_bytes * (cumulative_capacity / cumulative_capacity[-1]))
    ).astype(np.int64)
    is_large = (F.col("copies") > 1) & (
        F.col("bytes") * PARTS_PER_SHARD * len(free_bytes) > total_bytes
    )
    assignments = _assign_large_groups(
        groups.filter(is_large).collect(), free_bytes, costs
    )
    large_groups = F.broadcast(
        create_small_dataframe(
            spark, assignments, "digest long, placed int, is_split boolean"
        )
    )

    row_block_id = F.xxhash64("digest", "shard", "slot")
    df = df.join(large_groups, "digest", "left")
    df = df.withColumn(
        "block", F.when(F.col("is_split"), row_block_id).otherwise(F.col("digest"))
    )
    blocks = groups.filter(~is_large).select(
        F.col("digest").alias("block"), "bytes", "home", "file"
    )
    blocks = blocks.union(
        df.filter("is_split").select("block", "size", "shard", "file")
    )
    supply = np.zeros(len(costs), np.int64)
    for source, size in blocks.groupBy("home").agg(F.sum("bytes")).collect():
        supply[source] = size
    routed_df = df.join(
        _assign_block_targets(blocks, solve_min_cost_flow(supply, free_bytes, costs)),
        "block",
        "left",
    )
    routed_df = routed_df.withColumn("target", F.coalesce("placed", "target"))
    return routed_df.filter("target != shard").select(
        "file", "shard", "slot", "size", "target"
    )


def _assign_large_groups(
    groups: list, free_bytes: np.ndarray, costs: np.ndarray
) -> list[tuple]:
    """Assign each large group to the cheapest shard that can hold it. Mutates `free_bytes`."""
    assignments = []
    for group in sorted(groups, key=lambda group: (-group.bytes, group.digest)):
        candidates = np.flatnonzero(free_bytes >= group.bytes).tolist()
        shard = min(
            candidates,
            key=lambda target: (costs[group.home, target], -free_bytes[target]),
            default=None,
        )
        if shard is not None:
            free_bytes[shard] -= group.bytes
        assignments.append((group.digest, shard, shard is None))
    return assignments


def _assign_block_targets(blocks: DataFrame, flow: np.ndarray) -> DataFrame:
    """Map each `block` to the `target` of the transfer whose byte range contains its midpoint."""
    ends = flow.cumsum(axis=1)
    byte_ranges = [
        (
            source,
            target,
            int(ends[source, target] - flow[source, target]),
            int(ends[source, target]),
        )
        for source, target in np.argwhere(flow).tolist()
    ]
    transfers = create_small_dataframe(
        blocks.sparkSession, byte_ranges, "origin int, target int, start long, end long"
    )
    stripe = F.col("file").cast("long") * 64 + F.pmod("block", F.lit(64))
    block_offsets = with_running(
        blocks.withColumn("stripe", stripe),
        ["home"],
        ["stripe", "block"],
        lambda stripe: stripe,
        reach=up_to_current_row(F.sum, F.col("bytes")),
    )
    midpoint = F.col("reach") - F.col("bytes") / 2
    join_condition = [
        F.col("home") == F.col("origin"),
        midpoint > F.col("start"),
        midpoint <= F.col("end"),
    ]
    return block_offsets.join(F.broadcast(transfers), join_condition).select(
        "block", "target"
    )


def _rewrite_files(
    layout: Layout, file_ids: list[int], moves: DataFrame, path: str
) -> tuple:
    """Write the given files' rows partitioned by target shard, and return the new files."""
    partition_col = "shard"
    while partition_col in map(str.lower, layout.schema.names):
        partition_col = f"new_{partition_col}"
    targets = moves.select("shard", "slot", "target")
    routed_df = layout.read(file_ids).join(targets, ["shard", "slot"], "left")
    routed_df = routed_df.select(
        "document.*", F.coalesce("target", "shard").alias(partition_col)
    )
    routed_df.write.partitionBy(partition_col).parquet(path)
    output_files = sorted(
        layout.spark.read.schema(routed_df.schema).parquet(path).inputFiles()
    )
    shard_by_path = {
        file: int(file.split("/")[-2].partition("=")[2]) for file in output_files
    }
    return Layout.of(layout.spark, layout.schema, shard_by_path).files


def _location(path: Column) -> Column:
    """Normalize a file URI, since Spark emits either one or three slashes after the scheme."""
    return F.regexp_replace(path, "^([^/]+):/+", "$1:/")


def _is_plain_parquet_scan(df: DataFrame) -> bool:
    paths = df.inputFiles()
    is_scan = df._jdf.queryExecution().analyzed().children().isEmpty()
    return (
        is_scan
        and bool(paths)
        and all(re.search(r"/[^/=]+/[^/]+\.parquet$", x) for x in paths)
    )
