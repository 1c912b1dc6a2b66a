"""Compare rows that share a ``key`` under heavy skew (one key may hold a third of all rows).

Rows are shuffled by key and compared within tasks, so candidate pairs are never materialised as
rows. Skewed keys are first salted across many tasks. Skew is estimated from a sample, which
affects only partitioning, never the results. Unrelated keys may collide, so callers must verify
their pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridetally.llm.arrays import expand_ranges, splitmix64, slices_by_size, run_starts
from ridetally.llm.batches import pack_array, unpack_array
from ridetally.operators.joins import broadcast_if_small
from ridetally.workspace import stage

BLOCK_ROWS = 4096
_SAMPLED_PER_BLOCK = 32
_ROWS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 17
_ROWS_PER_BUNDLE = 1 << 16
_PACK_BATCH_SIZE = 1 << 18
_SKEW_TABLE_CELLS = 1 << 21

Rows = dict[str, np.ndarray]
Compare = Callable[[Rows], Iterator[Rows]]


def compare_in_blocks(
    df: DataFrame,
    keys_col: str,
    salt: Column,
    compare: Compare,
    schema_ddl: str,
    block_rows: int,
) -> DataFrame:
    """Pass each row to ``compare`` once per key, splitting skewed keys into blocks by ``salt``.

    ``keys_col`` names an integer array column; all other columns must be numeric and non-null.
    Each row gains the ``key``, its ``position`` in the array, and a ``split`` flag, which marks
    salted keys whose rows are compared only within their own block.

    Spark's overhead is per row, so keys are hashed into bundles of bounded size, and a task's
    records for a bundle are shuffled as one packed row.
    """
    payload_schema = to_arrow_schema(df.drop(keys_col).schema)
    key_fields = [("key", np.int32), ("position", np.int32), ("split", bool)]
    record = np.dtype(
        [
            *((field.name, field.type.to_pandas_dtype()) for field in payload_schema),
            *key_fields,
        ]
    )
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _iter_complete_bundles(batches, record):
            records = records.take(np.argsort(records["key"]))
            for result in compare(
                {name: records[name].copy() for name in record.names}
            ):
                yield pa.RecordBatch.from_pydict(result, schema)

    # Skewed keys are tracked in a fixed-size hash table. Keys that collide with one are split too.
    exploded_df = df.withColumn("key", explode(keys_col))
    skew_df = (
        _find_skewed_keys(exploded_df, salt, block_rows, blocks=lit(True))
        .groupBy(pmod("key", lit(_SKEW_TABLE_CELLS)))
        .agg(F.max("blocks"))
    )
    cells, blocks = (column.to_numpy() for column in skew_df.toArrow().columns)
    num_records = df.agg(F.sum(size(keys_col))).first()[0] or 0
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pack_partition = partial(
        _pack,
        record,
        cells,
        blocks,
        max(num_records // _ROWS_PER_BUNDLE, 4 * num_partitions),
    )
    return (
        df.select(
            *payload_schema.names, col(keys_col).alias("keys"), salt.alias("salt")
        )
        .mapInArrow(pack_partition, "bundle long, records binary")
        .repartition("bundle")
        .sortWithinPartitions("bundle")
        .mapInArrow(compare_partition, schema_ddl)
    )


def compare_in_tiles(
    df: DataFrame, salt: Column, compare: Compare, schema_ddl: str, block_rows: int
) -> DataFrame:
    """Pass each ``is_probe`` row to ``compare`` with every ``is_entry`` row of the same key.

    A skewed key is split into a grid of tiles, each with one block of entries and one of probes.
    """
    is_entry = col("is_entry")
    is_probe = col("is_probe")
    height = col("height")
    width = col("width")
    tile = col("tile")
    grid_row = pmod(salt, height)
    grid_col = pmod(salt, width)
    entry_tiles = when(
        is_entry, sequence(grid_row * width, grid_row * width + width - 1)
    )
    probe_tiles = when(
        is_probe, sequence(grid_col, grid_col + (height - 1) * width, width)
    )
    tile_ids = array_union(
        coalesce(entry_tiles, array()), coalesce(probe_tiles, array())
    )
    skewed_keys_df = _find_skewed_keys(
        df, salt, block_rows, height=is_entry, width=is_probe
    )
    tiled_df = (
        df.join(broadcast_if_small(skewed_keys_df), "key", "left")
        .withColumn("tile", explode_outer(when(height.isNotNull(), tile_ids)))
        .withColumns(
            {
                "key": _salted_key(tile),
                "is_entry": is_entry
                & (tile.isNull() | (floor(tile / width) == grid_row)),
                "is_probe": is_probe & (tile.isNull() | (tile % width == grid_col)),
            }
        )
    )
    return _compare_by_key(
        tiled_df.drop("height", "width", "tile"), compare, schema_ddl
    )


def iter_range_pairs(
    start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every ``(i, j)`` with ``start[i] <= j < stop[i]`` in bounded batches.

    The caller may lower ``stop[i]`` during iteration to end that range early.
    """
    cursor = start.copy()
    active = np.flatnonzero(cursor < stop)
    while len(active):
        step = np.minimum(
            stop[active] - cursor[active], max(1, _PAIRS_PER_BATCH // len(active))
        )
        range_ids, positions = expand_ranges(cursor[active], step)
        yield active[range_ids], positions
        cursor[active] += step
        active = active[cursor[active] < stop[active]]


def _find_skewed_keys(
    df: DataFrame, salt: Column, block_rows: int, **predicates: Column
) -> DataFrame:
    """Return the keys that need multiple blocks, with an estimated block count per predicate."""
    sample_interval = max(1, block_rows // _SAMPLED_PER_BLOCK)
    blocks = [
        ceil(count_if(predicate) * sample_interval / block_rows)
        for predicate in predicates.values()
    ]
    block_counts_df = (
        df.where(xxhash64(salt) % sample_interval == 0)
        .groupBy("key")
        .agg(
            *[
                greatest(count, lit(1)).alias(name)
                for name, count in zip(predicates, blocks)
            ]
        )
    )
    return stage(block_counts_df.where(greatest(*predicates, lit(1)) > 1))


def _pack(
    record: np.dtype,
    cells: np.ndarray,
    blocks: np.ndarray,
    bundles: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack one record per (row, key) into bundles, salting keys in ``cells`` across ``blocks``."""
    skew_table = np.zeros(_SKEW_TABLE_CELLS, np.min_scalar_type(blocks.max(initial=0)))
    skew_table[cells] = blocks
    for table in _tables_to_pack(batches):
        keys = table["keys"].combine_chunks()
        row_idx, position = expand_ranges(
            np.zeros(len(keys), np.int64), keys.value_lengths().to_numpy()
        )
        base_records = np.zeros(len(keys), record)
        for name in table.drop_columns(["keys", "salt"]).column_names:
            base_records[name] = table[name].to_numpy()
        key = keys.flatten().to_numpy().copy()
        block_counts = skew_table[key & _SKEW_TABLE_CELLS - 1]
        is_split = block_counts > 0
        block = table["salt"].to_numpy()[row_idx[is_split]] % block_counts[is_split]
        key[is_split] ^= splitmix64(block.astype(np.uint64)).astype(np.int32)
        bundle = (splitmix64(key.astype(np.uint64)) % bundles).astype(
            np.min_scalar_type(bundles)
        )
        order = np.argsort(bundle, kind="stable")
        records = base_records.take(row_idx[order])
        for name, values in (("key", key), ("position", position), ("split", is_split)):
            records[name] = values[order]
        starts = np.flatnonzero(run_starts(bundle[order]))
        packed = pack_array(np.diff(starts, append=len(order)), records)
        yield pa.record_batch(
            {"bundle": bundle[order[starts]].astype(np.int64), "records": packed}
        )


def _tables_to_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows into tables bounded by total key count rather than row count."""
    buffer, num_buffered_keys = [], 0
    for batch in batches:
        lengths = batch["keys"].value_lengths().to_numpy()
        for row_slice in slices_by_size(lengths, _ROWS_PER_BATCH):
            buffer.append(batch[row_slice])
            num_buffered_keys += lengths[row_slice].sum()
            if num_buffered_keys >= _PACK_BATCH_SIZE:
                yield pa.Table.from_batches(buffer)
                buffer, num_buffered_keys = [], 0
    if num_buffered_keys:
        yield pa.Table.from_batches(buffer)


def _iter_complete_bundles(
    batches: Iterator[pa.RecordBatch], record: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the unpacked records of each bundle. Input rows must be sorted by bundle."""

    def iter_bundle_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            bundle = batch["bundle"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_starts(bundle)).tolist(), len(batch)]
            ):
                yield bundle[start], unpack_array(batch["records"][start:stop], record)[
                    1
                ]

    for _, chunks in groupby(iter_bundle_chunks(), itemgetter(0)):
        yield np.frombuffer(b"".join(records for _, records in chunks), record)


def _salted_key(salt: Column) -> Column:
    return col("key").bitwiseXOR(F.hash(salt))


def _compare_by_key(df: DataFrame, compare: Compare, schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches):
            for result in compare(
                {name: table[name].to_numpy() for name in table.column_names}
            ):
                yield pa.RecordBatch.from_pydict(result, schema)

    return (
        df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(compare_partition, schema_ddl)
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch key-sorted rows so that no key spans two tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            table = pa.Table.from_batches(buffer)
            keys = table["key"].to_numpy()
            if last_key_start := int(np.searchsorted(keys, keys[-1])):
                yield table[:last_key_start]
                buffer = table[last_key_start:].to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
