"""Pass text to NumPy code on the executors in size-bounded Arrow batches."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridetally.llm.arrays import lengths_to_offsets, slices_by_size

# Lower than Spark's 64 MiB default because each task holds several copies of a batch off-heap.
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DECODE_CHUNK_BYTES = 1 << 19
_CELLS_PER_ROW = 1 << 14


def encode_utf8(text_col: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes for transfer to Python, treating null as empty.

    Also sets the session's Arrow batch size to :data:`BATCH_BYTES` if it is not configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return coalesce(text_col, lit("")).cast("binary")


def decode_chunks(column: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Decode an :func:`encode_utf8` column in chunks, replacing invalid UTF-8 with U+FFFD."""
    for row_slice in slices_by_size(
        pc.binary_length(column).to_numpy(), DECODE_CHUNK_BYTES
    ):
        values = column[row_slice].to_numpy(zero_copy_only=False)
        yield row_slice, [value.decode(errors="replace") for value in values]


def list_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def pack_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    """Like :func:`list_array`, but pack each list as binary to avoid Spark's per-element cost."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_array(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and values of an array built by :func:`pack_array`."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return pc.binary_length(column).to_numpy() // values.itemsize, values


def map_text(
    map_fn: Callable[[list[str]], Sequence], schema_ddl: str, text_col: Column | str
) -> Column:
    """Map each text to a ``schema_ddl`` struct. ``map_fn`` must return one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def map_batch(column: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for _, texts in decode_chunks(column):
            results = zip(map_fn(texts), arrow_fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    return arrow_udf(map_batch, schema)(encode_utf8(text_col))


def aggregate_counts(
    docs_df: DataFrame, update_fn: Callable[[np.ndarray, list[str]], None], size: int
) -> np.ndarray:
    """Return an array of ``size`` counts, accumulated by ``update_fn`` over all document texts.

    Each task builds partial counts, which are then summed by index range on the executors.
    The sums are integers, so the result is independent of partitioning.
    """

    def encode_ranges(ranges: dict[int, np.ndarray]) -> pa.RecordBatch:
        downcast = [_downcast_counts(counts) for counts in ranges.values()]
        return pa.record_batch(
            {
                "start": pa.array(list(ranges), pa.int64()),
                "width": pa.array([counts.itemsize for counts in downcast], pa.int32()),
                "counts": pa.array(
                    [counts.tobytes() for counts in downcast], pa.binary()
                ),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size, np.int64)
        for batch in batches:
            for _, texts in decode_chunks(batch.column(0)):
                update_fn(acc, texts)
        ranges = {
            i: acc[i : i + _CELLS_PER_ROW] for i in range(0, size, _CELLS_PER_ROW)
        }
        yield encode_ranges(
            {start: counts for start, counts in ranges.items() if counts.any()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = defaultdict(int)
        for batch in batches:
            for start, counts in _decode_count_ranges(batch):
                ranges[start] += counts
        yield encode_ranges(ranges)

    schema = "start long, width int, counts binary"
    partial_df = docs_df.select(encode_utf8("text")).mapInArrow(count_partition, schema)
    merged_df = partial_df.repartition("start").mapInArrow(merge_counts, schema)
    totals = np.zeros(size, np.int64)
    for start, counts in _decode_count_ranges(merged_df.toArrow()):
        totals[start : start + len(counts)] = counts
    return totals


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest signed integer type that can hold them."""
    return counts.astype(np.min_scalar_type(min(counts.min(), ~counts.max())))


def _decode_count_ranges(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for start, width, counts in zip(*rows.columns):
        yield start.as_py(), np.frombuffer(
            counts.as_buffer(), f"i{width.as_py()}"
        ).astype(np.int64)
