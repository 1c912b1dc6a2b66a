"""Distribute per-file processing across executors."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of concurrent requests to a source, regardless of cluster size.
MAX_CONNECTIONS = 64


def flat_map_files(
    files_df: DataFrame,
    process_file: Callable[[dict], Iterable[dict]],
    schema: StructType,
    max_tasks: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Flat-map ``process_file`` over the rows of ``files_df``. Missing output fields are null."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for file in batch.to_pylist() for row in process_file(file)]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    num_partitions = min(
        max_tasks, files_df.sparkSession.sparkContext.defaultParallelism
    )
    return files_df.repartition(num_partitions).mapInArrow(process_partition, schema)
