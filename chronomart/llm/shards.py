"""Run vectorised code over size-bounded shards of a table and checkpoint intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from chronomart.llm.arrays import slice_by_weight
from chronomart.sources.scratch import materialize_with_metrics

# Bytes of text a task processes at once. Intermediate arrays use tens of times as much memory.
SHARD_BYTES = 2 * 2**20

# Per-row overhead on top of the text size, so that shards of very short texts are also bounded.
ROW_BYTES = 128

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"

Columns = Sequence[np.ndarray | pa.Array | list]


def split_into_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of at most ``max_bytes`` of text. Oversized rows are not split."""
    pending, pending_weights = [], []
    for batch in batches:
        weights = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                weights += pc.binary_length(column).fill_null(0).to_numpy()
        batch, weights = pa.concat_batches([*pending, batch]), np.concatenate(
            [*pending_weights, weights]
        )
        if slices := list(slice_by_weight(weights, max_bytes)):
            yield from (batch[row_slice] for row_slice in slices[:-1])
            pending = [batch[slices[-1]]]
            pending_weights = [weights[slices[-1]]]
    yield from pending


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused memory when each task finishes.

    Batches are buffered off-heap, so their size is capped at about one shard unless the session
    already sets a limit.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, SHARD_BYTES)

    def run_and_release_memory(batches):
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_and_release_memory, schema)


def map_shards(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema_ddl: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each shard. It must yield batches of columns matching ``schema_ddl``."""
    schema = arrow_schema(schema_ddl)

    def process_partition(batches):
        for shard in split_into_shards(batches, shard_bytes):
            for columns in kernel(shard):
                yield to_record_batch(columns, schema)

    return map_batches(df, process_partition, schema_ddl)


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.Array], Columns],
    schema_ddl: str,
    carry: Sequence[str] = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the ``text`` column, computing the ``schema_ddl`` columns for each row.

    The columns in ``carry`` are passed through in the ``row`` struct, so their names cannot collide
    with the output columns. No shuffle is required.
    """
    schema = arrow_schema(schema_ddl)
    packed = docs.select(struct(*carry).alias("row"), col("text").cast("string"))
    passthrough_field = packed.schema["row"]
    # Avoid serialising the text twice when it is already a passthrough column.
    text_is_passthrough = ("text", StringType()) in (
        (x.name, x.dataType) for x in passthrough_field.dataType
    )

    def process_partition(batches):
        if text_is_passthrough:
            batches = (
                batch.append_column("text", batch["row"].field("text"))
                for batch in batches
            )
        for shard in split_into_shards(batches, shard_bytes):
            yield to_record_batch(kernel(shard["text"]), schema).add_column(
                0, "row", shard["row"]
            )

    output_schema = StructType([passthrough_field, *StructType.fromDDL(schema_ddl)])
    return map_batches(
        packed.select("row") if text_is_passthrough else packed,
        process_partition,
        output_schema,
    )


def unpack_passthrough_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct of a ``map_texts`` result into top-level columns."""
    return df.select("row.*", *df.columns[1:])


def checkpoint_with_count(df: DataFrame, bulky: bool = False) -> tuple[DataFrame, int]:
    """Write ``df`` to the shared checkpoint directory and return a scan of it and its row count.

    Its shuffle files are no longer needed after the write, so Spark is configured to clean them up
    immediately instead of at the next garbage collection. Set ``bulky`` for results about the size
    of the corpus to use stronger (zstd) compression.
    """
    conf = df.sparkSession.conf
    overrides = {_SHUFFLE_CLEANUP_CONF: "true"} | (
        {_PARQUET_CODEC_CONF: "zstd"} if bulky else {}
    )
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        checkpointed, metrics = materialize_with_metrics(df)
    return checkpointed, metrics["rows"]


def checkpoint_rows(df: DataFrame, bulky: bool = False) -> DataFrame:
    return checkpoint_with_count(df, bulky)[0]
