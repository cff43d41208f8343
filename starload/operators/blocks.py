"""Wide rows that travel between tasks as sorted, compressed blocks of columns.

Rows of one block lie next to each other in the wanted order, so their values are alike
and a block takes a fraction of what its rows would take one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Rows that a task sorts at a time, and the most rows of a block.
SORTED_ROWS = 400_000
BLOCK_ROWS = 20_000
# Rows of a task that receives blocks: about the first number at most, fewer while cores are idle.
TASK_ROWS = 1_000_000
SMALL_TASK_ROWS = 50_000
# One key in so many is looked at to count the rows and to cut them into ranges.
ROWS_PER_SAMPLED_KEY = 1_000


def range_cuts(df: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Keys that cut ``df`` into ranges of about equal numbers of rows, one range for each task.

    The cuts come from a sample of the keys, so they decide how even the ranges are, not which rows there are.
    """
    sample = df.select(*keys).sample(1 / ROWS_PER_SAMPLED_KEY, seed=1).toArrow()
    rows = sample.num_rows * ROWS_PER_SAMPLED_KEY
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-rows // TASK_ROWS), min(cores, rows // SMALL_TASK_ROWS))
    order = _sorted(sample, keys)
    return sample.take(order[[len(order) * i // tasks for i in range(1, tasks)]])


def _sorted(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Positions of the rows of ``table`` in ascending order of ``keys``, nulls first; equal rows keep their order."""
    return pc.sort_indices(table, sort_keys=[(k, "ascending") for k in keys],
                           null_placement="at_start").to_numpy()


def repartition_sorted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt over tasks by ranges of ``keys``, nulls first.

    Ranges hold about equal numbers of rows, however unevenly the keys are spread; rows with
    equal keys stay together. ``df`` is read twice, the first time for its keys alone.
    """
    cuts = range_cuts(df, keys)

    def blocks_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        own = table.select(list(keys))
        # Sorted among the rows, each cut ends the range of those before it.
        order = _sorted(pa.concat_tables([own, cuts.cast(own.schema)]), keys)
        is_row = order < len(own)
        ranges = np.cumsum(~is_row)[is_row]
        table = table.take(order[is_row])
        edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(ranges)]
        starts = [at for start, end in zip(edges, edges[1:]) for at in range(start, end, BLOCK_ROWS)]
        data = []
        for start, end in zip(starts, [*starts[1:], len(ranges)]):
            sink = pa.BufferOutputStream()
            # Many blocks are small, so each goes without what only large files gain from.
            pq.write_table(table.slice(start, end - start), sink, compression="zstd", write_statistics=False,
                           use_dictionary=False, store_schema=False)
            data.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(ranges[starts], pa.int32()), pa.array(data, pa.binary())],
                                          names=["_range", "_block"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= SORTED_ROWS:
                yield blocks_of(held)
                held, n = [], 0
        if held:
            yield blocks_of(held)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["_block"]:
                yield from pq.read_table(pa.BufferReader(block.as_buffer())).to_batches()

    return (df.mapInArrow(pack, "_range int, _block binary").repartitionById(cuts.num_rows + 1, "_range")
            .select("_block").mapInArrow(unpack, df.schema))
