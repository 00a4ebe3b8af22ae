"""Blocks of documents that ask the rest of the corpus about their keys.

Documents are packed into rows of a few megabytes.  Each block sends the
sorted set of its 64-bit keys to the partitions of the key space; there, equal
keys of all blocks meet and one answer per key goes back.  A key costs one entry per
block, however often it occurs, so no frequent key fills a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import saved
from gaugeflow.llm.words import slices, text_bytes

BLOCK_BYTES = 4_000_000
RANGE_BYTES = 48_000_000


def packed(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write(table)
    return sink.getvalue().to_pybytes()


def unpacked(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def squeeze(x: np.ndarray) -> bytes:
    return packed(pa.record_batch({"x": np.ascontiguousarray(x)}))


def spread_out(payload: bytes) -> np.ndarray:
    return unpacked(payload)["x"].to_numpy(zero_copy_only=False)


def to_blocks(docs: DataFrame, note: Callable[[pa.Array], bytes | None] = lambda text: None, size: int = BLOCK_BYTES) -> DataFrame:
    """Save ``doc_id`` and ``text`` as rows (block, n_bytes, payload, note) of about ``size`` bytes of text each.

    ``note`` works out, once, what later steps need to know of a block's texts.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", size):
                held = len(text_bytes(part["text"])[0])
                payload = packed(pa.RecordBatch.from_arrays([part["doc_id"], part["text"].cast(pa.large_string())], ["doc_id", "text"]))
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([held]), pa.array([payload], pa.binary()),
                                                  pa.array([note(part["text"])], pa.binary())], ["block", "n_bytes", "payload", "note"])
                block += 1

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return saved(rows.mapInArrow(pack, "block long, n_bytes long, payload binary, note binary"), "blocks")


def key_ranges(blocks: DataFrame, bytes_per_text_byte: float) -> int:
    """How many parts of the key space keep each part's keys within a task's memory (a power of two)."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return 1 << int(np.ceil(np.log2(max(16.0, total * bytes_per_text_byte / RANGE_BYTES))))


def cut_by_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Positions at which sorted 64-bit keys pass from one of ``ranges`` (a power of two) equal ranges to the next."""
    shift = np.uint64(64 - (ranges.bit_length() - 1))
    return np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) << shift)


def one_by_one(blocks: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply ``work`` to every row of ``blocks``, a pandas row that gives a DataFrame.

    A scan hands Python thousands of rows at once, hundreds of megabytes for
    whole blocks; a group is handed over alone.  Rows that come from a join by
    ``block`` already lie as the groups need them, so no shuffle is added.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([work(row) for row in group.itertuples(index=False)])

    return blocks.groupBy("block").applyInPandas(run, schema)


def replies(blocks: DataFrame, send: Callable, answer: Callable, joined: bool = False) -> DataFrame:
    """Question and answer between blocks and key ranges: (block, part, reply).

    ``send(row)`` gets a pandas row of ``blocks`` and yields (range, payload).
    ``answer(range, payloads)`` gets all payloads of one range and yields one
    reply per payload; a further one belongs to no block and gets block -1.
    Blocks that come from a join by ``block`` (``joined``) are sent :func:`one_by_one`.
    """

    def question(row) -> pd.DataFrame:
        out = list(send(row))
        return pd.DataFrame({"part": [x[0] for x in out], "block": row.block, "payload": [x[1] for x in out]})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield question(row)

    def reply(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block", kind="stable")
        out = list(answer(int(key[0]), list(group["payload"])))
        return pd.DataFrame({"block": [*group["block"], -1][:len(out)], "part": int(key[0]), "reply": out})

    schema = "part int, block long, payload binary"
    asked = one_by_one(blocks, question, schema) if joined else blocks.mapInPandas(ask, schema)
    return asked.groupBy("part").applyInPandas(reply, "block long, part int, reply binary")


def gathered(replies: DataFrame) -> DataFrame:
    """(block, answers): the replies to each block, by range."""
    return replies.where("block >= 0").groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("part", "reply"))).alias("answers"))
