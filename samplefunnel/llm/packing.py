"""Documents packed into token sequences of a fixed length, with little left empty.

Hierarchical best-fit packing: every task packs its own pieces best-fit, largest
first, and lets go of bins that are nearly full. The others, each now one item
with its pieces inside, meet in fewer tasks and are packed again, until they fit
one task or no longer get fewer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplefunnel.session import cut_lineage

from .word_bpe import tokenizer

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
PLACE = "bin long, offset long, length long, full boolean"


def pieces_column(text: Column, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> Column:
    """Each text's ids with ``end_id`` after them, in pieces of ``capacity`` ids; the last may be shorter.

    A null or empty text is one piece with the end id alone.
    """
    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, end, size = tokenizer(vocabulary), end_id.to_bytes(4, "little"), 4 * capacity
        for texts in batches:
            rows = []
            for text in texts:
                ids = words.ids(text) + end
                rows.append([{"piece": i, "start": at // 4, "length": min(size, len(ids) - at) // 4,
                              "ids_crc32": zlib.crc32(ids[at:at + size])} for i, at in enumerate(range(0, len(ids), size))])
            yield pd.Series(rows, dtype="object")

    return pieces(text)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For items in order, the number of the bin each goes to and its offset there.

    An item goes to the open bin it fills best. Open bins are stacked by the room
    left in them, and a bit mask tells which rooms exist.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, n_bins = 0, 0
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        larger = mask >> size
        if larger:
            room = size + (larger & -larger).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                mask ^= 1 << room
        else:
            room, chosen = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > size:
            rooms[room - size].append(chosen)
            mask |= 1 << (room - size)
    return bins, offsets


def _repack(rows: pd.DataFrame, capacity: int, nearly_full: int) -> pd.DataFrame:
    """Pack the bins in ``rows`` (one row for each piece in them) into fewer."""
    used = rows.groupby("bin")["length"].sum()
    used = used.reset_index(name="used").sort_values(["used", "bin"], ascending=[False, True], ignore_index=True)
    bins, shifts = best_fit(used["used"].to_numpy(), capacity)
    first = pd.Series(bins).drop_duplicates()  # a bin keeps the number of its first item
    names = np.empty(len(first), np.int64)
    names[first.to_numpy()] = used["bin"].to_numpy()[first.index]
    filled = np.bincount(bins, used["used"], len(first))
    at = pd.Index(used["bin"]).get_indexer(rows["bin"])
    return rows.assign(offset=rows["offset"].to_numpy() + shifts[at], bin=names[bins[at]],
                       full=filled[bins[at]] >= nearly_full)


def pack(pieces: DataFrame, capacity: int = 4096, slack: int = 4, pieces_at_once: int = 250_000,
         merged: int = 8) -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``capacity``.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; its others are kept,
    and ``sequence_id`` and ``offset`` (gapless from 0 in each sequence) are added.
    Bins with at most ``slack`` free places count as nearly full. A task holds about
    ``pieces_at_once`` pieces; each round has ``merged`` times fewer tasks.
    """
    kept = [F.struct(*(F.col(c) for c in pieces.columns)).alias("row"), F.col("length").cast("long").alias("length")]
    fields = pieces.select(*kept[:1]).schema[0].dataType.simpleString()
    nearly_full = capacity - slack

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, done, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            batch["bin"] = (task << 36) + done + np.arange(len(batch))
            batch["offset"] = 0
            done += len(batch)
            held.append(batch)
            size += len(batch)
            if size >= pieces_at_once:
                yield _repack(pd.concat(held, ignore_index=True), capacity, nearly_full)
                held, size = [], 0
        if held:
            yield _repack(pd.concat(held, ignore_index=True), capacity, nearly_full)

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held and sum(map(len, held)):
            yield _repack(pd.concat(held, ignore_index=True), capacity, nearly_full)

    layout = f"row {fields}, {PLACE}"
    state = cut_lineage(pieces.select(*kept).mapInPandas(local, layout))
    finished = state.where("full")
    rest, tasks = state.where("not full"), state.rdd.getNumPartitions()
    while True:
        left = rest.count()
        fewer = max(-(-tasks // merged), -(-left // pieces_at_once), 1)
        if left == 0 or fewer >= tasks:
            break
        tasks = fewer
        state = cut_lineage(rest.repartition(tasks, "bin").mapInPandas(again, layout))
        finished, rest = finished.unionByName(state.where("full")), state.where("not full")
    return finished.unionByName(rest).select("row.*", F.col("bin").alias("sequence_id"), "offset")
