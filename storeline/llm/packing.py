"""Packing documents into training sequences of a fixed number of tokens.

Only lengths matter for the packing, and there are no more lengths than a
sequence has tokens. So the plan is made on the histogram of lengths: all patterns
of one, two or three lengths that fill a sequence exactly are listed, a
non-negative least-squares fit finds how often to repeat each so that they use up
the histogram, and the repeats, rounded down, become sequences. What rounding leaves
over is packed longest first, each piece where it fits best. The plan's size depends
on the number of patterns, not of documents; each piece of a document then finds its place from its length and its
number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.bpe import Tokenizer
from storeline.llm.tables import stored

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, block int, turn bigint"
_PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three of the lengths, largest first and filled up with 0, that add up to ``capacity``."""
    allowed = np.zeros(capacity + 1, bool)
    allowed[lengths] = True
    allowed[0] = True
    sizes = np.flatnonzero(allowed)
    found = []
    for a in sizes[3 * sizes >= capacity]:
        b = sizes[(sizes <= a) & (2 * sizes >= capacity - a) & (sizes <= capacity - a)]
        c = capacity - a - b
        found.append(np.stack((np.full(len(b), a), b, c), axis=1)[allowed[c]])
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, *, turns: int = 300) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares against the counts by length.

    Each turn multiplies all repeats by how much is wanted over how much is
    used, which never makes one negative.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    goal = wanted[patterns].sum(1)
    repeats = np.full(len(patterns), wanted.sum() / 3 / max(1, len(patterns)))
    for _ in range(turns if len(patterns) else 0):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(wanted))
        used[0] = 0
        repeats *= goal / np.maximum(used[patterns].sum(1), 1e-300)
    return repeats


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first, sequence, offset, number).

    ``counts[n]`` pieces have n tokens, and a sequence holds ``len(counts) - 1``.
    A row sends the pieces ``first`` to ``first + number - 1`` of a length to as many
    sequences from ``sequence`` on, each at ``offset``.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    given = np.zeros_like(left)
    rows, n_sequences = [], 0

    def place(length: int, sequence: int, offset: int, number: int) -> None:
        rows.append((length, given[length], sequence, offset, number))
        given[length] += number
        left[length] -= number

    patterns = full_patterns(np.flatnonzero(left), capacity)
    repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        pattern = [v for v in patterns[k].tolist() if v]
        number = min(int(repeats[k]), *(int(left[v]) // pattern.count(v) for v in pattern))
        if number > 0:
            offset = 0
            for length in pattern:
                place(length, n_sequences, offset, number)
                offset += length
            n_sequences += number

    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, number)
    for length in range(capacity, 0, -1):
        free = length
        while left[length] and free <= capacity:
            if not open_at[free]:
                free += 1
                continue
            first, size = open_at[free].pop()
            number = min(size, int(left[length]))
            place(length, first, capacity - free, number)
            if size > number:
                open_at[free].append((first + number, size - number))
            open_at[free - length].append((first, number))
            free = length if free - length >= length else free
        while left[length]:
            each = min(capacity // length, int(left[length]))
            number = int(left[length]) // each
            for i in range(each):
                place(length, n_sequences, i * length, number)
            open_at[capacity - each * length].append((n_sequences, number))
            n_sequences += number
    return np.array(rows, np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int) -> DataFrame:
    """The token ids of every text and ``end_id``, cut into pieces, each numbered within its task and length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        names = [c.split()[0] for c in _PIECES.split(", ")]
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
        for b in batches:
            rows = []
            for doc_id, ids in zip(b.column("doc_id").to_pylist(), tokenizer.encode_batch(b.column("text").to_pylist())):
                ids = np.append(ids, end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, z) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, k, a, z - a, zlib.crc32(ids[a:z].tobytes()), block, int(seen[z - a])))
                    seen[z - a] += 1
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names)

    return documents.select("doc_id", "text").mapInArrow(run, _PIECES)


def pack_documents(documents: DataFrame, tokenizer: Tokenizer, *, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack the tokens of all texts into few sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id``
    alone. Only a document longer than ``capacity`` is cut: its pieces are full but
    for the first. One row for each piece: doc_id, piece (from 0), start (tokens of
    the document before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), sequence_id, offset. Sequences have no gaps between pieces. Repeated
    rows are packed as often as they occur.
    """
    pieces = stored(token_pieces(documents, tokenizer, capacity, end_id))
    blocks = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    blocks = stored(blocks.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in blocks.groupBy("length").agg(F.sum("n")).collect():  # one row for each length
        counts[length] = n
    plan = plan_sequences(counts)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.concatenate(([0], np.cumsum(counts)))  # pieces of all shorter lengths
        first = base[plan[:, 0]] + plan[:, 1]
        for b in batches:
            number = base[b.column("length").to_numpy()] + b.column("number").to_numpy()
            line = np.searchsorted(first, number, side="right") - 1
            sequence = plan[line, 2] + number - first[line]
            yield pa.RecordBatch.from_arrays([*b.columns[:5], pa.array(sequence), pa.array(plan[line, 3])],
                                             [c.split()[0] for c in _PLACED.split(", ")])

    numbered = pieces.join(blocks.select("length", "block", "before"), ["length", "block"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("turn")).alias("number"))
    return numbered.mapInArrow(run, _PLACED)
