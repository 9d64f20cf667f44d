"""Collocations: phrases whose words appear together more than their parts would suggest.

Phrases are counted by dynamic itemset counting. The corpus is dealt into a few
shards that are read in turn, over and over. Words are counted from the start. A
longer phrase comes into play as soon as both phrases that are one word shorter have
proved frequent, in the middle of the cycle, and is counted until every shard has
been read once since. So all lengths are counted side by side, and hardly more
phrases are counted than are frequent.

A phrase that occurs n times in all has at least n / shards occurrences in one of
the shards, so that is when it has proved frequent. Which phrases have, is noted by
hash in a table of fixed size, with the turn from which longer ones may build on
them. Phrases that meet in one place of the table share the turn: they cost extra
counting, but every count is of one whole cycle and exact.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.tables import stored
from storeline.llm.words import lower, mix, single_spaced, span_hashes, stretches, text_groups, word_spans
from storeline.session import checkpoint_root

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAK.copy()
_APART[[0x20, 0x09]] = True
_COUNTED = "lang string, phrase string, slot bigint, number bigint"


def _active_phrases(texts: list[bytes], lang: np.ndarray, since: np.ndarray, turn: int,
                    shards: int) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For each length: text number, phrase, slot and number of the distinct phrases now being counted.

    ``since[k - 1]`` holds, by slot, the turn from which phrases of k words count as frequent, 0 for never.
    """
    raw = lower(np.frombuffer(b"\n".join(texts) + b"\n", np.uint8))
    start, end = word_spans(raw, _APART)
    if not len(start):
        return
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    joined, at = single_spaced(raw, start, end)
    size = end - start
    n_breaks = np.concatenate(([0], np.cumsum(_BREAK[raw])))
    next_joins = n_breaks[start[1:]] == n_breaks[end[:-1]]  # no punctuation before the next word
    words = span_hashes(raw, start, end)
    h, whole = mix(words ^ lang[text]), np.ones(len(words), bool)
    n_slots = since.shape[1]
    for k in range(1, len(since) + 2):
        if k == 1:
            on = whole if turn < shards else ~whole
        else:
            slot = (h % np.uint64(n_slots)).astype(np.int64)
            first, rest = since[k - 2][slot[:-1]], since[k - 2][slot[1:]]
            h = mix(h[:-1] * np.uint64(0xBF58476D1CE4E5B9) + words[k - 1:])
            whole = whole[:-1] & next_joins[k - 2:]
            on = whole & (first > 0) & (rest > 0) & (turn < np.maximum(first, rest).astype(np.int64) + shards)
        place = np.flatnonzero(on)
        if len(place):
            found, one, number = np.unique(h[place], return_index=True, return_counts=True)
            one = place[one]
            spelled, begin = stretches(joined, at[one], at[one + k - 1] + size[one + k - 1])
            offsets = np.append(begin, len(spelled)).astype(np.int32)
            phrases = pa.StringArray.from_buffers(len(one), pa.py_buffer(offsets), pa.py_buffer(spelled))
            yield text[one], phrases, (found % np.uint64(n_slots)).astype(np.int64) + (1 + (k - 1) * n_slots), number
        if len(h) < 2:
            break


def _count(shard: DataFrame, since: np.ndarray, turn: int, shards: int) -> DataFrame:
    """A written table of how often each active phrase occurs in a shard."""
    known, shape = shard.sparkSession.sparkContext.broadcast(zlib.compress(since, 1)), since.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(known.value), np.uint8).reshape(shape)
        for b in batches:
            langs, done = b.column("lang"), 0
            codes = span_hashes(*_ends(langs.cast(pa.binary()).to_pylist()))
            for texts in text_groups(b.column("text").cast(pa.binary()).to_pylist()):
                for text, phrases, slot, number in _active_phrases(texts, codes[done:], table, turn, shards):
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(text + done)), phrases, pa.array(slot), pa.array(number)],
                        ["lang", "phrase", "slot", "number"])
                done += len(texts)

    counted = shard.select("lang", "text").mapInArrow(run, _COUNTED)
    counted = stored(counted.groupBy("lang", "phrase").agg(F.max("slot").alias("slot"), F.sum("number").alias("number")))
    known.destroy()
    return counted


def _ends(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The items laid end to end, each with a closing byte, and where each starts and ends."""
    end = np.cumsum([len(i) + 1 for i in items], dtype=np.int64)
    return np.frombuffer(b"\n".join(items) + b"\n", np.uint8), np.concatenate(([0], end))[:len(items)], end


def count_phrases(documents: DataFrame, *, min_count: int = 30, longest: int = 4, shards: int = 2,
                  slots: int = 1 << 23) -> list[DataFrame]:
    """Counts of words and phrases by language: tables of lang, phrase, slot, number, one for each turn.

    Together they hold every word, and every phrase of up to ``longest`` words that
    occurs ``min_count`` times, with its exact number; rarer phrases may be missing or
    there. Phrases of k words have slots from 1 + (k - 1) * ``slots`` on.
    """
    spark = documents.sparkSession
    path = f"{checkpoint_root(spark)}/shards-{uuid.uuid4().hex}"
    dealt = documents.where("text is not null").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"))
    dealt.write.partitionBy("shard").parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    since = np.zeros((longest - 1, slots), np.uint8)
    tables, turn, latest = [], 0, 0
    while turn < latest + shards:
        tables.append(_count(dealt.where(F.col("shard") == turn % shards), since, turn, shards))
        turn += 1
        frequent = tables[-1].where((F.col("number") * shards >= min_count) & (F.col("slot") <= since.size))
        for first, bits in frequent.groupBy(F.expr("bitmap_bucket_number(slot) - 1")).agg(
                F.expr("bitmap_construct_agg(bitmap_bit_position(slot))")).toLocalIterator():  # a bit for each slot
            part = since.reshape(-1)[first * 8 * len(bits):][:8 * len(bits)]
            new = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")[:len(part)].astype(bool) & (part == 0)
            if new.any():
                part[new], latest = turn, turn
    return tables


def find_collocations(documents: DataFrame, *, min_count: int = 30, top: int = 2000, longest: int = 4,
                      shards: int = 2) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are parted by spaces and tabs, with A-Z lower-cased; phrases do not reach
    across line ends and ``.,;:!?``. A phrase of two to ``longest`` words that occurs
    a >= ``min_count`` times is cut in two where it holds together least: l and r are the
    counts of the two parts, n is the number of words of the language, and the score is
    2,000,000 * a / (l + r), rounded down. A phrase goes if a longer one that
    contains it occurs at least 80% as often. Ties go to the more frequent
    phrase, then to byte order. A null language counts as ``und``; null and empty texts
    have no words. Repeated rows count as often as they occur.
    """
    slots = 1 << 23
    tables = count_phrases(documents, min_count=min_count, longest=longest, shards=shards, slots=slots)
    counted = reduce(DataFrame.unionAll, tables)
    n_words = counted.where(F.col("slot") <= slots).groupBy("lang").agg(F.sum("number").alias("n"))
    frequent = stored(counted.groupBy("lang", "phrase").agg(F.sum("number").alias("a")).where(F.col("a") >= min_count))
    phrases = frequent.where("contains(phrase, ' ')").withColumn("w", F.split("phrase", " "))

    cuts = phrases.select("lang", "phrase", "a", F.expr("explode(sequence(1, size(w) - 1))").alias("k"), "w").select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("rest"))
    part = frequent.withColumnRenamed("phrase", "part")
    halves = (cuts.join(part.select("lang", F.col("part").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(part.select("lang", F.col("part").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]))
    exact = "cast({} as decimal(20,0))".format
    scored = halves.withColumn("score", F.expr(f"2000000 * {exact('a')} div ({exact('l')} + {exact('r')})"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size(w) > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(w) - 1), m -> transform(sequence(1, size(w) - m + 1), i -> array_join(slice(w, i, m), ' '))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * {exact('longer')} < 80 * {exact('a')}")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(n_words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
