"""N-gram Jaccard join: all documents whose word-shingle sets are similar enough.

Two sets of similarity 0.75 differ in at most a third of the smaller one's
shingles. So if the domain of shingles is cut into parts, at most that many
parts differ, and of any larger number of filled parts one holds exactly the
same shingles in both sets. Each set therefore emits one signature for each of
that many parts (the one-part subsets that a common part must be among), and
similar sets always share a signature. Parts depend on a band of set sizes; a
set near the upper end of its band also signs for the next.

Shingles that very many documents share would bring together documents with
nothing else in common, so parts are first filled with the other shingles only.
Sets without enough other shingles sign once more with finer parts and, at
last, with all shingles. Which shingles count as frequent changes the work,
never the result.

Candidates are not all pairs behind a signature. Every signature's documents are
compared with their smallest id; documents that end up in one component need no
further comparison, and only across components are the rest compared. Short
digests of the sets rule out nearly all pairs that are not similar, so few whole
texts travel to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.components import connected_components
from storeline.llm.tables import id_set, limit_batches, stored
from storeline.llm.words import mix, shingle_hashes

_BAND = 3.0  # ratio of the largest to the smallest set size of a band
_FILL = 2.4  # shingles per part of the largest sets of a band
_SKETCH = 256
_BLOCK = 1024


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Signatures of a set, of which any set of similarity 0.75 or more shares at least one."""
    size = len(shingles)
    needed = size // 3 + 1  # one more than the parts in which a similar set can differ
    rare = shingles
    if len(frequent):
        rare = shingles[frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] != shingles]
    band = int(np.floor(np.log(size) / np.log(_BAND) + 1e-9))
    found = []
    for b in (band, band + 1) if 4 * size >= 3 * _BAND ** (band + 1) else (band,):
        for turn in range(64):
            domain, finer = (rare, 8 ** turn) if turn < 2 else (shingles, 2 ** (turn - 2))
            h = mix(domain ^ np.uint64(turn * 1_000_003 + 17))
            part = h % np.uint64(max(1, int(_BAND ** (b + 1) / _FILL * finer)))
            order = np.argsort(part)
            starts = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1))
            if len(starts):
                found.append(mix(np.add.reduceat(h[order], starts)[:needed] + np.uint64(b * 7_919 + turn)))
            if len(starts) >= needed:
                break
    return np.unique(np.concatenate(found))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Shingles counted in 256 parts: the differences between two sketches never exceed those of the sets."""
    return np.minimum(np.bincount((shingles >> np.uint64(40)).astype(np.int64) % _SKETCH, minlength=_SKETCH), 255).astype(np.uint8)


def may_link(n: np.ndarray, m: int, sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """False where sizes or sketches prove that sets are not similar."""
    differ = np.abs(sketches.astype(np.int16) - other.astype(np.int16)).sum(1)
    return (4 * np.minimum(n, m) >= 3 * np.maximum(n, m)) & (7 * differ <= n + m)


def parities(shingles: np.ndarray) -> bytes:
    """A digest of the set: for 4 to 8 parts a shingle, one bit that says whether the part holds an odd number of them."""
    parts = 1 << max(3, (4 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A number of shingles that are in only one of two sets, by their digests; there may be more, never fewer."""
    a, b = (np.frombuffer(v, np.uint8) for v in sorted((x, y), key=len))
    while len(b) > len(a):  # fold the finer parts
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _frequent_shingles(documents: DataFrame, width: int, *, sample: int = 16_000, seen: int = 4, limit: int = 500_000) -> np.ndarray:
    """Shingles found in at least ``seen`` of about ``sample`` documents drawn by hash (``limit`` at most)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text in b.column("text").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(shingle_hashes(text, width).view(np.int64))], ["shingle"])

    n = documents.count()
    drawn = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(1.0, sample / max(1, n)) * (1 << 20))
    counts = drawn.select("text").mapInArrow(run, "shingle bigint").groupBy("shingle").count().where(F.col("count") >= seen)
    found = counts.orderBy(F.desc("count"), "shingle").limit(limit).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _signed(documents: DataFrame, width: int, frequent: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, digest of the set, signatures, sketch, parities.

    Of equal sets in one task only the first has the last three.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        for b in batches:
            sizes, digests, signed, sketches, bits = [], [], [], [], []
            for i, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                s = shingle_hashes(text, width)
                digest = np.array([s.sum(), mix(s ^ np.uint64(99)).sum()], np.uint64).tobytes() if len(s) else None
                new = digest is not None and i is not None and digest not in known
                if new:
                    known.add(digest)
                sizes.append(len(s))
                digests.append(digest)
                signed.append(signatures(s, frequent).view(np.int64) if new else None)
                sketches.append(sketch(s).tobytes() if new else None)
                bits.append(parities(s) if new else None)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signed, pa.list_(pa.int64())), pa.array(sketches, pa.binary()), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signatures", "sketch", "parities"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, digest binary, signatures array<bigint>, sketch binary, parities binary")


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with the column's values of both documents as x and y."""
    ids = id_set(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    values = table.select("doc_id", column).join(ids, "doc_id", "left_semi")
    return (pairs.join(values.select(F.col("doc_id").alias("b"), F.col(column).alias("y")), "b")
            .join(values.select(F.col("doc_id").alias("a"), F.col(column).alias("x")), "a").select("a", "b", "x", "y"))


def _close(signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) without those whose digests prove that the sets are not similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            both = zip(b.column("x").to_pylist(), b.column("y").to_pylist())
            keep = [7 * least_difference(x["parities"], y["parities"]) <= x["n_shingles"] + y["n_shingles"] for x, y in both]
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    about = signed.where("parities is not null").select("doc_id", F.struct("n_shingles", "parities").alias("about"))
    return stored(_with_both(pairs, about, "about").mapInArrow(run, "a bigint, b bigint").distinct())


def _similar(documents: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar, checked on the whole sets.

    The texts travel to the pairs, since they compress well and shingles do not.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x = None, None
        for b in batches:
            keep = []
            for i, text, other in zip(*(b.column(c).to_pylist() for c in ("a", "x", "y"))):
                if x is None or (i, text) != last:
                    last, x = (i, text), shingle_hashes(text, width)
                y = shingle_hashes(other, width)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(_with_both(pairs, documents, "text").mapInArrow(check, "a bigint, b bigint"))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches, also across batches."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        if not b.num_rows:
            continue
        columns = [b.column(k).to_numpy() for k in keys]
        edges = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        if held and any(held[-1].column(k)[-1].as_py() != b.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for a, z in zip([0, *edges], [*edges, b.num_rows]):
            held.append(b.slice(a, z - a))
            if z < b.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _across(family: DataFrame, components: DataFrame) -> DataFrame:
    """Possible pairs within a family whose documents are still in different components.

    Only documents outside the component of the family's head are compared,
    each with all others. Large families are cut into blocks, a pair of blocks
    at a time, so no task holds a whole family.
    """
    placed = family.join(components, family["doc_id"] == components["id"], "left").select(
        "head", "doc_id", "n", "sketch", F.coalesce("component", "doc_id").alias("component"))
    heads = placed.where("head = doc_id").select("head", F.col("component").alias("own"))
    placed = placed.join(heads, "head").withColumn("out", F.col("component") != F.col("own"))
    sizes = placed.groupBy("head").agg(
        F.ceil(F.count("*") / _BLOCK).cast("int").alias("n_all"),
        F.ceil(F.count_if("out") / _BLOCK).cast("int").alias("n_out")).where("n_out > 0")
    placed = stored(placed.join(sizes, "head").drop("own"))

    def blocks(side: str, own: str, other: str) -> DataFrame:
        return placed.where("out" if side == "o" else "true").select(
            "head", F.pmod(F.hash("doc_id"), F.col(own)).alias(side),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("a" if side == "o" else "o"),
            F.lit(side == "o").alias("asks"), "doc_id", "n", "sketch", "component", "out")

    keys = ["head", "o", "a"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            asks, out = (group.column(c).to_numpy() for c in ("asks", "out"))
            ids, n, part = (group.column(c).to_numpy() for c in ("doc_id", "n", "component"))
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, _SKETCH)
            head, others, found = group.column("head")[0].as_py(), np.flatnonzero(~asks), []
            for i in np.flatnonzero(asks):
                # each pair once; the head has been compared with everyone
                near = others[(part[others] != part[i]) & (ids[others] != head) & (~out[others] | (ids[others] > ids[i]))
                              & (4 * np.minimum(n[others], n[i]) >= 3 * np.maximum(n[others], n[i]))]
                near = near[may_link(n[near], n[i], sketches[near], sketches[i])]
                found.append((np.full(len(near), ids[i]), ids[near]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])

    sides = blocks("o", "n_out", "n_all").unionByName(blocks("a", "n_all", "n_out"))
    pairs = sides.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a bigint, b bigint")
    return stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs (a, b) whose documents are in different components."""
    for side in ("a", "b"):
        pairs = pairs.join(components.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    return stored(pairs.where("coalesce(of_a, a) <> coalesce(of_b, b)").select("a", "b"))


def _possible(pairs: DataFrame) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = (np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint8).reshape(-1, _SKETCH) for c in ("x", "y"))
            n, m = b.column("n").to_numpy(), b.column("m").to_numpy()
            yield b.select(["a", "b"]).filter(pa.array(may_link(n, m, x, y)))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def similar_documents(documents: DataFrame, *, width: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id for every document.

    Words are cut at ASCII white space with A-Z lower-cased; a set holds the
    distinct runs of ``width`` words, or the whole sequence of a shorter text.
    Documents link where 100 * common >= ``percent`` * united shingles; a
    component is named by its smallest doc_id. Texts without a word link with
    nothing. Rows that share a doc_id share its component; a row without one
    keeps a null component. ``percent`` may be 75 or more.
    """
    if percent < 75:
        raise ValueError("signatures are made for a similarity of 75 percent or more")
    limit_batches(documents.sparkSession)
    signed = stored(_signed(documents, width, _frequent_shingles(documents, width)))
    chosen = signed.where("sketch is not null")
    sharing = chosen.select(F.explode("signatures").alias("signature"), "doc_id")
    star = (sharing.withColumn("head", F.min("doc_id").over(Window.partitionBy("signature")))
            .where("head <> doc_id").select("head", "doc_id").distinct())
    star = stored(star)
    about = chosen.groupBy("doc_id").agg(F.max_by(F.struct(F.col("n_shingles").alias("n"), "sketch"), "n_shingles").alias("s")).select("doc_id", "s.*")
    family = stored(star.union(star.select("head", F.col("head").alias("doc_id")).distinct()).join(about, "doc_id"))
    heads = family.where("head = doc_id").select("head", F.col("n").alias("m"), F.col("sketch").alias("y"))
    first = stored(_possible(family.where("head <> doc_id").join(heads, "head").select(
        F.col("head").alias("a"), F.col("doc_id").alias("b"), "n", "m", F.col("sketch").alias("x"), "y")))
    first = _close(chosen, first)
    # one head for each document first; then only heads that are still in another component
    one = stored(first.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    links = _similar(documents, one, width, percent)
    links = links.union(_similar(documents, _apart(first, connected_components(links)), width, percent))
    more = _similar(documents, _close(chosen, _across(family, connected_components(links))), width, percent)

    equal = signed.where("digest is not null and doc_id is not null").select("doc_id", "digest")
    same = equal.groupBy("digest").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    copies = equal.join(same, "digest").select(F.col("doc_id").alias("a"), "b")
    components = connected_components(links.union(more).union(copies))
    return (signed.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame, *, width: int = 5, percent: int = 75) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest doc_id stays.

    Rows that share a doc_id are copies too; the first by its values, written as
    JSON, stays. A row without a doc_id, or without a word, stays.
    """
    found = stored(similar_documents(documents, width=width, percent=percent).where("doc_id is not null"))
    repeated = id_set(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    gone = id_set(found.where("doc_id <> component_id").select("doc_id"))
    kept = documents.join(gone, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_anti")
    row = F.struct(*documents.columns)
    first = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.to_json(row)).alias("_row"))
             .select("_row.*"))
    return single.select(documents.columns).unionByName(first)
