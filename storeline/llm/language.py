"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier for each bit looks
at a text's hashed character n-grams and says how likely the bit is set; the
language whose codeword loses least against these answers wins. Because any two
codewords differ in several bits, one wrong classifier does not change the
result. Each bit's loss is weighted by how well its classifier knows the
language, measured on learning texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.tables import held_out, limit_batches, stored

UNKNOWN = "und"
BUCKETS = 1 << 14

_FOLD = np.full(256, 32, np.uint32)  # ASCII signs and digits count as word gaps
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the lower-cased text's 1- to 3-byte n-grams that hold a letter."""
    raw = _FOLD[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    raw = raw[(raw != 32) | np.concatenate(([True], raw[:-1] != 32))]
    pairs = raw[:-1] * np.uint32(257) + raw[1:]
    triples = pairs[:-1] * np.uint32(66_041) + raw[2:]
    grams = np.concatenate((raw[raw != 32], pairs, triples)) * np.uint32(2_654_435_761)
    return np.bincount(grams >> np.uint32(32 - 14), minlength=BUCKETS)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """An n x b matrix of +1 and -1 whose rows lie far apart.

    Up to five languages take every way of splitting them in two; more take the
    best of many random codes of 31 bits, or 7 for each binary digit of n. Codes of
    very many languages lie far apart by their length alone.
    """
    if n <= 5:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    draw, bits = np.random.default_rng(seed), max(31, 7 * n.bit_length())

    def nearest(code):
        likeness = code.astype(np.float32)
        return (bits - np.abs(likeness @ likeness.T - bits * 2 * np.eye(n, dtype=np.float32))).min()

    codes = [np.where(draw.random((n, bits)) < 0.5, 1, -1) for _ in range(200 if n <= 100 else 20 if n <= 2000 else 1)]
    if len(codes) == 1:
        return codes[0]
    return max((c for c in codes if (np.abs(c.sum(0)) < n).all()), key=nearest, default=codes[0])


@dataclass
class LanguageModel:
    """Languages, their codewords, bit classifiers and the trust in each (language, bit)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def bit_margins(self, counts: np.ndarray) -> np.ndarray:
        return np.clip(24 * (counts @ self.weights) / max(1, counts.sum()), -6, 6)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Probability-like score of each language from its weighted logistic loss."""
        loss = (self.trust * np.log1p(np.exp(-self.codes * margins))).sum(1)
        likely = np.exp(-(loss - loss.min()))
        return likely / likely.sum()

    def predict(self, text: str | None, ambiguous_below: float) -> tuple[str, float, bool]:
        """(language, score, ambiguous); ``und`` with score 0 for a text without a letter."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        likely = self.decode(self.bit_margins(ngram_counts(text)))
        best = int(likely.argmax())
        return self.languages[best], float(likely[best]), bool(likely[best] < ambiguous_below)


def _learning_rows(documents: DataFrame, folds: int, held: int) -> DataFrame:
    return documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                           & ~held_out(F.col("doc_id"), folds, held)).select("doc_id", "text", "lang")


def _gram_sums(rows: DataFrame, *, held: int = 256) -> DataFrame:
    """Per language and task one packed vector of n-gram counts (``held`` at a time), so little is shuffled."""
    def packed(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at.astype(np.int32)),
                                              pa.array(total[at])], ["lang", "gram", "n"])
        sums.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for text, lang in zip(b.column("text").to_pylist(), b.column("lang").to_pylist()):
                if has_letter(text):
                    counts = ngram_counts(text)
                    # a long text counts as one of a few hundred letters
                    sums[lang] = sums.get(lang, 0) + counts * (min(1.0, 1000 / counts.sum()))
                    if len(sums) > held:
                        yield from packed(sums)
        yield from packed(sums)

    return rows.mapInArrow(run, "lang string, gram int, n double").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _drawn(rows: DataFrame, max_rows: int, least: int) -> DataFrame:
    """About ``max_rows`` rows by a hash of the id, in equal parts for each language, but ``least`` of each or all it has."""
    counts = stored(rows.groupBy("lang").count())
    share = max(least, max_rows // max(1, counts.count()))
    rates = counts.select("lang", F.ceil(F.least(F.lit(1.0), share / F.col("count")) * (1 << 40)).alias("below"))
    return stored(rows.join(rates, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("below")).drop("below"))


def _log_odds(sums: DataFrame, languages: list[str], codes: np.ndarray) -> np.ndarray:
    """For each n-gram and bit, how much likelier the n-gram is in languages whose codeword has the bit.

    Spark adds up the languages' shares, so only ``BUCKETS`` rows of one number
    for each bit come to the driver.
    """
    totals = dict(sums.groupBy("lang").agg(F.sum("n")).collect())
    size = np.array([totals[lang] + 0.5 * BUCKETS for lang in languages])
    chosen = codes > 0
    # an Arrow table needs no further Python workers on the executors, rows would
    parts = sums.sparkSession.createDataFrame(pa.table({"lang": languages, "size": size, "bits": chosen.astype(float).tolist()}))
    share = F.col("n") / F.col("size")
    found = (sums.join(parts, "lang").groupBy("gram")
             .agg(F.sum(share).alias("all"), F.array(*[F.sum(share * F.col("bits")[i]) for i in range(codes.shape[1])]).alias("set")))
    every, with_bit = np.full(BUCKETS, (0.5 / size).sum()), np.tile((0.5 / size) @ chosen, (BUCKETS, 1))
    for gram, all_, set_ in found.collect():
        every[gram] += all_
        with_bit[gram] += set_
    n_set = chosen.sum(0)
    split = (n_set > 0) & (n_set < len(languages))
    odds = np.zeros((BUCKETS, codes.shape[1]))
    odds[:, split] = (np.log(with_bit[:, split] / n_set[split])
                      - np.log((every[:, None] - with_bit[:, split]) / (len(languages) - n_set[split])))
    return odds


def train_language_model(documents: DataFrame, *, folds: int = 4, held: int = 2, max_rows: int = 20_000,
                         min_rows: int = 50) -> LanguageModel:
    """Learn every value of lang from text and lang of documents outside the held-out fold.

    About ``max_rows`` documents are drawn by a hash of the id, in equal parts
    for each language; of a language at least ``min_rows``, or all that there are.
    """
    limit_batches(documents.sparkSession)
    drawn = _drawn(_learning_rows(documents, folds, held), max_rows, min_rows)
    sums = stored(_gram_sums(drawn))
    languages = sorted(r[0] for r in sums.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)), np.empty((0, 0)))
    codes = codewords(len(languages))
    model = LanguageModel(languages, codes, _log_odds(sums, languages, codes), np.ones(codes.shape))
    model.trust = _bit_trust(drawn, model)
    return model


def _bit_trust(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """For each language and bit, how often that bit's classifier is right, rows scaled to sum to the bits."""
    known = {lang: i for i, lang in enumerate(model.languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, seen = np.zeros(model.codes.shape), np.zeros(len(known))
        for b in batches:
            for text, lang in zip(b.column("text").to_pylist(), b.column("lang").to_pylist()):
                if lang in known and has_letter(text):
                    right[known[lang]] += model.codes[known[lang]] * model.bit_margins(ngram_counts(text)) > 0
                    seen[known[lang]] += 1
        met = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(list(right[met]), pa.list_(pa.float64())),
                                          pa.array(seen[met])], ["lang", "right", "seen"])

    total = np.zeros(model.codes.shape)
    seen = np.ones(len(known))
    bits = range(model.codes.shape[1])
    sums = (rows.mapInArrow(run, "lang int, right array<double>, seen double").groupBy("lang")
            .agg(F.array(*[F.sum(F.col("right")[i]) for i in bits]).alias("right"), F.sum("seen").alias("seen")))
    for row in sums.collect():
        total[row["lang"]], seen[row["lang"]] = row["right"], row["seen"] + 1
    trust = (total + 0.5) / seen[:, None]
    return trust * trust.shape[1] / trust.sum(1, keepdims=True)


def with_language(documents: DataFrame, model: LanguageModel, *, ambiguous_below: float = 0.6) -> DataFrame:
    """Add ``language``: a struct of lang_pred, score and ambiguous, from the whole text alone.

    A null text and a text without a letter get ``und`` and score 0; so does
    every text if no language could be learned.
    """
    kind = "struct<lang_pred:string, score:double, ambiguous:boolean>"

    def run(texts: pa.Array) -> pa.Array:
        found = [model.predict(t, ambiguous_below) for t in texts.to_pylist()]
        return pa.array([dict(zip(("lang_pred", "score", "ambiguous"), f)) for f in found], pa.struct(
            [("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    limit_batches(documents.sparkSession)
    return documents.withColumn("language", F.arrow_udf(run, kind)("text"))


def identify_languages(documents: DataFrame, model: LanguageModel, *, folds: int = 4, held: int = 2,
                       ambiguous_below: float = 0.6) -> DataFrame:
    """doc_id, held_out, lang_pred, score, ambiguous for every document; a row without a doc_id is marked held out."""
    rows = documents.select("doc_id", held_out(F.col("doc_id"), folds, held).alias("held_out"), "text")
    return with_language(rows, model, ambiguous_below=ambiguous_below).select("doc_id", "held_out", "language.*")
