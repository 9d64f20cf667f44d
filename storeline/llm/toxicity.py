"""Toxicity score: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are rates that mean the same in any language: how dense insults
are and how close they stand to a second-person address, capitals, punctuation,
and how often words are disguised (``1d10t``, ``i.d.i.o.t``). The insults are a
fixed list plus words and word stems that the labelled texts show to mark toxic
ones, so languages and slang that the list misses are covered too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.tables import held_out, labelled_texts, limit_batches, stored

#: Insults in the languages of the corpus.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "coward", "cretin", "crap", "degenerate", "disgusting", "dumb", "dumbass",
    "fool", "freak", "fuck", "fucking", "garbage", "hate", "idiot", "idiotic", "imbecile", "jerk", "liar", "loser",
    "moron", "pathetic", "pig", "scum", "scumbag", "shit", "slut", "stupid", "trash", "ugly", "vermin", "whore",
    "worthless",
    "abschaum", "arschloch", "dumm", "dummkopf", "depp", "hurensohn", "scheiße", "trottel", "versager", "wichser",
    "connard", "connasse", "crétin", "imbécile", "merde", "ordure", "salaud", "salope", "taré",
    "basura", "cabrón", "estúpido", "gilipollas", "idiota", "inútil", "mierda", "pendejo", "puta",
)
#: Forms of address to the reader.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "tu", "toi", "vous", "tú",
                 "usted", "eres", "te")
FEATURES = ("insult_share", "log_insults", "insults_near_you", "capitals", "punctuation", "disguised_insults",
            "mixed_words", "log_words")

_WINDOW = 40  # characters on either side of an insult in which an address counts as near
_YOU = re.compile(rf"\b(?:{'|'.join(SECOND_PERSON)})\b")
_MIXED = re.compile(rb"[A-Za-z][0-9@$*]+[A-Za-z]")
_PLAIN = bytes.maketrans(b"013457@$!", b"oieastasi")
_UPPER, _SIGNS = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = True
_SIGNS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def _alternatives(words: set[str]) -> str:
    """A pattern for any of the words, branching letter by letter so that few branches are tried."""
    if "" in words:
        return ""  # the shortest stem decides
    starts = {w[0]: {v[1:] for v in words if v[0] == w[0]} for w in sorted(words)}
    branches = [re.escape(c) + _alternatives(rest) for c, rest in starts.items()]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def insult_pattern(stems: tuple[str, ...]) -> re.Pattern:
    """Matches words that start with one of the stems; a stem ending in a space must be the whole word."""
    whole = {w[:-1] for w in stems if w.endswith(" ")}
    parts = [_alternatives({w for w in stems if not w.endswith(" ")}), rf"{_alternatives(whole)}s?\b" if whole else ""]
    return re.compile(rf"\b(?:{'|'.join(p for p in parts if p)})")


def text_features(text: str | None, insults: re.Pattern) -> list[float]:
    """The values of ``FEATURES`` over the whole text; zeros for an empty or null text."""
    lower = (text or "").lower()
    raw = (text or "").encode("utf-8", "replace")
    n_words = lower.count(" ") + lower.count("\n") + 1
    if not raw:
        return [0.0] * len(FEATURES)
    found = [m.span() for m in insults.finditer(lower)]
    near = sum(bool(_YOU.search(lower, max(0, a - _WINDOW), b + _WINDOW)) for a, b in found)
    plain = raw.lower().translate(_PLAIN, b"*._-~").decode("utf-8", "replace")
    disguised = max(0, sum(1 for _ in insults.finditer(plain)) - len(found))
    codes = np.frombuffer(raw, np.uint8)
    return [100 * len(found) / n_words, np.log1p(len(found)), np.log1p(near), _UPPER[codes].mean(),
            _SIGNS[codes].mean(), np.log1p(disguised), len(_MIXED.findall(raw)) / n_words, np.log1p(n_words)]


def _with_features(rows: DataFrame, words: tuple[str, ...], text: str = "text") -> DataFrame:
    """Add the features of the text column, measured in the tasks one text at a time."""
    def run(texts: pa.Array) -> pa.Array:
        insults = insult_pattern(words)
        return pa.array([text_features(t.as_py(), insults) for t in texts], pa.list_(pa.float64()))

    return rows.withColumn("features", array_to_vector(F.arrow_udf(run, "array<double>")(text)))


def learned_insults(texts: DataFrame, *, min_rows: int = 5, min_share: float = 0.005, min_odds: float = 20.0) -> tuple[str, ...]:
    """Word stems that mark toxic texts: in ``min_share`` of them and ``min_odds`` times rarer in the others.

    Stems have 3 to 10 letters. Of stems that extend one another the most
    telling is kept. Equal texts count once, lest one much copied text lend its
    words. ``min_share`` bounds the number of stems by that of an average toxic
    text divided by it, so they are collected whole.
    """
    texts = texts.dropDuplicates(["label", "text"])
    n = {r[0]: r[1] for r in texts.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) > 2)
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(3), F.least(F.length(w), F.lit(10))), lambda k: F.left(w, k)))))
    counts = (texts.select("label", F.explode(stems).alias("stem")).groupBy("stem")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .withColumn("odds", (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1)))
              .where((F.col("toxic") >= max(min_rows, min_share * toxic)) & (F.col("odds") >= min_odds)))
    kept: dict[str, None] = {}
    beginnings: set[str] = set()  # of the kept stems
    for stem, in counts.orderBy(F.desc(F.col("toxic") * F.log("odds")), F.desc(F.length("stem")), "stem").select("stem").collect():
        own = {stem[:i] for i in range(3, len(stem) + 1)}
        if stem not in beginnings and not any(k in kept for k in own):
            kept[stem] = None
            beginnings |= own
    return tuple(kept)


@dataclass
class ToxicityModel:
    """Insults, trees and calibration; ``constant`` is the score when only one label was seen."""

    insults: tuple[str, ...]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0


def _raw_score(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def train_toxicity_model(documents: DataFrame, labels: DataFrame, *, label: str = "toxic", folds: int = 5,
                         held: int = 0, max_rows: int = 20_000, n_trees: int = 20, depth: int = 4) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    Three quarters of them grow the trees, the rest calibrate their output.
    """
    limit_batches(documents.sparkSession)
    texts = stored(labelled_texts(documents, labels, label, folds=folds, held=held, limit=max_rows))
    words = tuple(f"{w} " for w in INSULTS) + learned_insults(texts)
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    rows = stored(_with_features(texts.select("text", F.col("label").cast("double").alias("label"),
                                              part.cast("int").alias("part")), words)).coalesce(4).cache()
    seen = {r[0]: r[1] for r in rows.where("part > 0").groupBy("label").count().collect()}
    if len(seen) < 2:
        rows.unpersist()
        return ToxicityModel(words, constant=float(next(iter(seen), 0.0)))
    trees = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=1).fit(rows.where("part > 0"))
    raw = _raw_score(rows.where("part = 0"), trees).select("raw", "label")
    checked = raw if raw.limit(1).count() else _raw_score(rows, trees).select("raw", "label")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(checked)
    rows.unpersist()
    return ToxicityModel(words, trees, calibration)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1), judged from the whole text alone.

    Empty and null texts are scored as all-zero features; repeated rows are
    scored alike. A column of that name is replaced.
    """
    limit_batches(documents.sparkSession)
    documents = documents.drop("toxicity")
    if model.trees is None:
        return documents.withColumn("toxicity", F.lit(model.constant))
    texts = documents.select(F.struct("*").alias("document"), "text")  # own columns never clash with the model's
    scored = model.calibration.transform(_raw_score(_with_features(texts, model.insults), model.trees))
    return scored.select("document.*", F.col("score").alias("toxicity"))


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, folds: int = 5, held: int = 0,
                   threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score, predicted for every document; a row without a doc_id is marked held out."""
    scored = with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id"), folds, held).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
