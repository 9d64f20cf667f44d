"""I-Match document fingerprints, in DataFrame functions only.

A text is reduced to its terms of middling document frequency: neither so
common that every text has them nor so rare that one typing error makes a new
one. These terms are dealt into random subsets of the lexicon, and the sorted
distinct terms within each subset are hashed. Equal texts give equal
fingerprints, and the share of subsets on which two fingerprints agree tells
how much two texts have in common.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.tables import stored

SUBSETS = 16
_SUBSET_BITS = 15  # the bits of a term's hash above these deal it into a subset
_IN_SLOT = 8  # lexicon terms that meet in a slot on average
_HEX = 4  # hex digits kept of a subset's hash


@dataclass(frozen=True)
class Lexicon:
    """Known terms as text: ``slots`` stretches of ``width`` bytes, each listing the upper halves of its terms' hashes."""

    table: bytes
    slots: int
    width: int

    def holds(self, term: Column) -> Column:
        stretch = F.substring(F.lit(self.table), (_slot(term, self.slots) * self.width + 1).cast("int"), F.lit(self.width))
        return F.contains(stretch.cast("string"), _upper_half(term))


def _terms(text: Column) -> Column:
    """Hashes of the text's lower-case words."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.transform(words, lambda w: F.xxhash64(w))


def _slot(term: Column, slots: int) -> Column:
    return term.bitwiseAND(F.lit(slots - 1))


def _upper_half(term: Column) -> Column:
    return F.left(F.lpad(F.hex(term), 16, "0"), F.lit(8))


def build_lexicon(documents: DataFrame, *, min_share: float = 0.001, max_share: float = 0.15) -> Lexicon:
    """All terms found in between ``min_share`` and ``max_share`` of the texts, as a lookup table.

    There are at most as many as an average text has terms, divided by
    ``min_share``, however large the corpus grows. The table takes about 13 bytes
    for each and finds a term by one look-up.
    """
    spark = documents.sparkSession
    n = documents.count()
    counts = (documents.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
              .groupBy("term").count())
    terms = stored(counts.where(F.col("count").between(max(2, min_share * n), max(2, max_share * n))).select("term"))
    slots = 1 << max(0, terms.count() // _IN_SLOT).bit_length()
    filled = terms.groupBy(_slot(F.col("term"), slots).alias("id")).agg(
        F.array_join(F.sort_array(F.collect_list(_upper_half(F.col("term")))), ",").alias("known"))
    filled = stored(filled)
    width = filled.agg(F.max(F.length("known"))).first()[0] or 1
    table = (spark.range(slots).join(filled, "id", "left")
             .agg(F.sort_array(F.collect_list(F.struct("id", F.rpad(F.coalesce("known", F.lit("")), width, " ").alias("known")))).alias("t"))
             .select(F.array_join("t.known", "")))
    return Lexicon(table.first()[0].encode(), slots, width)


def with_fingerprint(rows: DataFrame, text: str, name: str, lexicon: Lexicon) -> DataFrame:
    """Add the fingerprint of a text column: comma-separated hashes, one for each filled subset of the lexicon.

    A text with m lexicon terms has level ceil(log2(m)), at least 4. At level g
    a subset takes one in 2^g terms, so about one of the text's terms falls into
    each of the 16 subsets. Three levels are hashed, g to g + 2, which lets texts
    of different length be compared; a hash begins with its level and subset. A
    text without any lexicon term is represented by the digest of all its terms.
    """
    known = F.array_distinct(F.filter(_terms(F.col(text)), lexicon.holds))
    rows = rows.withColumn("_known", known)
    rows = rows.withColumn("_level", F.greatest(F.lit(4), F.ceil(F.log2(F.size("_known").cast("double"))).cast("int")))
    hashes = []
    for step in range(3):
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_level") + step) - 1

        def subset(t, mask=mask):
            return F.shiftright(t, _SUBSET_BITS).bitwiseAND(mask)

        near = F.filter("_known", lambda t: subset(t) < SUBSETS)
        rows = rows.withColumn(f"_terms{step}", F.concat(F.lit(","), F.array_join(F.array_sort(F.transform(
            near, lambda t: F.concat(F.hex(subset(t)), _upper_half(t)))), ",")))
        for k in range(SUBSETS):
            own = F.regexp_replace(F.col(f"_terms{step}"), f",[^{k:X}][0-9A-F]*", "")  # the sorted terms of subset k
            hashes.append(F.when(F.col(f"_terms{step}").contains(f",{k:X}"), F.concat(
                F.char(F.col("_level") + 65 + step), F.lit(f"{k:X}"), F.right(F.hex(F.xxhash64(own)), F.lit(_HEX)))))
    whole = F.md5(F.array_join(_terms(F.col(text)).cast("array<string>"), " "))
    return (rows.withColumn(name, F.when(F.size("_known") > 0, F.concat_ws(",", *hashes)).otherwise(whole))
            .drop("_known", "_level", "_terms0", "_terms1", "_terms2"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes in two fingerprints (0 to 1)."""
    x, y = F.split(a, ","), F.split(b, ",")
    return F.size(F.array_intersect(x, y)) / F.greatest(F.size(x), F.size(y))


def with_next(documents: DataFrame, columns: list[str], *, rows_per_range: int = 1000, max_ranges: int = 10_000) -> DataFrame:
    """Add ``next_<column>``: the values of the next row by ascending doc_id (after the last, the first).

    Rows are cut into ranges of doc_id of about equal size, each ordered by
    itself, and the head of each range also serves the range before it. Rows
    with equal doc_id follow each other in order of the columns; a null id
    comes first.
    """
    n = documents.count()
    ranges = min(max_ranges, n // rows_per_range + 1)
    bounds = documents.agg(F.percentile_approx(
        "doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    limits = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    # binary search: the number of bounds that the id reaches
    place = F.aggregate(F.lit(steps) if steps else F.array().cast("array<int>"), F.lit(0), lambda at, step: F.when(
        F.get(limits, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    placed = documents.withColumn("_range", place)
    order = ["doc_id", *columns]
    # one (range, smallest id) for each range, ``max_ranges`` at most; a null id is the smallest
    heads = sorted(placed.groupBy("_range").agg(F.when(F.count("doc_id") == F.count("*"), F.min("doc_id"))).collect())
    follows = [(here[0], after[1]) for here, after in zip(heads, heads[1:] + heads[:1])]
    served = (documents.select(F.struct(*order).alias("_served"))
              .join(F.broadcast(documents.sparkSession.createDataFrame(follows, "_range int, head bigint")),
                    F.col("_served.doc_id").eqNullSafe(F.col("head")))
              .groupBy("_range").agg(F.min("_served").alias("_served")))
    following = F.lead(F.struct(*order)).over(Window.partitionBy("_range").orderBy(*order))
    return (placed.withColumn("_next", following).join(served, "_range", "left")
            .withColumn("_next", F.coalesce("_next", "_served"))
            .select(*documents.columns, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in columns]))


def compare_with_edits(documents: DataFrame, **band: float) -> DataFrame:
    """Fingerprints of every text and of a half-rewritten copy of it, and how alike they are.

    The copy's last half (rounded down, in code points) is replaced by the
    beginning of the next document. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next. A null text counts
    as empty; repeated rows are each compared.
    """
    lexicon = build_lexicon(documents, **band)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(texts, "text", "fingerprint", lexicon), ["text", "fingerprint"])
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    rows = rows.select("doc_id", n.cast("bigint").alias("n_chars"), "fingerprint", "next_fingerprint", F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    rows = with_fingerprint(rows, "edited", "edited_fingerprint", lexicon)
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
