"""Document fingerprints in the manner of I-Match.

A text is reduced to its distinct terms within a band of document frequency: terms that
nearly every document has say nothing, and terms that hardly any other has are noise.
Copies of a text count as one document, or the terms of a text with many copies would
leave the band.  The terms of near copies do leave it, so the rarest terms above or below the
band fill a text's terms up to half of all, and to 16 at least.

A fingerprint begins with a hash of all terms in the band, so any change to them shows.  Hashes
of random subsets follow.  Terms are split into 2^level subsets, and an edit changes only the
hashes of the subsets whose terms it touches.  The level follows the number of terms, so that a
subset holds a few of them.  As an edit may move a text to the next level, a fingerprint holds two
neighbouring levels, and texts one level apart are compared on the one they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import stored, whole_text

SUBSETS = 64
DIGITS = 3
FEWEST_TERMS = 16
# A term's rank and hash share a 32-bit number: 0 in the band, 1 below it, 2 to 31 above it.
HASH_BITS = 26
IN_BAND, BELOW, MOST_COMMON = 0, 1, 31
EMPTY = "0" * DIGITS
BASE = 8


def terms_of(text: Column) -> Column:
    """Distinct lower-case runs of letters and digits; an empty one may be among them."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def band_lexicon(docs: DataFrame, common: float = 0.05, rare: float = 0.001) -> DataFrame:
    """Hashes (``term``) of the terms in at least a share ``rare`` of the distinct texts, with a ``rank``.

    The rank is 0 up to the share ``common`` and grows with the share above it.  The size is
    bounded whatever the corpus: the terms' text counts add up to the texts times their mean
    number of terms, so at most that mean / ``rare`` terms reach the lower limit.
    """
    texts = docs.select(whole_text().alias("text")).withColumn("own", F.xxhash64("text"))
    copies = stored(texts.groupBy("own").agg(F.count(F.lit(1)).alias("copies")), "copies")
    rows = copies.count()
    # Stored on its own, so that Spark knows its size and whether to broadcast it.
    copied = stored(copies.where("copies > 1"), "copies")
    found = (texts.join(copied, "own", "left")
             .select(F.coalesce("copies", F.lit(1)).alias("copies"), F.explode(terms_of(F.col("text"))).alias("word"))
             .where("word <> ''"))
    # A text with n copies brings each of its terms n times, so the division leaves no rest.
    counts = (found.groupBy(F.xxhash64("word").alias("term"), "copies").count()
              .groupBy("term").agg(F.sum(F.expr("count div copies")).alias("count")))
    above = F.least(F.lit(MOST_COMMON), F.lit(BELOW + 1) + F.floor(
        F.col("count") * (MOST_COMMON - BELOW) / max(1, rows)))
    rank = F.when(F.col("count") <= max(1.0, common * rows), IN_BAND).otherwise(above).cast("int")
    return stored(counts.where(F.col("count") >= rare * rows).select("term", rank.alias("rank")), "lexicon")


def _last_subset(level: Column) -> Column:
    """2^level - 1, which also masks the bits of a term that name its subset."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), level) - 1


def _telling(terms: Column) -> Column:
    """The terms in the band, filled up with the next ones; ``terms`` is in order of rank."""
    in_band = F.size(F.filter(terms, lambda t: F.shiftright(t, HASH_BITS) == IN_BAND))
    return F.slice(terms, F.lit(1), F.greatest(in_band, F.ceil(F.size(terms) / 2).cast("int"), F.lit(FEWEST_TERMS)))


def _hashes(terms: Column, level: Column, subsets: int) -> Column:
    """A mark of DIGITS hex digits for each subset; zeros where the text has no term of the subset.

    Terms are dealt out by the last digit of their subset's number first, then by the rest, so that
    no subset has to look at all of them.
    """
    mask = _last_subset(level)

    def numbers(count: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))

    def marked(own: Column) -> Column:
        mark = F.pmod(F.xxhash64(own), F.lit(16**DIGITS - 1)) + 1
        return F.when(F.size(own) == 0, EMPTY).otherwise(F.lpad(F.lower(F.hex(mark)), DIGITS, "0"))

    def dealt(digit: Column) -> Column:
        own = F.filter(terms, lambda t: t.bitwiseAND(mask).bitwiseAND(BASE - 1) == digit)
        return F.flatten(F.transform(F.array(own), lambda some: F.transform(numbers(subsets // BASE), lambda rest: marked(
            F.filter(some, lambda t: t.bitwiseAND(mask) == rest * BASE + digit)))))

    return F.array_join(F.flatten(F.transform(numbers(BASE), dealt)), " ")


def fingerprints(docs: DataFrame, lexicon: DataFrame, text: str = "text", subsets: int = SUBSETS) -> DataFrame:
    """The rows without their text, with ``fingerprint``.

    It is made of a level, a hash of all terms in the band, and the marks of up to ``subsets``
    subsets (a multiple of 8) at this level and the next; with as many subsets as a text has terms, each term has its
    part in a mark.  A text without any term gets ``none`` and its MD5, so it resembles only its exact
    copies.  Null counts as empty.  Equal texts have equal fingerprints; repeated rows come back as
    often as they went in.
    """
    rest = [c for c in docs.columns if c not in (text, "fingerprint")]
    words = docs.select(F.struct(*rest).alias("row"), F.md5(whole_text(text).cast("binary")).alias("own"),
                        terms_of(whole_text(text)).alias("words"))
    level = F.greatest(F.lit(0), F.floor(F.log2(F.size("words")))).cast("int")
    # The empty word stands for the row itself: it is there once, whatever the text.
    bags = (words.select("row", "own", level.alias("level"),
                         F.explode(F.array_union(F.array(F.lit("")), "words")).alias("word"))
            .select("row", "own", "level", F.when(F.col("word") != "", F.xxhash64("word")).alias("term")))
    ranked = (F.coalesce("rank", F.lit(BELOW)) * (1 << HASH_BITS) + F.col("term").bitwiseAND((1 << HASH_BITS) - 1)).cast("int")
    drawn = F.col("term").bitwiseAND(_last_subset(F.col("level"))) < subsets
    # A sum of hashes does not depend on the order of terms, and tasks add their parts up.
    in_band = F.when(F.col("rank") == IN_BAND, F.shiftrightunsigned(F.xxhash64("term"), 24))
    sets = (bags.join(F.broadcast(lexicon), "term", "left")
            .groupBy("row", "own", "level")
            .agg(F.count_if(F.col("term").isNull()).alias("copies"),
                 F.coalesce(F.sum(in_band), F.lit(0)).alias("band"),
                 F.array_sort(F.collect_set(F.when(drawn, ranked))).cast("array<bigint>").alias("terms"))
            # A copy of the row brings its terms once more.
            .withColumn("band", F.expr("band div copies")).withColumn("terms", _telling(F.col("terms"))))
    found = F.when(F.size("terms") == 0, F.concat_ws(" ", F.lit("none"), "own")).otherwise(F.concat_ws(
        " ", F.col("level").cast("string"), F.lower(F.hex("band")), _hashes(F.col("terms"), F.col("level"), subsets),
        _hashes(F.col("terms"), F.col("level") + 1, subsets)))
    return (sets.select("row", found.alias("fingerprint"), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*", "fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the share of equal marks among the subsets of which either text has terms."""
    def of(one: Column, other: Column) -> Column:
        level_a, level_b = (x[0].cast("int") for x in (one, other))
        half = F.floor((F.size(one) - 2) / 2).cast("int")

        def marks(x: Column, next_level: bool) -> Column:
            return F.slice(x, half + 3 if next_level else F.lit(3), half)

        def shared(x: Column, y: Column) -> Column:
            # 1 for equal marks, 0 for unlike ones, null where neither text has terms.
            pairs = F.zip_with(x, y, lambda m, n: F.when(m != n, 0).when(m != EMPTY, 1))
            either = F.filter(pairs, lambda p: p.isNotNull())
            return F.coalesce(F.size(F.filter(either, lambda p: p == 1)) / F.nullif(F.size(either), F.lit(0)), F.lit(0.0))

        return (F.when(level_a == level_b, shared(F.slice(one, 3, 2 * half), F.slice(other, 3, 2 * half)))
                .when(level_a + 1 == level_b, shared(marks(one, True), marks(other, False)))
                .when(level_b + 1 == level_a, shared(marks(one, False), marks(other, True)))
                .otherwise(0.0))

    # Wrapped in an array, the marks are cut out once for all comparisons.
    cut = F.array(F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b")))
    return F.when(a == b, 1.0).when(a.startswith("none") | b.startswith("none"), 0.0).otherwise(
        F.transform(cut, lambda pair: of(pair["a"], pair["b"]))[0])
