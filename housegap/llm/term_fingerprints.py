"""Document fingerprints from mid-frequency terms (I-Match with randomised lexicons).

Terms that very many documents share say little, and terms of a single document
cannot match another. The lexicon keeps terms between the two, judged by how many
documents hold them. It is split at random into subsets of very different sizes;
each subset's distinct terms in a document are hashed as a set. Texts that share
much of their wording agree on several subsets, whatever their length.

A large group of near copies makes its own wording frequent and so takes it out of
the lexicon. Each fingerprint therefore also holds the same subsets over all terms
of the text, by which texts with few lexicon terms are compared.

Document counts live in a table of fixed size (terms are hashed to its slots),
so the lexicon travels to every task as a small bitmap at any corpus size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from housegap.llm.common import BITMAP_SLOTS, bitmap_of, documents, in_bitmap, stored

#: The lexicon's band: terms in at least so many documents, and in at most such a share of all.
LEAST_DOCUMENTS = 2
LARGEST_SHARE = 0.05
#: Lexicon terms that are a smaller share of a text's terms don't stand for it.
LEAST_KNOWN = 0.1
#: Each half of a fingerprint is so many longs of four subsets each, 16 bits a subset.
WORDS = 16
EMPTY_SUBSET = "0000"
EMPTY_HALF = EMPTY_SUBSET * WORDS * 4
#: Marks the fingerprint of a text without any terms, which is its hash.
BY_TEXT = "text-"
FIRST_ID = -(1 << 63)


def _terms(text: F.Column) -> F.Column:
    """Distinct lower-cased runs of letters and digits."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def lexicon(docs: DataFrame, least: int = LEAST_DOCUMENTS, share: float = LARGEST_SHARE) -> DataFrame:
    """One row with the array ``bits``: a bitmap of the slots whose document count is in the band."""
    counts = (docs.select(F.explode(_terms(F.col("text"))).alias("term"))
              .groupBy(F.pmod(F.xxhash64("term"), F.lit(BITMAP_SLOTS)).cast("int").alias("slot")).count())
    most = docs.groupBy().agg(F.greatest(F.count("*") * share, F.lit(least))).scalar()
    return bitmap_of(counts.filter((F.col("count") >= least) & (F.col("count") <= most)))


def subset_hashes(texts: DataFrame, keys: list[str], bits: DataFrame) -> DataFrame:
    """For each row of keys, the fingerprint ``print`` of its text's subsets, in hexadecimal.

    The first half is made of lexicon terms, and empty if they are too few to stand
    for the text; the second half is made of all terms.
    A term belongs to one subset. It is mixed into that subset's 16 bits by
    exclusive or, which gives equal sets of terms equal values in any order, so
    the terms need no sort.
    """
    exploded = texts.select(*keys, F.explode_outer(_terms(F.col("text"))).alias("term")).withColumn("h", F.xxhash64("term"))
    known = in_bitmap(F.col("term"), bits)
    # Eight sizes of subsets, each half as large as the one before, and eight subsets of each size.
    draw = F.shiftrightunsigned("h", 40).bitwiseAND(F.lit(127))
    size = F.lit(7)
    for step in range(7):
        size = F.when(draw.between(1 << step, (2 << step) - 1), 6 - step).otherwise(size)
    subset = size * 8 + F.shiftrightunsigned("h", 47).bitwiseAND(F.lit(7))
    placed = exploded.select(
        *keys, F.when(F.col("term").isNotNull(), subset.cast("int")).alias("subset"), known.alias("known"),
        F.shiftrightunsigned("h", 24).bitwiseAND(F.lit(65535)).alias("mark")).withColumn("mark", F.expr("shiftleft(mark, 16 * (subset % 4))"))
    words = [F.coalesce(F.bit_xor(F.when(F.expr(f"subset div 4 = {i}{only}"), F.col("mark"))), F.lit(0)).alias(f"{half}{i}")
             for half, only in (("l", " AND known"), ("w", "")) for i in range(WORDS)]
    enough = F.count_if(F.col("known") & F.col("subset").isNotNull()) >= F.count("subset") * LEAST_KNOWN
    lexical, every = (F.concat(*(F.lpad(F.hex(f"{half}{i}"), 16, "0") for i in range(WORDS))) for half in "lw")
    return placed.groupBy(*keys).agg(*words, enough.alias("enough")).select(
        *keys, F.concat(F.when(F.col("enough"), lexical).otherwise(EMPTY_HALF), every).alias("print"))


def likeness(a: F.Column, b: F.Column) -> F.Column:
    """Share of equal subsets among those that hold a term in either fingerprint (0 to 1).

    Lexicon terms decide if they stand for both texts, otherwise all terms do.
    Fingerprints of texts without any terms are alike only if equal.
    """
    size = len(EMPTY_HALF)
    start = F.when(a.startswith(EMPTY_HALF) | b.startswith(EMPTY_HALF), size).otherwise(0)
    parts = F.sequence(F.lit(0), F.lit(WORDS * 4 - 1))
    pairs = F.transform(parts, lambda i: F.struct(F.substr(a, start + i * 4 + 1, F.lit(4)).alias("a"),
                                                  F.substr(b, start + i * 4 + 1, F.lit(4)).alias("b")))
    used = F.size(F.filter(pairs, lambda p: (p["a"] != EMPTY_SUBSET) | (p["b"] != EMPTY_SUBSET)))
    same = F.size(F.filter(pairs, lambda p: (p["a"] != EMPTY_SUBSET) & (p["a"] == p["b"])))
    return (F.when(a == b, 1.0).when(a.startswith(BY_TEXT) | b.startswith(BY_TEXT), 0.0)
            .otherwise(F.coalesce(F.try_divide(same, used), F.lit(0.0))))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents (at, doc_id, text) with ``next_at`` and ``next_text`` of the next one by ascending doc_id.

    The last document is followed by the first. Documents are dealt into ranges
    of ids; the first of each range also goes to the range before, so that every
    document meets its successor while texts are shuffled once.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(FIRST_ID)).alias("at"))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = sorted(r[0] for r in rows.select("at").repartitionByRange(ranges, "at")
                    .groupBy(F.spark_partition_id().alias("p")).agg(F.min("at")).drop("p").collect())
    bounds = F.array(*(F.lit(s).cast("long") for s in starts)) if starts else F.array(F.lit(FIRST_ID))
    part = F.size(F.filter(bounds, lambda s: s <= F.col("at")))
    before = F.when(F.col("part") > 1, F.col("part") - 1).otherwise(len(starts))
    dealt = (rows.withColumn("part", part)
             .withColumn("lent", F.explode(F.when(F.array_contains(bounds, F.col("at")), F.array(F.lit(False), F.lit(True)))
                                           .otherwise(F.array(F.lit(False)))))
             .withColumn("part", F.when(F.col("lent"), before).otherwise(F.col("part"))))
    order = W.partitionBy("part").orderBy("lent", "at", "text")
    return (dealt.withColumn("next_at", F.lead("at").over(order)).withColumn("next_text", F.lead("text").over(order))
            .filter("NOT lent").drop("part", "lent"))


def edited(text: F.Column, following: F.Column) -> F.Column:
    """A text whose last half is replaced by the beginning of the following one."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.left(text, F.char_length(text) - half), F.left(following, half))


def term_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with their likeness.

    One row per distinct (doc_id, text): doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited (likeness to the edited text) and
    near_next (likeness to the next document by doc_id). A text without any terms
    is fingerprinted by its own hash, so equal texts always agree. Null texts
    are empty, null ids sort first. Only doc_id and text are read.
    """
    bits = lexicon(docs)
    pairs = with_next(docs)
    changed = edited(F.col("text"), F.col("next_text"))
    keys = ["doc_id", "at", "next_at", "n_chars", "text_hash"]
    both = pairs.select("doc_id", "at", "next_at", F.char_length("text").cast("long").alias("n_chars"),
                        F.xxhash64("text").alias("text_hash"),
                        F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"),
                                          F.struct(F.lit(True).alias("is_edited"), changed.alias("text")))).alias("t"))
    both = both.select(*keys, "t.is_edited", "t.text", F.sha2(F.encode("t.text", "UTF-8"), 256).alias("sha256"))
    prints = subset_hashes(both, [*keys, "is_edited", "sha256"], bits)
    prints = prints.withColumn("print", F.when(F.col("print") == EMPTY_HALF * 2, F.concat(F.lit(BY_TEXT), "sha256"))
                               .otherwise(F.col("print")))
    one = stored(prints.groupBy(*keys).agg(
        F.max(F.when(~F.col("is_edited"), F.col("print"))).alias("fingerprint"),
        F.max(F.when(F.col("is_edited"), F.col("print"))).alias("edited_fingerprint"),
        F.max(F.when(F.col("is_edited"), F.col("sha256"))).alias("edited_sha256")), "term-prints")
    following = one.groupBy(F.col("at").alias("next_at")).agg(F.min("fingerprint").alias("next_print"))
    return one.join(following, "next_at").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Term fingerprints of the whole documents table."""
    return term_fingerprints(documents(spark, root))
