"""Document fingerprints from spot signatures, in DataFrame expressions only.

A spot is a common word (article, preposition, auxiliary); its signature is the
chain of the next three words that are not common themselves.  Common words are
spread evenly over running text, so the set of signatures samples a document
everywhere and changes only where the text does.  A text without common words
is sampled at every word, and one of common words alone by these.

Fingerprints are compared by the Jaccard similarity of their signature sets.
The lengths of two sets bound their similarity, so pairs of too different
length are ruled out before the sets are looked at.

A missing text is empty; empty texts have the empty fingerprint and are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import previous_value
from ..session import load_table

# Common words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from he in is it not of on or that the this to was which with "
    "au dans de des du en est et la le les ne par pas pour que qui se sur un une "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el es lo los las no para por su y"
).split()
CHAIN = 3
BUCKETS = 1000
SPOT = "\x01"  # stands before a word that follows common words


def signatures(text: Column) -> Column:
    """The sorted set of signature hashes of a text."""
    lower = F.lower(text)
    common = "(?<![\\p{L}\\p{N}])(?:" + "|".join(sorted(set(COMMON_WORDS))) + ")(?![\\p{L}\\p{N}])"
    spotted = F.regexp_replace(F.regexp_replace(lower, common, SPOT), f"{SPOT}[^\\p{{L}}\\p{{N}}]*", f" {SPOT}")
    marked = F.split(spotted, f"[^\\p{{L}}\\p{{N}}{SPOT}]+")

    def chains(words: Column, spots_only: bool) -> Column:
        def chain(word: Column, i: Column) -> Column:
            hashed = F.hash(*(F.get(words, i + k) for k in range(CHAIN)))
            return F.when(word.startswith(SPOT) if spots_only else word != "", hashed)

        return F.array_sort(F.array_distinct(F.array_compact(F.transform(words, chain))))

    def once(value: Column, use) -> Column:
        """Bind a value to a lambda variable, so that it is computed once and not for every word."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    plain = F.split(lower, "[^\\p{L}\\p{N}]+")
    spots = once(marked, lambda words: chains(words, True))
    return once(spots, lambda found: F.when(F.size(found) > 0, found).otherwise(once(plain, lambda words: chains(words, False))))


def similarity(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their lengths alone keep it below `at_least`."""
    shared = F.size(F.array_intersect(a, b))
    exact = F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))
    possible = F.least(F.size(a), F.size(b)) >= at_least * F.greatest(F.size(a), F.size(b))
    return F.when(possible, exact).otherwise(0.0)


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text: eight hex digits for each hash, in order."""
    return F.lower(F.array_join(F.transform(signature_set, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def following_ids(documents: DataFrame) -> DataFrame:
    """Each doc_id with the next lower one, and the least with the greatest: doc_id, next_id."""
    ids = documents.select("doc_id").filter("doc_id is not null").distinct()
    ends = ids.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    if ends.low is None:
        return ids.withColumn("next_id", F.col("doc_id"))
    bucket = F.floor((F.col("doc_id") - ends.low) / ((ends.high - ends.low) // BUCKETS + 1))
    chained = previous_value(ids, keys=[], order=["doc_id"], bucket=bucket, value="doc_id", out="next_id")
    return chained.withColumn("next_id", F.coalesce("next_id", F.lit(ends.high)))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and compare it with an edited text and with its neighbour.

    The edited text has its last third replaced by the beginning of the next
    document, in descending order of doc_id.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    Rows without a doc_id have no place in the order and are left out.
    """
    text = F.coalesce("text", F.lit(""))
    signed = documents.select("doc_id", text.alias("text"), signatures(text).alias("own")).repartition("doc_id")
    sizes = documents.select("doc_id", F.floor(F.length(text) / 3).cast("int").alias("taken"))
    wanted = following_ids(documents).join(sizes, "doc_id").select(F.col("doc_id").alias("for"), "next_id", "taken")
    following = (
        signed.join(wanted, F.col("doc_id") == F.col("next_id"))
        .select(F.col("for").alias("doc_id"), F.expr("left(text, taken)").alias("beginning"), F.col("own").alias("next"))
        .dropDuplicates(["doc_id"])
    )
    length = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"), "beginning")
    return (
        signed.join(following, "doc_id")
        .select("doc_id", length.cast("long").alias("n_chars"), "own", "next", edited.alias("edited"))
        .withColumn("changed", signatures(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("own")).alias("fingerprint"),
            fingerprint(F.col("changed")).alias("edited_fingerprint"),
            similarity(F.col("own"), F.col("changed")).alias("near_edited"),
            similarity(F.col("own"), F.col("next")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return compare_with_edits(load_table(spark, tables_dir, "documents"))
