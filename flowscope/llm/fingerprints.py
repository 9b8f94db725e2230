"""Fingerprints of documents: Merkle trees over sections, paragraphs and parts of sentences.

The root is a digest of all digests below it, so equal roots mean equal texts.
Where roots differ, the branches that differ tell where the texts do. Everything
is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flowscope.sources.tables import read_table
from flowscope.storage import stored

# Each piece keeps the separator that ends it, so the pieces hold every character.
SECTION, PARAGRAPH = r"(?<=\n\n)(?!\n)", r"(?<=\n)(?!\n)"


def _bytes(step: int, first: int) -> str:
    return "[" + "".join(rf"\x{b:02x}" for b in range(first, 256, step)) + "]"


# A leaf ends with a sentence or after one of the pairs of bytes that make up a 32nd of all pairs,
# so text of any script has leaves of about 30 bytes, and an edit changes only those it touches.
# Text without such a place is cut after 128 bytes. An empty paragraph has one empty leaf.
LEAF = rf"(?s).{{1,128}}?(?:(?<=[.!?] )|(?<={_bytes(4, 2)}{_bytes(8, 5)})|\z)|.{{1,128}}|\A\z"


def tree(text: Column) -> Column:
    """``root`` (SHA-256), ``sections`` (their digests) and ``leaves`` (32 bits for each)."""
    text = F.decode(F.coalesce(text, F.lit("")).cast("binary"), "ISO-8859-1")  # one character for each byte
    digests = F.transform(F.split(text, SECTION), lambda section: F.transform(
        F.split(section, PARAGRAPH), lambda paragraph: F.transform(
            F.regexp_extract_all(paragraph, F.lit(LEAF), F.lit(0)), lambda leaf: F.sha2(F.encode(leaf, "ISO-8859-1"), 256))))
    sections = F.transform(digests, lambda section: F.sha2(F.array_join(F.transform(
        section, lambda paragraph: F.sha2(F.array_join(paragraph, ""), 256)), ""), 256))
    leaves = F.transform(F.flatten(F.flatten(digests)), lambda digest: F.substring(digest, 1, 8))
    return F.struct(F.sha2(F.array_join(sections, ""), 256).alias("root"),
                    F.transform(sections, lambda digest: F.substring(digest, 1, 8)).alias("sections"),
                    leaves.alias("leaves"))


def as_text(fingerprint: Column) -> Column:
    """Root, sections and leaves in one line."""
    return F.concat_ws(":", fingerprint.root, F.array_join(fingerprint.sections, ""), F.array_join(fingerprint.leaves, ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct leaves of the longer text that both have; 1 for equal roots only."""
    shared = F.size(F.array_intersect(a.leaves, b.leaves))
    longer = F.greatest(F.size(F.array_distinct(a.leaves)), F.size(F.array_distinct(b.leaves)))
    return F.when(a.root == b.root, 1.0).otherwise(F.least(shared / longer, F.lit(0.999)))


def successors(ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next larger id; the smallest follows the largest.

    Ids are sorted in ranges; only the first id of each range meets in one task.
    """
    ranged = stored(ids.select("doc_id").distinct().repartitionByRange("doc_id")
                    .select("doc_id", F.spark_partition_id().alias("part")), "ranges")
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))
    along = W.orderBy("part")
    smallest = F.min("first").over(along.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    following = firsts.select("part", F.coalesce(F.lead("first").over(along), smallest).alias("after"))
    inner = F.lead("doc_id").over(W.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("inner", inner).join(F.broadcast(following), "part").select(
        "doc_id", F.coalesce("inner", "after").alias("next_id"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edit of it that ends in the beginning of the next text.

    The last quarter of the characters gives way to as many, or all, of the next
    document by ``doc_id``. Returns ``doc_id``, ``n_chars``, ``edited``, the trees
    of the text, the edit and the next text, and how alike the trees are.

    A null text is empty. Rows with a null id have no next document and are left
    out. Of repeated rows of one id, one is used.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    texts = texts.dropDuplicates(["doc_id"])
    order = successors(texts)
    sizes = stored(texts.select("doc_id", F.length("text").alias("n")).join(order, "doc_id"), "successors")
    given = texts.withColumnRenamed("doc_id", "next_id").join(sizes, "next_id").select(
        "doc_id", F.expr("substring(text, 1, cast(floor(n / 4) as int))").alias("tail"), tree(F.col("text")).alias("next"))
    pair = texts.join(given, "doc_id").withColumn("n", F.length("text"))
    pair = pair.withColumn("edited", F.concat(F.expr("substring(text, 1, n - cast(floor(n / 4) as int))"), "tail"))
    trees = pair.select("doc_id", F.col("n").cast("long").alias("n_chars"), "edited", "next",
                        tree(F.col("text")).alias("own"), tree(F.col("edited")).alias("edit"))
    return trees.withColumn("near_edited", likeness(F.col("own"), F.col("edit"))).withColumn(
        "near_next", likeness(F.col("own"), F.col("next")))


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it."""
    return fingerprint_edits(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edit")).alias("edited_fingerprint"), "near_edited", "near_next")
