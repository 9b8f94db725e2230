"""Finding near copies of documents with MinHash bands and odd sketches.

Each document is the set of its shingles, runs of a few words. Equal sets are
joined first, by digest. Of each distinct set, MinHash samples are taken. Groups
of samples (bands) bring documents together that may be similar. More samples,
the smallest shingle of each part of the hash range, are folded into an odd
sketch, a bitmap that keeps the parity of how many samples fell on each bit: the
bits in which two sketches differ tell how many samples differ, which drops
unlikely pairs before their full sets are compared.

A band's documents are paired with the smallest one first. Where links have not
joined all of a band, tasks compare the sketches of its separate groups, and only
likely pairs leave the task. So no link that would join two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm.arrays import Rolling, Words, mix, runs, slices, text_buffers
from flowscope.llm.components import components
from flowscope.sources.tables import read_table
from flowscope.storage import stored

BANDS, ROWS = 20, 4
SAMPLES = BANDS * ROWS
# A sketch has 2**13 bits, and as many parts of the hash range give it one sample each.
_BITS = 13
_FACTORS = mix(np.arange(1000, 1000 + SAMPLES, dtype=np.uint64)) | np.uint64(1)

SKETCHES = "doc_id long, size long, digest long, check long, bands array<long>"


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the border of each text's share."""
    words = Words(texts, lower=True)
    sizes = np.diff(words.offsets)
    count = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    doc = np.repeat(np.arange(len(sizes)), count)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + words.offsets[doc]
    hashes = Rolling(words.hash).of(start, start + np.minimum(sizes, length)[doc])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    keep = runs(doc, hashes)
    return hashes[keep], np.searchsorted(doc[keep], np.arange(len(sizes) + 1))


def _lists(values: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(values).view(np.int64).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(flat))


def _sketch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sketches of the documents that have shingles; one row for equal sets of a batch stays apart."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, offsets = shingle_sets(part.column("text"), length)
            filled = np.flatnonzero(np.diff(offsets))
            if not len(filled):
                continue
            begin = offsets[filled]
            samples = np.stack([np.minimum.reduceat(hashes * f, begin) for f in _FACTORS], 1)
            bands = samples.reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for i in range(ROWS):
                keys = mix(keys + bands[:, :, i])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.asarray(part.column("doc_id"))[filled]), pa.array(np.diff(offsets)[filled]),
                pa.array(np.add.reduceat(mix(hashes), begin).view(np.int64)),
                pa.array(np.add.reduceat(mix(hashes + np.uint64(1)), begin).view(np.int64)), _lists(keys)],
                ["doc_id", "size", "digest", "check", "bands"])


def odd_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One bitmap for each set of sorted hashes: a bit is 1 where an odd number of samples fell."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sample = runs(owner, hashes >> np.uint64(64 - _BITS))
    bits = mix(hashes[sample]) >> np.uint64(64 - _BITS)
    sketches = np.zeros((len(offsets) - 1, 2 ** _BITS // 64), np.uint64)
    np.bitwise_xor.at(sketches, (owner[sample], (bits >> np.uint64(6)).astype(int)), np.uint64(1) << (bits & np.uint64(63)))
    return sketches


def most_flips(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Bits in which the sketches of similar sets of ``sizes`` shingles together differ at most.

    Similar sets differ in few shingles. Each changes one sample, or two where it
    hides another shingle of its part; five deviations are allowed for that.
    """
    apart = sizes * (100 - percent) / (100 + percent)
    hidden = np.minimum(sizes / 2 / 2 ** _BITS, 1)
    return apart * (1 + hidden) + 5 * np.sqrt(apart * hidden) + 1


def _full_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, offsets = shingle_sets(part.column("text"), length)
            packed = [pa.Array.from_buffers(pa.binary(), part.num_rows, [
                None, pa.py_buffer((8 * borders).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])
                for values, borders in ((hashes, offsets), (odd_sketches(hashes, offsets), np.arange(len(offsets)) * (2 ** _BITS // 64)))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), *packed],
                ["doc_id", "size", "shingles", "sketch"])


def _bitmaps(column: pa.Array) -> np.ndarray:
    return np.frombuffer(text_buffers(column)[0].tobytes(), np.uint64).reshape(len(column), -1)


def _likely(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches are close enough."""
    for batch in batches:
        if batch.num_rows:
            differ = np.bitwise_count(_bitmaps(batch.column("a_sketch")) ^ _bitmaps(batch.column("b_sketch"))).sum(1, dtype=np.int64)
            sizes = np.asarray(batch.column("a_size")) + np.asarray(batch.column("b_size"))
            yield batch.select(["a", "b"]).filter(pa.array(differ <= most_flips(sizes, percent)))


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("a_set"), batch.column("b_set")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = len(a) + len(b) - len(np.union1d(a, b))
            linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _compare(batches: Iterator[pa.RecordBatch], percent: int, share: int) -> Iterator[pa.RecordBatch]:
    """Likely pairs between the separate groups of each band; rows come sorted by band.

    Of each band, one document in ``share`` is compared with all others.
    """
    held = None

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        band, doc, root, size = (table.column(i).to_numpy() for i in range(4))
        sketch = _bitmaps(table.column(4).combine_chunks())
        chosen = mix(doc.astype(np.uint64)) % np.uint64(share) == 0
        borders = np.append(np.flatnonzero(runs(band)), len(band))
        for begin, end in zip(borders, borders[1:]):
            for i in begin + np.flatnonzero(chosen[begin:end]):
                other = np.arange(begin, end)
                other = other[(root[other] != root[i]) & ((other > i) | ~chosen[other])]
                differ = np.bitwise_count(sketch[other] ^ sketch[i]).sum(axis=1, dtype=np.int64)
                found = doc[other[differ <= most_flips(size[other] + size[i], percent)]]
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(found, doc[i])), pa.array(np.maximum(found, doc[i]))], ["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        band = held.column(0).to_numpy()
        cut = int(np.searchsorted(band, band[-1])) if len(band) else 0
        if cut:
            yield from pairs(held.slice(0, cut))
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield from pairs(held)


def near_copy_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Needs ``doc_id`` (long) and ``text``; words are separated by ASCII white
    space, with A to Z in lower case. A text of fewer than ``length`` words is
    one shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept``, true for that document.

    Null and empty texts have no shingles and are linked with nothing, nor are
    rows with a null id. Repeated rows of one document each get its result.
    """
    docs = docs.select("doc_id", "text")
    named = docs.filter("doc_id is not null")
    sketches = stored(named.mapInArrow(partial(_sketch, length=length), SKETCHES), "sketches")
    firsts = sketches.groupBy("digest", "check", "size").agg(F.min("doc_id").alias("first"))
    members = stored(sketches.select("doc_id", "size", "digest", "check").join(firsts, ["digest", "check", "size"])
                     .select("doc_id", "size", "first").distinct(), "members")
    distinct = sketches.join(members.filter("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    banded = distinct.select(F.explode("bands").alias("band"), "doc_id")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).filter("centre < last")
    banded = stored(banded.join(shared.drop("last"), "band"), "bands")
    wanted = banded.select("doc_id").distinct()
    sets = stored(named.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInArrow(partial(_full_sets, length=length), "doc_id long, size long, shingles binary, sketch binary"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")), side)
        return stored(pairs.select("a", "b", "a_set", "b_set").mapInArrow(
            partial(_confirm, percent=percent), "a long, b long"), "links")

    pairs = banded.filter("doc_id > centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(sets.select("doc_id", "size", "sketch").toDF(side, f"{side}_size", f"{side}_sketch"), side)
    links = confirmed(pairs.mapInArrow(partial(_likely, percent=percent), "a long, b long"))
    roots = components(links)
    for share in (16, 1):  # a few documents join most of what is left, so that few pairs remain
        rooted = banded.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "band", "doc_id", F.coalesce("root", "doc_id").alias("root"))
        split = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
        apart = rooted.join(split.select("band"), "band").join(sets, "doc_id").select("band", "doc_id", "root", "size", "sketch")
        more = confirmed(apart.repartition("band").sortWithinPartitions("band").mapInArrow(
            partial(_compare, percent=percent, share=share), "a long, b long").distinct())
        if not more.isEmpty():
            links = links.union(more)
            roots = components(links)
    grouped = members.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", "size", F.coalesce("root", "first").alias("component_id"))
    return docs.select("doc_id").join(grouped, "doc_id", "left").select(
        "doc_id", F.coalesce("size", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents, on shingles of three words and a similarity of 0.85."""
    return near_copy_groups(read_table(spark, sf_dir, "documents"), length=3, percent=85)
