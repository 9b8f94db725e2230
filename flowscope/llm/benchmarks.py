"""Finding benchmark questions and answers inside documents.

All windows of all items go into one Aho-Corasick automaton, which reads each
normalised text once. Matches are carried back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowscope.llm.arrays import byte_class
from flowscope.sources.tables import read_table
from flowscope.storage import stored

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_IS_WORD = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if _IS_WORD[b] else 0x20 for b in range(256))

# Text of items that one automaton holds; 1 MiB takes about 450 MB in each worker.
PASS_BYTES = 1 << 20

HITS = "array<struct<start:int,stop:int,item:string>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text, with A to Z in lower case."""
    return (text or b"").translate(_NORMAL).split()


def windows_of(items: list[tuple[str, bytes]], length: int) -> dict[str, tuple[int, list[str]]]:
    """Every window of every item with its number of words and the items that hold it."""
    found: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(len(words) - length, 0) + 1 if words else 0):
            window = words[at:at + length]
            key = (b" " + b" ".join(window) + b" ").decode("latin-1")
            holders = found.setdefault(key, (len(window), []))[1]
            if item not in holders:
                holders.append(item)
    return found


def _scan(batches: Iterator[pa.RecordBatch], patterns) -> Iterator[pa.RecordBatch]:
    """Add the hits of one automaton to the ``hits`` column, as ranges of words."""
    automaton = ahocorasick.Automaton()
    for key, value in patterns.value.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    for batch in batches:
        counts, hits = [], []
        for text, old in zip(batch.column("text").cast(pa.binary()), batch.column("hits").to_pylist()):
            words = words_of(text.as_py())
            counts.append(len(words))
            line = (b" " + b" ".join(words) + b" ").decode("latin-1")
            found = list(automaton.iter(line)) if words else []
            if found:
                spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
                ends = np.searchsorted(spaces, [end for end, _ in found]).tolist()
                old = (old or []) + [{"start": e - n, "stop": e, "item": item}
                                     for e, (_, (n, items)) in zip(ends, found) for item in items]
            hits.append(old)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("text"), pa.array(counts, pa.int64()),
             pa.array(hits, batch.schema.field("hits").type)], ["row", "text", "n_words", "hits"])


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join hits into passages and find these in the original text."""
    passage = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        sizes, items, passages = [], [], []
        for text, hits in zip(batch.column("text"), batch.column("hits").to_pylist()):
            joined: list[list[int]] = []
            for start, stop in sorted({(h["start"], h["stop"]) for h in hits or []}):
                if joined and start <= joined[-1][1]:
                    joined[-1][1] = max(stop, joined[-1][1])
                else:
                    joined.append([start, stop])
            sizes.append(sum(stop - start for start, stop in joined))
            items.append(sorted({h["item"] for h in hits or []}))
            places = [m.span() for m in WORD.finditer(text.as_py())] if joined else []
            passages.append([{"start": places[a][0], "stop": places[b - 1][1]} for a, b in joined])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("text"), batch.column("n_words"), pa.array(sizes, pa.int64()),
             pa.array(items, pa.list_(pa.string())), pa.array(passages, passage)],
            ["row", "text", "n_words", "n_hit", "items", "passages"])


def mark_benchmark_passages(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add what :func:`find_benchmark_passages` finds to ``row`` (of any type) and ``text``."""
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // PASS_BYTES + 1
    found = rows.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(HITS).alias("hits"))
    schema = found.schema
    for n in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        patterns = windows_of([(r.item_id, bytes(r.text)) for r in part.toLocalIterator()], window)
        shared = rows.sparkSession.sparkContext.broadcast(patterns)
        found = found.mapInArrow(partial(_scan, patterns=shared), schema)
        if n < passes - 1:  # so that no two automata are in memory at once
            found = stored(found, "benchmark-hits")
            shared.unpersist()
    return found.mapInArrow(_locate, StructType([
        *schema.fields[:3], *StructType.fromDDL("n_hit long, items array<string>, passages array<struct<start:int,stop:int>>")]))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Find every run of ``window`` words that a document shares with a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. An item with fewer words counts as one window. Returns for each row
    of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared
    window), ``items`` (ids as sorted strings) and ``passages`` (offsets in the
    original text, in characters).

    Null and empty texts have no words. Item rows with one id are one item, and
    rows without an id are ignored. The items are read by the driver in passes of
    about ``PASS_BYTES``, and each pass reads the documents' texts again.
    """
    found = mark_benchmark_passages(docs.select(F.col("doc_id").alias("row"), "text"), items, window)
    return found.select(F.col("row").alias("doc_id"), "n_words", "n_hit", "items", "passages")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats 10 words or more of a benchmark item."""
    found = find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "passages")
