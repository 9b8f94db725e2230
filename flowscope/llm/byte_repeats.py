"""Removing byte strings that an earlier document already has, by sorting suffixes.

Places that may repeat are found first (see ``anchors``); where the text around two
places has equal 64-bit hashes and lengths, it is equal. Where the text around a
place differs between documents, the suffixes that start there are sorted. Two
suffixes are compared by the hashes of their beginnings: a binary search finds
how far they agree, so a comparison takes a logarithmic number of steps. Equal
neighbours are then verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm.anchors import ROWS, SPANS, span_rows, contexts, fold, merged, settle, spans_by_document
from flowscope.llm.arrays import BYTE_VALUES, Rolling, mix, runs, slices, text_buffers
from flowscope.sources.tables import read_table
from flowscope.storage import stored

# Length of the byte runs that are compared first.
SEED = 16
# Stretches of text whose suffixes are sorted at once.
STRETCHES = 20_000


def _places(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for part in slices(batch, "text"):
            data, offsets = text_buffers(part.column("text"))
            anchor, context, doc, start, stop = contexts(BYTE_VALUES[data], offsets, window, min(SEED, window))
            found.append((anchor, context, np.asarray(part.column("doc_id"))[doc], start, stop))
        if found:
            yield from fold(*(np.concatenate(x) for x in zip(*found)), window)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the text of each open span out of its document."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_buffers(part.column("text"))
            spans = part.column("spans")
            doc = np.repeat(np.arange(part.num_rows), np.asarray(spans.value_lengths()))
            start, stop, anchor = (np.asarray(spans.flatten().field(i)) for i in range(3))
            size = (stop - start).astype(np.int64)
            ends = np.cumsum(size)
            at = np.repeat(offsets[doc] + start - ends + size, size) + np.arange(size.sum())
            text = pa.Array.from_buffers(pa.binary(), len(size), [
                None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[at]))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(np.asarray(part.column("doc_id"))[doc]), pa.array(start), text],
                ["anchor", "doc_id", "start", "stretch"])


class Suffixes:
    """Suffixes of a byte array, compared on their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.data, self.depth, self.rolling = data, depth, Rolling(BYTE_VALUES[data])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, ``depth`` at most."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.depth)
        for _ in range(self.depth.bit_length()):
            middle = (low + high + 1) >> 1
            same = self.rolling.of(a, a + middle) == self.rolling.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
            high = np.maximum(low, high)
        return low

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shared = self.common(a, b)
        at = np.minimum(shared, self.depth - 1)
        return (shared < self.depth) & (self.data[a + at] < self.data[b + at])

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes at ``at`` within each group, by merging runs of doubling width."""
        order = np.argsort(group, kind="stable")
        begin = np.flatnonzero(runs(group[order]))
        size = np.diff(np.append(begin, len(at)))
        whole = self.rolling.of(at[order], at[order] + self.depth)
        equal = np.logical_and.reduceat(whole == np.repeat(whole[begin], size), begin)
        base, size = np.repeat(begin, size), np.repeat(np.where(equal, 1, size), size)
        width = 1
        while (active := np.flatnonzero(size > width)).size:
            own = active - base[active]
            block = own // width
            other = (block ^ 1) * width
            low = np.minimum(other, size[active])
            first, high = low.copy(), np.minimum(other + width, size[active])
            while (search := np.flatnonzero(low < high)).size:
                middle = (low[search] + high[search]) >> 1
                mine, theirs = at[order[active[search]]], at[order[base[active[search]] + middle]]
                left = block[search] % 2 == 0  # equal suffixes keep their order
                a, b = np.where(left, theirs, mine), np.where(left, mine, theirs)
                before = self.less(a, b) == left
                low[search] = np.where(before, middle + 1, low[search])
                high[search] = np.where(before, high[search], middle)
            place = base[active] + (block & ~1) * width + own % width + low - first
            order[place] = order[active]
            width *= 2
        return order


def _shared(anchor, doc, start, text: pa.Array, window: int) -> Iterator[pa.RecordBatch]:
    """Settle the windows of complete groups of stretches."""
    data, offsets = text_buffers(text)
    count = np.diff(offsets) - window + 1
    owner = np.repeat(np.arange(len(count)), count)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = offsets[owner] + inner
    suffixes = Suffixes(np.append(data, np.zeros(8, np.uint8)), window)
    # Suffixes can only be equal if they share their anchor and their first and last eight bytes.
    words = np.ndarray(len(suffixes.data) - 7, np.uint64, suffixes.data, strides=(1,))
    ends = mix(mix(words[at] ^ anchor.view(np.uint64)[owner]) + words[at + max(window - 8, 0)])
    rank = np.argsort(ends)
    new = runs(ends[rank])
    alone = new & np.append(new[1:], True)
    several, group = rank[~alone], np.cumsum(new)[~alone]
    if len(several):  # repeats within one document alone settle nothing
        begin = np.flatnonzero(runs(group))
        ids = doc[owner[several]]
        mixed = np.minimum.reduceat(ids, begin) < np.maximum.reduceat(ids, begin)
        mixed = np.repeat(mixed, np.diff(np.append(begin, len(group))))
        several, group = several[mixed], group[mixed]
    owner, inner, at = owner[several], inner[several], at[several]
    if not len(at):
        return
    order = suffixes.sort(at, group)
    owner, inner, at, group = owner[order], inner[order], at[order], group[order]
    new = runs(group)
    near = np.flatnonzero(~new)
    views = np.lib.stride_tricks.sliding_window_view(suffixes.data, window)
    equal = suffixes.common(at[near - 1], at[near]) == window
    near, apart = near[equal], near[~equal]
    new[apart] = True
    for part in np.array_split(near, len(near) // 100_000 + 1):
        new[part] = (views[at[part - 1]] != views[at[part]]).any(axis=1)
    first = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(doc[owner], first), np.diff(np.append(first, len(at))))
    later = doc[owner] > least
    if later.any():
        place = start[owner[later]] + inner[later]
        d, a, b = merged(doc[owner[later]], place, place + window)
        yield span_rows(np.zeros(len(d), np.int64), d, a, b, True)


def _sorted_suffixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Gather whole groups of equal anchors, about ``STRETCHES`` rows at a time."""
    held: list[pa.RecordBatch] = []

    def ready(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        anchor, doc, start = (table.column(i).to_numpy() for i in range(3))
        yield from _shared(anchor, doc, start.astype(np.int64), table.column(3).combine_chunks(), window)

    for batch in batches:
        for begin in range(0, batch.num_rows, STRETCHES):
            held.append(batch.slice(begin, STRETCHES))
            if sum(b.num_rows for b in held) >= STRETCHES:
                table = pa.Table.from_batches(held)
                anchor = table.column(0).to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))
                if cut:
                    yield from ready(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
    if held:
        yield from ready(pa.Table.from_batches(held))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, removed, spans_left, texts = [], [], [], []
            for text, spans in zip(part.column("text"), part.column("spans").to_pylist()):
                data = (text.as_py() or "").encode()
                start, stop = (np.array([s[k] for s in spans or []], np.int64) for k in ("start", "stop"))
                _, start, stop = merged(np.zeros(len(start), np.int64), start, stop)
                borders = [0, *np.stack([start, stop], 1).ravel().tolist(), len(data)]
                texts.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
                sizes.append(len(data))
                removed.append(len(data) - len(texts[-1]))
                spans_left.append(len(start))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans_left, pa.int64()), pa.array(texts, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that an earlier document has.

    Needs ``doc_id`` (long; smaller is earlier) and ``text``, read as UTF-8; other
    columns are ignored. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the bytes left. A cut may fall
    inside a character, so ``kept`` is binary.

    A null text is empty, and a document shorter than a window keeps all bytes.
    A row with a null ``doc_id`` has no place in the order: it is returned whole
    and matches nothing. Repeated rows of one document each get its result.
    """
    docs = docs.select("doc_id", "text")
    named = docs.filter("doc_id is not null")
    level = stored(settle(named.mapInArrow(partial(_places, window=window), ROWS), window), "byte-repeats")
    still_open = spans_by_document(level.filter("not settled"), "anchor")
    stretches = named.join(still_open, "doc_id").mapInArrow(
        _stretches, "anchor long, doc_id long, start int, stretch binary")
    last = stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_sorted_suffixes, window=window), SPANS)
    settled = level.filter("settled").unionByName(last)
    judged = named.join(spans_by_document(settled), "doc_id", "left")
    nameless = docs.filter("doc_id is null").withColumn("spans", F.lit(None).cast(judged.schema["spans"].dataType))
    return judged.unionByName(nameless).mapInArrow(
        _keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the strings of 50 bytes removed that an earlier document has."""
    out = remove_repeated_bytes(read_table(spark, sf_dir, "documents"), window=50)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
