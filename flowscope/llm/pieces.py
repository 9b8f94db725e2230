"""Encoding texts into SentencePiece vocabularies and back.

An Aho-Corasick automaton holds all pieces. Reading a text once, it names at each
position the pieces that end there, along its output links, and the best score up
to that position follows from the best scores where those pieces begin (Viterbi).
The distinct words of a batch take these steps together, one byte at a time.

Vocabularies with probabilities are used as they are. Merge vocabularies only
rank their pieces; a piece then scores minus the logarithm of its rank, as word
frequencies fall with their rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowscope.llm.arrays import slices, text_buffers, unit_hashes
from flowscope.sources.tables import read_table

SPACE = "▁".encode()
# Score of a single byte that no piece covers; far below any piece.
BYTE_SCORE = -30.0
# Bytes of the score table of one step.
TABLE_CELLS = 1 << 20


class Vocabulary(NamedTuple):
    """Pieces as bytes with a plain space for the space mark; empty if never used in a text."""

    pieces: list[bytes]
    scores: list[float]
    byte_ids: list[int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a model file with byte pieces, which make every text encodable."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, scores, byte_ids = [], [], [-1] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
        plain = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        pieces.append(piece.encode().replace(SPACE, b" ") if plain else b"")
        scores.append(model.get_score(i))
    if -1 in byte_ids:
        raise ValueError(f"{path} lacks byte pieces, so some texts could not be encoded")
    used = [s for p, s in zip(pieces, scores) if p]
    if all(s == int(s) for s in used):
        top = max(used)
        scores = [-float(np.log(10 + max(top - s, 0))) for s in scores]
    return Vocabulary(pieces, scores, byte_ids)


class PieceAutomaton:
    """The automaton as tables: next state by byte, and the longest piece that ends in a state."""

    def __init__(self, vocabulary: Vocabulary):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for i, piece in enumerate(vocabulary.pieces):
            state = 0
            for byte in piece:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                state = children[state][byte]
            if piece:
                ends[state] = i
        n = len(children)
        self.next = np.zeros((n, 256), np.uint16 if n < 1 << 16 else np.int32)
        self.piece = np.full(n, -1, np.int32)
        self.link = np.zeros(n, np.int32)  # the next shorter piece that ends here; 0 is none
        self.piece[list(ends)] = list(ends.values())
        fail = [0] * n
        level = [0]
        while level:
            below = []
            for state in level:
                row = self.next[state]
                if state:
                    row[:] = self.next[fail[state]]
                for byte, child in children[state].items():
                    fail[child] = int(row[byte]) if state else 0
                    row[byte] = child
                    suffix = fail[child]
                    self.link[child] = suffix if self.piece[suffix] >= 0 else self.link[suffix]
                    below.append(child)
            level = below
        self.size = np.array([len(p) or 1 for p in vocabulary.pieces], np.int32)
        self.score = np.array(vocabulary.scores, np.float32)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        # Words can be encoded apart if no piece runs from a word into the next space.
        self.apart = not any(b" " in p.lstrip(b" ") for p in vocabulary.pieces)

    def read(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all of ``data``, and where each piece ends.

        No piece crosses a border. Equal words are encoded once.
        """
        first = np.zeros(len(data) + 1, bool)
        if self.apart:
            space = data == 0x20
            first[1:-1] = space[1:] & ~space[:-1]
        first[borders] = True
        start = np.flatnonzero(first[:-1])
        stop = np.append(start[1:], len(data))[:len(start)]
        _, one, same = np.unique(unit_hashes(data, start, stop), return_index=True, return_inverse=True)
        other = ~equal_units(data, start, stop, one[same])
        same[other] = len(one) + np.arange(np.count_nonzero(other))
        one = np.append(one, np.flatnonzero(other))
        ids, counts = self.encode(data, start[one], stop[one])
        begins = np.cumsum(counts) - counts
        ids = ids[ragged(begins[same], counts[same])]
        return ids, np.cumsum(self.size[ids])

    def encode(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all units ``data[start:stop]``, and how many each has."""
        size = stop - start
        order = np.argsort(-size, kind="stable")
        ids, counts, begin = [], np.zeros(len(size), np.int64), 0
        while begin < len(order):
            longest = int(size[order[begin]])
            part = order[begin:begin + max(1, TABLE_CELLS // (longest + 1))]
            found, counts[part] = self._encode_together(data, start[part], size[part])
            ids.append(found)
            begin += len(part)
        ids = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        begins = np.zeros(len(size), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return ids[ragged(begins, counts)], counts

    def _encode_together(self, data, start, size):
        """``size`` falls, so the units that are still being read come first."""
        best = np.zeros((int(size[0]) + 1, len(size)), np.float32)
        back = np.zeros(best.shape, np.int32)
        state = np.zeros(len(size), np.int32)
        for t in range(int(size[0])):
            n = int(np.searchsorted(-size, -t, "left"))
            byte = data[start[:n] + t]
            state = self.next[state[:n], byte]
            top, via = best[t, :n] + np.float32(BYTE_SCORE), self.byte_ids[byte]
            node = np.where(self.piece[state] >= 0, state, self.link[state])
            unit = np.flatnonzero(node)
            node = node[unit]
            while len(unit):
                piece = self.piece[node]
                score = best[t + 1 - self.size[piece], unit] + self.score[piece]
                better = score > top[unit]
                top[unit[better]], via[unit[better]] = score[better], piece[better]
                node = self.link[node]
                unit, node = unit[node > 0], node[node > 0]
            best[t + 1, :n], back[t + 1, :n] = top, via
        at, unit, steps = size.copy(), np.arange(len(size)), []
        while len(unit := unit[at[unit] > 0]):
            piece = back[at[unit], unit]
            steps.append((unit, piece))
            at[unit] -= self.size[piece]
        if not steps:
            return np.zeros(0, np.int32), np.zeros(len(size), np.int64)
        units, pieces = (np.concatenate(x)[::-1] for x in zip(*steps))
        return pieces[np.argsort(units, kind="stable")], np.bincount(units, minlength=len(size))


def equal_units(data: np.ndarray, start: np.ndarray, stop: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Whether each unit has the bytes of the unit ``like`` names."""
    size = stop - start
    equal = size == size[like]
    for part in np.array_split(np.arange(len(size)), int(size.sum()) // (1 << 18) + 1):
        part = part[equal[part]]
        if len(part):
            same = data[ragged(start[part], size[part])] == data[ragged(start[like[part]], size[part])]
            equal[part] = np.logical_and.reduceat(same, np.cumsum(size[part]) - size[part])
    return equal


def ragged(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions ``begin[i] .. begin[i] + count[i]`` of all i, in a row."""
    ends = np.cumsum(count)
    return np.repeat(begin - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def _encode(batches: Iterator[pa.RecordBatch], automaton) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_buffers(part.column("text"))
            # As is usual for these vocabularies, a text begins with one more space.
            filled = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][filled], 0x20)
            offsets = offsets + np.append(0, np.cumsum(filled))
            tokens, stops = automaton.value.read(data, offsets)
            ends = np.searchsorted(stops, offsets, "right")
            packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(tokens.astype("<i4"))])
            rest = [n for n in part.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*map(part.column, rest), pa.array(np.diff(ends), pa.int64()), packed],
                                             [*rest, "n_tokens", "tokens"])


class PieceTexts:
    """The bytes of every piece, to turn ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = list(vocabulary.pieces)
        for byte, i in enumerate(vocabulary.byte_ids):
            pieces[i] = bytes([byte])
        self.size = np.array([len(p) for p in pieces])
        self.begin, self.table = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        return self.table[ragged(self.begin[ids], self.size[ids])].tobytes()


def _decode(batches: Iterator[pa.RecordBatch], texts) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "tokens"):
            ids, offsets = text_buffers(part.column("tokens"))
            ids = np.frombuffer(ids.tobytes(), "<i4")
            data = texts.value.join(ids)
            ends = np.append(0, np.cumsum(texts.value.size[ids]))[offsets // 4].tolist()
            found = [data[a + 1:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, "text"])


def share_automaton(spark: SparkSession, model: str):
    """Build the automaton of a model file once and send it to the executors."""
    return spark.sparkContext.broadcast(PieceAutomaton(read_vocabulary(model)))


def encode_texts(docs: DataFrame, model: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode ``text`` into the pieces of the model file at path ``model``.

    Returns the columns in ``keep``, ``n_tokens`` and ``tokens``, the ids as 32-bit
    little-endian integers in a row, which is smaller and much faster to store than
    an array. Null and empty texts have no tokens. Texts are not normalised: every
    character comes back from :func:`decode_tokens`. The driver reads the file.
    """
    docs = docs.select(*keep, "text")
    schema = StructType([*docs.schema.fields[:-1], *StructType.fromDDL("n_tokens long, tokens binary")])
    return docs.mapInArrow(partial(_encode, automaton=share_automaton(docs.sparkSession, model)), schema)


def decode_tokens(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, what ``tokens`` stand for; null and empty values give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceTexts(read_vocabulary(model)))
    encoded = encoded.drop("text")
    return encoded.mapInArrow(partial(_decode, texts=shared),
                              StructType([*encoded.schema.fields, StructField("text", StringType())]))


def default_model() -> str:
    """The vocabulary in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Encode texts, decode the tokens and compare the result with the text by digest.

    Returns ``doc_id``, ``n_tokens``, ``tokens``, ``decoded_sha256`` and ``same``.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    encoded = encode_texts(docs.select("doc_id", "text", digest.alias("text_sha256")), model, ("doc_id", "text_sha256"))
    return decode_tokens(encoded, model).withColumn("decoded_sha256", F.sha2("text", 256)).select(
        "doc_id", "n_tokens", "tokens", "decoded_sha256", (F.col("decoded_sha256") == F.col("text_sha256")).alias("same"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether its text comes back from them."""
    return encode_and_decode(read_table(spark, sf_dir, "documents"), default_model())
