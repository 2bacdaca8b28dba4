"""Packing tokenised documents into training sequences of a fixed length.

Documents keep their order. Where one sequence ends and the next begins is
chosen by dynamic programming over the ends of documents and sentences: the sum
of padding and of penalties for cutting inside a document is smallest. The best
predecessor of each cut is the smallest value in a window that slides along the
stream, which a monotone queue gives in constant time.

Each task packs its own part of the table, a bounded block of tokens at a time,
so nothing is shuffled and a lost task is simply run again. A last, short
sequence is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tidemark.llm.vocabulary import Merger, shared_text, tokenizer_path
from tidemark.sources.tables import table_scan

SEQUENCE_TOKENS = 4096
#: Added after every document.
DOCUMENT_END = 2
#: What a cut costs, in tokens of padding: after a sentence, and anywhere else inside a document.
SENTENCE_CUT, HARD_CUT = 4, 16
#: Tokens that one run of the dynamic programme covers.
BLOCK_TOKENS = 1 << 20
#: Words whose ids a worker remembers before it starts afresh.
MEMO_WORDS = 400_000

#: Letters without special case or normalisation rules, then ASCII punctuation.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: Control characters that str.split() takes for white space and the tokenizer doesn't.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


class DocumentEncoder(dict):
    """Token ids of whole texts, by words: maps a word to its ids as bytes.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of its words in a row. Plain words are merged directly; any other
    run of characters goes through the tokenizer.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self._merger = Merger(vocabulary)
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self.sentence_ends = np.array(
            [i for word, i in self._merger.tokens.items() if re.fullmatch(rb"(?:[.!?]|\xe3\x80\x82)[.!?\"')]*\0", word)], np.uint32
        )

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        plain = _PLAIN.fullmatch(word.lower())
        if plain:
            ids = self._merger.merge(plain[1]) + (self._merger.merge(plain[2]) if plain[2] else [])
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text as little-endian unsigned 32-bit numbers; none for NULL."""
        if not text:
            return np.empty(0, "<u4")
        if any(c in text for c in _NOT_SPACE):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


def candidate_cuts(ids: np.ndarray, document_ends: np.ndarray, sentence_ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a stream of ids may be cut, and what each cut costs.

    Stretches without an end of a sentence get extra positions, so no two
    neighbours are further apart than a 128th of ``limit``.
    """
    positions = np.flatnonzero(np.isin(ids, sentence_ends)) + 1
    positions = np.union1d(np.append(positions, [0, len(ids)]), document_ends)
    costs = np.full(len(positions), SENTENCE_CUT)
    step = max(1, limit // 128)
    gaps = np.flatnonzero(np.diff(positions) > step)
    extra = [np.arange(positions[g] + step, positions[g + 1], step) for g in gaps]
    if extra:
        extra = np.concatenate(extra)
        positions, costs = np.append(positions, extra), np.append(costs, np.full(len(extra), HARD_CUT))
        order = np.argsort(positions, kind="stable")
        positions, costs = positions[order], costs[order]
    costs[np.isin(positions, document_ends)] = 0
    return positions, costs


def best_cuts(positions: list[int], costs: list[int], limit: int, last: bool) -> list[int]:
    """Cuts that minimise padding plus penalties; the last one leaves a short rest.

    ``positions`` ascend from 0, at most ``limit`` apart. Windows between
    neighbouring cuts hold up to ``limit`` tokens and are padded to it. Fewer
    than ``limit`` tokens stay behind the last cut: where ``last`` is set they
    are cut further into powers of two, which is counted in.
    """
    total = [0] * len(positions)  # cost of the best way to cut at a position
    before = [0] * len(positions)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # cost less the room left over, position's number; both ascend
    for j in range(1, len(positions)):
        at = positions[j]
        while positions[queue[0][1]] < at - limit:
            queue.popleft()
        value, i = queue[0]
        total[j] = cost = value + limit - at + costs[j]
        before[j] = i
        value = cost + at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    end = positions[-1]
    rest = [i for i in range(len(positions)) if end - positions[i] < limit]
    if last:
        i = min(rest, key=lambda i: total[i] + HARD_CUT * (end - positions[i]).bit_count())
    else:
        i = min(rest, key=lambda i: total[i] + positions[i])
    cuts = []
    while i:
        cuts.append(positions[i])
        i = before[i]
    return cuts[::-1]


def powers_of_two(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]


class Packer:
    """Collects documents and gives out the pieces of finished sequences."""

    def __init__(self, sentence_ends: np.ndarray, limit: int, first_sequence: int):
        self.sentence_ends, self.limit, self.sequence = sentence_ends, limit, first_sequence
        self.waiting: list[tuple[object, int, int, np.ndarray]] = []  # document, ids before, all its ids, ids
        self.tokens = 0

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[dict]:
        """Take a document; long ones are handed on in slices of a block's length."""
        for start in range(0, len(ids), BLOCK_TOKENS):
            part = ids[start : start + BLOCK_TOKENS]
            self.waiting.append((doc_id, start, len(ids), part))
            self.tokens += len(part)
            if self.tokens >= BLOCK_TOKENS:
                yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[dict]:
        """Pieces of all full sequences; the rest waits unless ``last``."""
        if not self.waiting:
            return
        stream = np.concatenate([part for *_, part in self.waiting])
        bounds = np.cumsum([len(part) for *_, part in self.waiting])
        whole = [start + len(part) == size for _, start, size, part in self.waiting]
        positions, costs = candidate_cuts(stream, bounds[whole], self.sentence_ends, self.limit)
        ends = best_cuts(positions.tolist(), costs.tolist(), self.limit, last)
        if last:
            for length in powers_of_two(len(stream) - (ends[-1] if ends else 0)):
                ends.append((ends[-1] if ends else 0) + length)
        waiting, begin = deque(self.waiting), 0
        for end in ends:
            at = begin
            while at < end:
                doc_id, start, size, part = waiting.popleft()
                n = min(len(part), end - at)
                if n < len(part):
                    waiting.appendleft((doc_id, start + n, size, part[n:]))
                yield {"id": doc_id, "start": start, "length": n, "ids": part[:n].tobytes(), "doc_tokens": size, "sequence_id": self.sequence, "offset": at - begin}
                at += n
            begin = end
            self.sequence += 1
        self.waiting = list(waiting)
        self.tokens = len(stream) - begin


def pack(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack all texts of ``docs`` into sequences of at most ``limit`` tokens.

    ``vocabulary_path`` names a word-level ``tokenizers`` file. Each document's
    ids, closed by ``DOCUMENT_END``, are cut into pieces; a row is one piece:
    ``id_col``, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the sequence). A NULL or empty text is a document
    of one id; repeated rows are packed each; an empty table gives no rows.
    Other columns are ignored.
    """
    vocabulary = shared_text(docs.sparkSession, vocabulary_path)
    fields = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType)])
    for name in fields:
        schema.add(name, "binary" if name == "ids" else LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(vocabulary.value)
        packer = Packer(encoder.sentence_ends, limit, TaskContext.get().partitionId() << 33)
        id_type = None

        def batch(pieces: list[dict]) -> pa.RecordBatch:
            columns = [pa.array([p["id"] for p in pieces], id_type)]
            columns += [pa.array([p[f] for p in pieces], pa.binary() if f == "ids" else pa.int64()) for f in fields]
            return pa.RecordBatch.from_arrays(columns, [id_col, *fields])

        for rows in batches:
            id_type = rows.column(0).type
            for doc_id, text in zip(rows.column(0), rows.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(DOCUMENT_END)).astype("<u4")
                if pieces := list(packer.add(doc_id.as_py(), ids)):
                    yield batch(pieces)
        if pieces := list(packer.pack(last=True)):
            yield batch(pieces)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids in place of them."""
    pieces = pack(table_scan(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
