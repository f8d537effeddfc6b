"""Pack tokenized documents into training sequences of a fixed length.

Each task packs its own documents online by the sum-of-squares rule.  An array
counts the partially filled windows at every fill level, and a document goes
to the level that leaves the smallest sum of squared counts, so that no level
piles up windows that nothing fits into.  Documents longer than a window fill
whole windows first.  Windows still open at the end are joined and cut again,
which leaves no padding.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verdictflow.llm.batches import release_memory, with_text_batches

#: Rows of text tokenized at once, words sent to the tokenizer at once, and words remembered.
ROWS = 1000
BULK = 1000
REMEMBERED = 300_000

PIECES = "key {key}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class WordTokenizer:
    """Encode texts with a tokenizer that never joins text across white space.

    The ids of white-space-delimited words that recur are computed once and
    looked up from then on.  Words are sent to the tokenizer in bulk, and the
    offsets that it reports tell which ids belong to which word.
    """

    def __init__(self, file: str):
        self._tokenizer = Tokenizer.from_file(file)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.int32)
        self._starts = np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for part in (words.slice(i, BULK) for i in range(0, len(words), BULK)):
            encoding = self._tokenizer.encode(" ".join(part.to_pylist()), add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.int32))
            begins = np.cumsum(pc.utf8_length(part).to_numpy(zero_copy_only=False) + 1)
            of_word = np.searchsorted(begins, [a for a, _ in encoding.offsets], side="right")
            lengths.append(np.bincount(of_word, minlength=len(part)))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.concatenate(ids)
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(np.concatenate(lengths))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and how many each text has; null has none.

        New words are remembered if they occur more than once here.
        """
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        per_text = split.value_lengths().to_numpy(zero_copy_only=False)
        encoded = split.flatten().dictionary_encode()
        distinct, indices = encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False)
        if len(self._words) > REMEMBERED:
            self._forget()
        found = pc.index_in(distinct, self._words)
        new, at = found.is_null().to_numpy(zero_copy_only=False), found.fill_null(0).to_numpy(zero_copy_only=False).copy()
        often = np.bincount(indices, minlength=len(distinct)) > 1
        order = np.concatenate([np.flatnonzero(new & often), np.flatnonzero(new & ~often)])
        keep = len(self._words) + int((new & often).sum())
        if len(order):
            at[order] = len(self._words) + np.arange(len(order))
            self._learn(distinct.take(pa.array(order)))
        words = at[indices]
        starts, lengths = self._starts[words], self._starts[words + 1] - self._starts[words]
        through = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(starts - through[:-1], lengths) + np.arange(through[-1])]
        self._words, self._starts = self._words.slice(0, keep), self._starts[: keep + 1]
        self._ids = self._ids[: self._starts[-1]]
        return ids, np.diff(through[np.concatenate([[0], np.cumsum(per_text)])])


@lru_cache(maxsize=1)
def word_tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of this worker, which keeps its words from task to task."""
    return WordTokenizer(file)


def trim_memory() -> None:
    """Give freed memory back to the system, also what earlier jobs left in this worker."""
    release_memory()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class Packer:
    """Place pieces of documents into windows of ``window`` tokens by the sum-of-squares rule."""

    def __init__(self, window: int, first_sequence: int, most_open: int = 4096):
        self.window, self.most_open = window, most_open
        self.sequence = first_sequence
        self.levels = np.zeros(window + 1, np.int64)  # open windows by fill level; 0 and full stay 0
        self.open: dict[int, list[list[tuple]]] = {}
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, total, ids in pieces:
            self.done.append((key, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def level_for(self, size: int) -> int:
        """The fill level, 0 for a new window, where ``size`` tokens make the sum of squares smallest; ties go to the fullest."""
        before = np.arange(self.window - size + 1)
        n, after = self.levels[before], self.levels[before + size]
        growth = 2 * (after - n) + 2
        growth[0] = 2 * after[0] + 1
        growth[-1] = -2 * n[-1] + 1 if size < self.window else 0  # a full window leaves the array
        growth[1:][n[1:] == 0] = np.iinfo(np.int64).max
        return int(len(growth) - 1 - growth[::-1].argmin())

    def add(self, key, ids: np.ndarray) -> None:
        total, whole = len(ids), len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            self._close([(key, start, total, ids[start : start + self.window])])
        size = total - whole
        if size:
            level = self.level_for(size)
            pieces = self.open[level].pop() if level else []
            self.levels[level] -= level > 0
            pieces.append((key, whole, total, ids[whole:]))
            if level + size == self.window:
                self._close(pieces)
            else:
                self.open.setdefault(level + size, []).append(pieces)
                self.levels[level + size] += 1
            if self.levels.sum() > self.most_open:
                self.settle(last=False)

    def settle(self, last: bool = True) -> None:
        """Lay the pieces of all open windows end to end and cut them into full windows.

        What remains stays open, or is cut at powers of two if it is the ``last``.
        """
        pieces = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]
        left = sum(len(p[3]) for p in pieces)
        self.open, self.levels[:] = {}, 0
        current: list[tuple] = []
        room = space = self.window if left >= self.window or not last else 1 << max(0, left.bit_length() - 1)
        for key, start, total, ids in pieces:
            while len(ids):
                current.append((key, start, total, ids[:room]))
                taken = len(current[-1][3])
                start, ids, room, left = start + taken, ids[taken:], room - taken, left - taken
                if not room:
                    self._close(current)
                    current = []
                    room = space = self.window if left >= self.window or not last else 1 << max(0, left.bit_length() - 1)
        if current:
            self.open[space - room] = [current]
            self.levels[space - room] = 1


def pack_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 4096, end_id: int = 2,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack all of them into sequences.

    ``tokenizer`` is the path of a tokenizer file that every executor has; by
    default it is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names there.  Returns a row per piece: the key,
    ``start`` (ids of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``token_ids`` (32-bit,
    little-endian).  Every id lies in one piece; null and empty texts consist
    of ``end_id``.  Sequences are full, but for at most one run of lengths that
    are powers of two from each task.
    """
    rows = with_text_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = PIECES.format(key=rows.schema["key"].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trim_memory()
        words = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        out = None
        for batch in batches:
            out = pa.schema([("key", batch.schema.field("key").type), *OUTPUT])
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                ids, lengths = words.encode(part.column(1))
                ends = np.cumsum(lengths)
                ids = np.insert(ids, ends, end_id).astype("<i4")
                for k, a, b in zip(part.column(0).to_pylist(), np.append(0, ends[:-1] + np.arange(1, len(ends))), ends + np.arange(1, len(ends) + 1), strict=True):
                    packer.add(k, ids[a:b])
                yield written(packer, out)
                trim_memory()
        if out:
            packer.settle()
            yield written(packer, out)
        del packer
        trim_memory()

    def written(packer: Packer, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*packer.done, strict=True)) or [[]] * len(schema)
        packer.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return rows.mapInArrow(pack, schema).withColumnRenamed("key", key)


OUTPUT = [(c, pa.int64()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")] + [("token_ids", pa.binary())]


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and give a checksum of each piece in place of its ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
