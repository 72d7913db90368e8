"""Token sequences of fixed length, cut where it hurts least.

Documents stay in their order. Windows may end at the end of a document or of
a sentence, and a dynamic programme picks the ends that minimise padding plus
a penalty for each cut document. The best start for each end lies in a sliding
range, so a monotone queue finds it in constant time.
"""

from __future__ import annotations

import base64
import json
from array import array
from bisect import bisect_left
from collections import deque
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from motorlens.llm.texts import id_and_text

#: Split pattern that belongs to the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 1
LENGTH = 2048
#: What cutting a document costs, in tokens of padding: at the end of a sentence, and within one.
CUT_COST, BREAK_COST = 4, 16
#: Within a sentence, every so many tokens a window may end.
STRIDE = 32
#: Tokens that a task gathers before it cuts them into windows.
BUFFER = 1 << 19
#: Remembered words; the memory is cleared when full.
REMEMBERED = 800_000
#: White space before a space; such runs are split as a whole, not word by word.
SPACED = tuple(f"{chr(c)}\x20" for c in range(0x3001) if chr(c).isspace())
CLOSING = (",", ".")
SCHEMA = "doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks, with the added tokens of the JSON file of the same name beside it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    added = json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={x["content"]: x["id"] for x in added})


class WordIds(dict):
    """Token ids of single words as bytes, computed when first asked for.

    The tokenizer never joins a word with the space behind it, so words can be
    remembered, those after a space apart from those without one. A closing
    comma or full stop and the parts around a line break are tokens of their
    own and are looked up by themselves.
    """

    def __init__(self, encoding: tiktoken.Encoding, space: str = "\x20"):
        super().__init__()
        self.encoding, self.space = encoding, space
        self.added = tuple(encoding.special_tokens_set)
        self.bare = WordIds(encoding, "") if space else self

    def __missing__(self, word: str) -> bytes:
        cut = word.find("\n", 1)
        if word[-1:] in CLOSING and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self.bare[word[-1]]
        elif 0 < cut < len(word) - 1 and not (word[cut - 1].isspace() or word[cut + 1].isspace()):
            ids = self[word[:cut]] + self.bare["\n"] + self.bare[word[cut + 1 :]]
        else:
            ids = array("I", self.encoding.encode_ordinary(self.space + word)).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, equal to those of the tokenizer. Added tokens in it get their own id."""
        if any(token in text for token in self.added):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        if text[:1] == "\x20" or text[-1:] == "\x20" or any(pair in text for pair in SPACED):
            return np.array(self.encoding.encode_ordinary(text), "<u4")
        first, *rest = text.split("\x20")
        return np.frombuffer(self.bare[first] + b"".join(map(self.__getitem__, rest)), "<u4")


def sentence_ends(encoding: tiktoken.Encoding) -> np.ndarray:
    """For each token id whether it closes a sentence or a line."""
    ends = np.zeros(encoding.n_vocab, bool)
    for i in range(encoding.n_vocab):
        ends[i] = encoding.decode_single_token_bytes(i).endswith((b".", b"!", b"?", b"\n"))
    return ends


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple[WordIds, np.ndarray]:
    """What the tasks of one Python worker share: the words met so far and the closing tokens."""
    encoding = load_encoding(path)
    return WordIds(encoding), sentence_ends(encoding)


def choose_cuts(ends: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Which of the given positions end a window, so that padding and costs are least.

    ``ends`` rise, never by more than ``length``; the last one always ends a
    window, whose padding does not count.
    """
    at, cost = [0, *ends.tolist()], [0, *costs.tolist()]
    total, came, queue = [0] * len(at), [0] * len(at), deque([0])
    for j in range(1, len(at)):
        while at[queue[0]] < at[j] - length:
            queue.popleft()
        i = queue[0]
        if j == len(at) - 1:  # its padding is free, so only what stands before counts
            i = min(range(bisect_left(at, at[j] - length), j), key=total.__getitem__)
        came[j] = i
        total[j] = total[i] + cost[j] + (length - (at[j] - at[i]) if j < len(at) - 1 else 0)
        # A start is worth keeping while none behind it is as good: padding from it grows with its position.
        while queue and total[queue[-1]] + at[queue[-1]] >= total[j] + at[j]:
            queue.pop()
        queue.append(j)
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = came[j]
    return chosen[::-1]


class _Packer:
    """Windows over the documents of one task."""

    def __init__(self, part: int, length: int, closes: np.ndarray):
        self.next, self.length, self.closes = part << 36, length, closes
        self.docs: deque = deque()
        self.held = 0

    def add(self, doc_id, ids: np.ndarray) -> list[tuple]:
        self.docs.append((doc_id, ids, 0))
        self.held += len(ids)
        return self.cut(False) if self.held >= BUFFER else []

    def cut(self, last: bool) -> list[tuple]:
        """Pieces of all windows that are settled; the last window stays open unless nothing follows."""
        if not self.docs:
            return []
        ids = np.concatenate([x[1][x[2] :] for x in self.docs])
        doc_ends = np.cumsum([len(x[1]) - x[2] for x in self.docs])
        ends = np.union1d(np.flatnonzero(self.closes[ids]) + 1, doc_ends)
        ends = np.union1d(ends, np.arange(STRIDE, int(doc_ends[-1]), STRIDE)).astype(np.int64)
        costs = np.where(np.isin(ends, doc_ends), 0, np.where(self.closes[ids[ends - 1]], CUT_COST, BREAK_COST))
        chosen = choose_cuts(ends, costs, self.length)
        if last:
            rest = int(ends[-1]) - (chosen[-2] if len(chosen) > 1 else 0)
            chosen[-1:] = self._powers(int(ends[-1]) - rest, rest)
        else:
            chosen.pop()
        return [piece for n in np.diff([0, *chosen]).tolist() for piece in self._take(n)]

    def _powers(self, start: int, rest: int) -> list[int]:
        """The rest in windows whose length is a power of two; those need no padding."""
        cuts = []
        while rest:
            start += (size := 1 << (rest.bit_length() - 1))
            rest -= size
            cuts.append(start)
        return cuts

    def _take(self, size: int) -> list[tuple]:
        """The next ``size`` tokens as one sequence."""
        pieces, offset = [], 0
        while offset < size:
            doc_id, ids, start = self.docs.popleft()
            n = min(size - offset, len(ids) - start)
            pieces.append((doc_id, start, n, ids[start : start + n].tobytes(), len(ids), self.next, offset))
            offset += n
            if start + n < len(ids):
                self.docs.appendleft((doc_id, ids, start + n))
        self.held -= size
        self.next += 1
        return pieces


def pack(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens: one row per piece of a document.

    Each document is its token ids and the id ``END``. A piece has its
    ``start`` in the document, its ``length`` and ``ids`` (little-endian 32-bit
    numbers), the tokens of the whole document, and its place: ``sequence_id``
    and ``offset`` there. Every token lies in exactly one piece; documents keep
    the order of their partition. Sequences are to be padded to ``length``,
    except those whose size is a power of two. A NULL or empty text is the end
    id alone; repeated rows are packed each. The file of ranks and the JSON file
    beside it must be readable on the executors.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = SCHEMA.format(kind=kind)
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches):
        known, closes = _tokenizer(tokenizer_file)
        packer = _Packer(TaskContext.get().partitionId(), length, closes)
        types = None

        def batch_of(pieces):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names)

        for batch in batches:
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if pieces := packer.add(doc_id, np.append(known.encode(text.as_py()), np.uint32(END))):
                    yield batch_of(pieces)
        if pieces := packer.cut(True):
            yield batch_of(pieces)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)
