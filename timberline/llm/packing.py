"""Packing of tokenised documents into training sequences, in order, by dynamic programming.

The documents of a partition are one long row of tokens. It is cut into sequences of at most `room`
tokens so that padding plus penalties is least: a cut between documents is free, one after a sentence
costs a little, one anywhere else more. For a cut at position p the best earlier cut is the one with
the least cost plus position among those within reach, which a monotone queue keeps at its head, so the
search takes one step for each possible cut. Partitions are packed apart: nothing is shuffled, and each
adds one short sequence at most.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from timberline.llm.common import read_table

ROOM = 2048
END_OF_DOCUMENT = 1
#: Costs of a cut, in tokens of padding, and the tokens after which a text without sentences may be cut.
AFTER_SENTENCE = 1
INSIDE_SENTENCE = 16
STRIDE = 64
#: Tokens gathered before they are packed; what the last sequence holds is packed again with the next ones.
CHUNK = 1 << 20
#: Words whose ids a worker keeps between batches, at most, and between partitions.
KNOWN_WORDS = 400_000
LASTING_WORDS = 200_000
#: Words encoded at once. The tokenizer's answer takes about a kilobyte a word, so a large one would swell the worker.
ENCODED_AT_ONCE = 4096
#: Punctuation that ends a word after a letter or digit; apostrophes may belong to the word.
CLOSING = re.compile(r"[!-&(-/:-@\[-`{-~](?<=[A-Za-z0-9À-ÖØ-öø-ÿ].)[!-&(-/:-@\[-`{-~]*(?=[ \n])")


class WordTokenizer:
    """Token ids of texts under a tokenizer that never joins words across blanks.

    Words repeat, so each distinct one is encoded once and its ids are kept, up to a bound.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        ends = re.compile(r"[.!?…]+[\"')]*</w>")
        self.sentence_ends = np.array(sorted(i for t, i in self.model.get_vocab().items() if ends.fullmatch(t)), np.uint32)

    def words(self, text: str | None) -> list[str]:
        """The blank-separated words in lower case, with the punctuation after a word as a word of its own.

        The tokenizer parts the same places and ignores case too, so its ids stay the same. It does not
        know the Greek final sigma that lower() writes, so texts with a capital sigma keep their case.
        """
        text = CLOSING.sub(r" \g<0>", text or "").replace("\n", " ")
        return (text if "\u03a3" in text else text.lower()).split(" ")

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.words(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        for first in range(0, len(new), ENCODED_AT_ONCE):
            part = new[first : first + ENCODED_AT_ONCE]
            found = self.model.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(part, found))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]
        if len(self.known) > KNOWN_WORDS:
            for word in new:
                del self.known[word]
        return ids

    def forget_rare_words(self) -> None:
        """Keeps the words met first, which are the common ones: a worker may wait long for its next partition."""
        self.known = dict(islice(self.known.items(), LASTING_WORDS))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that its words last over several partitions."""
    return WordTokenizer(path)


def best_cuts(at: list[int], penalty: list[int], room: int = ROOM, open_end: bool = False) -> list[int]:
    """Positions among `at` that split [at[0], at[-1]] into parts of at most room, at the least cost.

    A part costs its padding up to room and the penalty of the cut that ends it. With an open end more
    tokens will follow, so the last part costs nothing.
    """
    reach: deque[int] = deque()
    value, came = [at[0]], [0]
    for j in range(1, len(at)):
        while reach and value[reach[-1]] >= value[j - 1]:
            reach.pop()
        reach.append(j - 1)
        while at[reach[0]] < at[j] - room:
            reach.popleft()
        came.append(reach[0])
        value.append(value[reach[0]] + room + penalty[j])
    if open_end:
        came[-1] = min((i for i in range(len(at) - 1) if at[i] >= at[-1] - room), key=lambda i: value[i] - at[i])
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def possible_cuts(tokens: np.ndarray, document_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Cut positions and their penalties; no two neighbours are further apart than STRIDE."""
    cost = np.full(len(tokens) + 1, -1, np.int64)
    cost[::STRIDE] = INSIDE_SENTENCE
    cost[1:][np.isin(tokens, sentence_ends)] = AFTER_SENTENCE
    cost[document_ends] = 0
    cost[0] = cost[-1] = 0
    at = np.flatnonzero(cost >= 0)
    return at.tolist(), cost[at].tolist()


def pack(docs: DataFrame, tokenizer: str, room: int = ROOM) -> DataFrame:
    """Pieces of documents in sequences: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    `ids` are little-endian 32-bit token ids; every document ends with the id 1, so a null or empty text
    is that id alone. Every id lies in exactly one piece, and the pieces of a sequence leave no gap.
    Repeated rows are packed as often as they occur.
    """
    columns = T.StructType([docs.schema["doc_id"]])
    for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"):
        columns = columns.add(name, T.BinaryType() if name == "ids" else T.LongType())
    shape = to_arrow_schema(columns)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # document, tokens before these, tokens, all its tokens

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, waiting
            if not waiting:
                return
            tokens = np.concatenate([w[2] for w in waiting])
            ends = np.cumsum([len(w[2]) for w in waiting])
            cuts = best_cuts(*possible_cuts(tokens, ends, encode.sentence_ends), room, not last)
            if not last:
                cuts.pop()
            rows, k, begin = [], 0, 0
            for cut in cuts:
                at = begin
                while at < cut:
                    doc, before, own, total = waiting[k]
                    first = int(ends[k]) - len(own)
                    to = min(cut, int(ends[k]))
                    rows.append((doc, before + at - first, to - at, own[at - first : to - first].tobytes(), total, sequence, at - begin))
                    k += to == ends[k]
                    at = to
                begin, sequence = cut, sequence + 1
            rest = waiting[k:]
            if rest and (done := begin - (int(ends[k]) - len(rest[0][2]))):
                doc, before, own, total = rest[0]
                rest[0] = (doc, before + done, own[done:], total)
            waiting = rest
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), shape)], schema=shape)

        size = 0
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                for doc, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT))
                    waiting.append((doc, 0, ids, len(ids)))
                    size += len(ids)
                    if size >= CHUNK:
                        yield from flush(False)
                        size = sum(len(w[2]) for w in waiting)
        yield from flush(True)
        encode.forget_rare_words()

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(packed, columns)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum in place of the ids."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
