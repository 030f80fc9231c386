"""SentencePiece encoding by a forward search over shared prefixes, and decoding.

Each distinct word of a batch, with its mark for the blank before it, is encoded once. The words are
visited in sorted order, which is a depth-first walk through their trie: for every prefix the search
keeps the best way to cut it into pieces, and the next word goes on from the longest prefix it shares
with the last one.

The models in use are merge (BPE) models, whose scores rank merges and do not add up. A cut is therefore
scored by whether merging keeps it: a piece may follow another only if merging the two texts together
gives those two pieces back. One cut of each prefix passes, the one that the merges produce.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from timberline.llm.common import read_table

MARK = "▁"
#: Words and pairs of pieces that a worker remembers, at most.
KNOWN_WORDS = 200_000
KNOWN_PAIRS = 300_000
#: Texts encoded together.
TEXTS = 300


class PieceCoder:
    """Encoder and decoder for a SentencePiece merge model with byte fallback and identity normalisation."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i)
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in every if not model.is_byte(i) and not special(i)}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths of the pieces that end in two characters, longest first; one character may be a piece too.
        self.lengths = {end: tuple(sorted(found | {1} if end[-1] in self.ids else found, reverse=True)) for end, found in lengths.items()}
        self.texts = [b"" if special(i) else model.id_to_piece(i).replace(MARK, " ").encode() for i in every]
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        self.words: dict[str, bytes] = {"": b""}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-ranked neighbours are merged until none are in the vocabulary."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                return parts
            _, i = min(ranked)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, left: str, right: str) -> bool:
        """Whether merging left + right gives the two pieces back."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids, as little-endian 32-bit numbers, of each word."""
        out: dict[str, bytes] = {}
        last, ends, ids = "", [""], [b""]  # for each prefix of the last word: its last piece, and its ids
        known, pairs, spelled = self.lengths, self.pairs, {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        for word in sorted(words):
            shared = len(os.path.commonprefix((last, word)))
            del ends[shared + 1 :], ids[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in known.get(word[max(end - 2, 0) : end]) or known.get(word[end - 1]) or ():
                    start = end - length
                    piece = word[start:end] if start >= 0 else ""
                    if piece in spelled:
                        left = ends[start]
                        if not start or (pairs[left, piece] if (left, piece) in pairs else self.follows(left, piece)):
                            ids.append(ids[start] + spelled[piece])
                            break
                else:  # no piece: the character's bytes
                    piece = word[end - 1]
                    ids.append(ids[end - 1] + b"".join(self.bytes[b].to_bytes(4, "little") for b in piece.encode("utf-8", "replace")))
                ends.append(piece)
            out[word], last = ids[-1], word
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [re.findall(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+", MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = self.encode_words(list(set().union(*split).difference(self.words)))
        self.words.update(new)
        out = [b"".join(map(self.words.__getitem__, words)) for words in split]
        if len(self.words) > KNOWN_WORDS:
            for word in new:
                del self.words[word]
        return out

    def decode(self, ids: bytes | None) -> str:
        """The text of ids; the blank that encoding puts first is taken off again."""
        data = b"".join(map(self.texts.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    """One coder for each worker process, so that its words last over several partitions."""
    return PieceCoder(path)


def _with_column(docs: DataFrame, column: str, into: str, kind: T.DataType, convert: Callable[[list], list]) -> DataFrame:
    """Adds (or replaces) a column made from another by convert, which gets the values of a few hundred rows at a time.

    Rows leave a worker in such parts too, so it never holds the results of a whole batch.
    """
    kept = docs.drop(into)
    columns = T.StructType([*kept.schema.fields, T.StructField(into, kind)])
    shape = to_arrow_schema(columns)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                new = pa.array(convert(part[column].to_pylist()), shape.field(into).type)
                yield pa.RecordBatch.from_arrays([*part.columns, new], names=shape.names)

    return kept.mapInArrow(add, columns)


def encode(docs: DataFrame, model: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Adds the piece ids of a text column as binary, four little-endian bytes each; empty for null and empty texts."""
    return _with_column(docs, text, into, T.BinaryType(), lambda texts: piece_coder(model).encode(texts))


def decode(docs: DataFrame, model: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Adds the text of a column of piece ids."""
    return _with_column(docs, ids, into, T.StringType(), lambda rows: [piece_coder(model).decode(x) for x in rows])


def model_file(name: str = "piece_bpe_32k.model") -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them gives the text back."""
    docs = encode(read_table(spark, folder, "documents").select("doc_id", "text"), model_file())
    back = decode(docs, model_file(), into="back")
    return back.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_pieces"),
        F.col("back").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"),
        "ids",
    )
