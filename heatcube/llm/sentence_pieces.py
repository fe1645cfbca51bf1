"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters.  An agenda holds the adjacent pairs that
make a piece of the vocabulary, best score first and leftmost among equals.
The best pair is merged and its new neighbours enter the agenda, until it is
empty.  Two characters that stand together in no piece are never merged, so
texts are cut there.  Each distinct part of an Arrow batch, mostly a word, runs
through the agenda once, and texts are put together from the ids of their words.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from heatcube.llm.common import read, text_of
from heatcube.llm.token_counts import runs

#: How the vocabulary writes a space.
SPACE = "▁"
#: Distinct words that a worker remembers at most.
MEMORY = 300_000


class PieceEncoder:
    """Encodes Arrow string arrays as the model's own library does, without begin and end ids."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.vocab_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        ordinary = [
            i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))
        ]
        self.ids = {names[i]: i for i in ordinary}
        self.ranks = {names[i]: -self.library.get_score(i) for i in ordinary}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        across = any(SPACE in name.lstrip(SPACE) for name in self.ids)
        plain = self.library.normalize(" ｆ  a\n") == f"{SPACE}{SPACE}ｆ{SPACE}{SPACE}a\n"
        if across or not plain or not all(map(self.library.is_byte, self.bytes)) or any(map(self.library.is_unused, range(size))):
            raise ValueError(f"not a merge-type model that keeps texts as they are and falls back to bytes: {path}")
        # Whether a text can be cut between two bytes: ASCII characters that are neighbours in no piece, and any before a space.
        self.cuts = np.zeros((256, 256), dtype=bool)
        self.cuts[:128, :128] = self.cuts[:, 32] = True
        for a, b in set(chain.from_iterable(pairwise(name.replace(SPACE, " ")) for name in self.ids)):
            if a < "\x80" and b < "\x80":
                self.cuts[ord(a), ord(b)] = False
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> bytes:
        """The 32-bit ids of one word, in which spaces are written as ``SPACE``."""
        ranks = self.ranks
        parts: list[str] = list(word)
        count = len(parts)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        agenda = [(ranks[pair], i, pair) for i in range(count - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # A part that was merged since is empty or longer, and the pair is no longer there.
            if not parts[left] or right >= count or len(parts[left]) + len(parts[right]) != len(pair):
                continue
            parts[left], parts[right] = pair, ""
            follower = after[left] = after[right]
            if follower < count:
                before[follower] = left
                if (new := pair + parts[follower]) in ranks:
                    heappush(agenda, (ranks[new], left, new))
            leader = before[left]
            if leader >= 0 and (new := parts[leader] + pair) in ranks:
                heappush(agenda, (ranks[new], leader, new))
        found = array("i")
        for part in filter(None, parts):
            own = self.ids.get(part)
            found.extend([self.bytes[b] for b in part.encode()] if own is None else [own])
        return found.tobytes()

    def word_ids(self, words: list[str]) -> list[bytes]:
        found = []
        for word in words:
            ids = self.known.get(word)
            if ids is None:
                ids = self.merge(word.replace(" ", SPACE))
                if len(self.known) < MEMORY:
                    self.known[word] = ids
            found.append(ids)
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; ``texts`` has no nulls and less than 2 GB."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE, " ")
        # The library puts a space before each text that is not empty.
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        if data is None or ends[0] == ends[-1]:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        raw, ends = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]

        begins = np.empty(len(raw), dtype=bool)
        begins[1:] = self.cuts.ravel()[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
        begins[ends[:-1][ends[:-1] < len(raw)]] = True
        starts = np.flatnonzero(begins)
        cuts = np.append(starts, len(raw)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(raw)).dictionary_encode()

        own = self.word_ids(words.dictionary.to_pylist())
        lengths = np.fromiter(map(len, own), dtype=np.int64, count=len(own)) // 4
        ids = np.frombuffer(b"".join(own), dtype=np.int32)
        codes = words.indices.to_numpy()
        counts = lengths[codes]
        word_ends = np.append(0, np.cumsum(counts))
        at = np.arange(word_ends[-1]) + np.repeat((np.cumsum(lengths) - lengths)[codes] - word_ends[:-1], counts)
        text_ends = word_ends[np.searchsorted(starts, ends)]
        return pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), pa.array(ids[at]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """What the library makes of each list of ids."""
        values, ends = ids.flatten().to_numpy(), np.asarray(ids.offsets)
        parts = (values[start:end].tolist() for start, end in pairwise(ends - ends[0]))
        return pa.array([self.library.decode(own) if own else "" for own in parts], pa.string())

    def check(self, texts: pa.Array, found: pa.ListArray) -> None:
        """Raise an error if the library encodes a text in another way."""
        if self.library.encode(texts.to_pylist(), num_threads=1) != found.to_pylist():
            raise AssertionError("the library encodes a text in another way")


@cache
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, decoded: bool = False, checked: int = 1) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs``: the piece ids of its whole text.

    A null text is empty and has no ids.  Characters outside the vocabulary
    become the ids of their bytes.  With ``decoded``, ``text`` has what the ids
    decode to.  The first ``checked`` texts of every
    Arrow batch are encoded by the library too, and a difference stops the
    job.  Every worker reads the model from ``model_path``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for batch in batches:
            for number, part in enumerate(runs(batch)):
                found = encoder.encode(part["text"])
                if number == 0:
                    encoder.check(part["text"].slice(0, checked), found.slice(0, checked))
                columns = {"doc_id": part["doc_id"], "ids": found} | ({"text": encoder.decode(found)} if decoded else {})
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>{', text string' if decoded else ''}"
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(encode, schema)


def decode_pieces(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens`` with ``text``: what the library makes of each row's ``ids``."""
    carried = tokens.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _encoder(model_path).decode(batch["ids"])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return carried.mapInArrow(decode, f"{carried.schema.simpleString()[7:-1]}, text: string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's piece ids, and of the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read(spark, tables_dir, "documents"), path, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
