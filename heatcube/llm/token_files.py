"""Token ids in seekable binary files.

A file holds the documents of one range of ``doc_id``, in order.  It is a
sequence of Zstandard frames that any Zstandard tool can decompress:

* one independent frame per document: its ids as little-endian unsigned
  integers of 2 or 4 bytes;
* a skippable frame: the width of an id (1 byte) and every ``doc_id`` (8 bytes
  each);
* a skippable frame with the seek table of Zstandard's seekable format: per
  document frame its compressed size, decompressed size and checksum (the low
  32 bits of XXH64), then the number of frames, a flag byte and a magic number.

A reader takes the two tables from the end of the file and decompresses only
the documents it wants.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatcube.llm.common import read, text_of
from heatcube.llm.pieces import PieceTable
from heatcube.llm.token_counts import runs
from heatcube.sources.tables import keep, new_run_dir

SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class WordEncoder:
    """Encodes Arrow string arrays with a tokenizer that never joins text across white space.

    Each distinct word goes through the tokenizer once; texts are then put
    together from the ids of their words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.ids("a b") != self.ids("a") + self.ids("b") or self.ids(" \n"):
            raise ValueError(f"not a tokenizer that drops white space: {path}")
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.table = PieceTable(self.tokenizer)

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and where each text's ids end."""
        words = pc.ascii_split_whitespace(texts)
        ends = np.asarray(words.offsets)[1:] - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        ids, first, lengths = self.table.find(coded.dictionary)
        codes = coded.indices.to_numpy()
        counts = lengths[codes]
        word_ends = np.append(0, np.cumsum(counts))
        at = np.arange(word_ends[-1]) + np.repeat(first[codes] - word_ends[:-1], counts)
        return ids[at], word_ends[ends]


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], dtype="<u4").tobytes() + content


class TokenFileWriter:
    """Writes one file; documents arrive in the order of their ids."""

    def __init__(self, sink, width: int):
        self.sink, self.width = sink, width
        self.packer = zstandard.ZstdCompressor(level=3)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        content = ids.astype(f"<u{self.width}").tobytes()
        packed = self.packer.compress(content)
        self.sink.write(packed)
        self.doc_ids.append(doc_id)
        self.entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        names = bytes([self.width]) + np.array(self.doc_ids, dtype="<i8").tobytes()
        self.sink.write(_skippable(SKIPPABLE, names))
        footer = np.uint32(len(self.entries)).astype("<u4").tobytes() + bytes([HAS_CHECKSUMS]) + np.array(SEEKABLE, "<u4").tobytes()
        self.sink.write(_skippable(SEEK_TABLE, np.array(self.entries, dtype=ENTRY).tobytes() + footer))
        self.sink.close()


class TokenFileReader:
    """Reads documents of one file from a seekable source."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, io.SEEK_END)
        count, flags, magic = np.frombuffer(self._at(end - 9, 9), dtype=[("n", "<u4"), ("flags", "u1"), ("magic", "<u4")])[0]
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a seekable token file")
        table = end - 9 - int(count) * ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, end - 9 - table), dtype=ENTRY)
        names = table - 8 - 8 * int(count)
        self.width = self._at(names - 1, 1)[0]
        self.doc_ids = np.frombuffer(self._at(names, 8 * int(count)), dtype="<i8")
        self.offsets = np.append(0, np.cumsum(self.entries["packed"].astype(np.int64)))
        self.unpacker = zstandard.ZstdDecompressor()

    def _at(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's document number ``i``."""
        entry = self.entries[i]
        packed = self._at(int(self.offsets[i]), int(entry["packed"]))
        content = self.unpacker.decompress(packed, max_output_size=int(entry["size"]))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"damaged frame of document {self.doc_ids[i]}")
        return np.frombuffer(content, dtype=f"<u{self.width}")

    def documents(self, wanted: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """``doc_id`` and ids of the wanted documents that the file has."""
        for i in np.flatnonzero(np.isin(self.doc_ids, np.fromiter(wanted, dtype=np.int64))):
            yield int(self.doc_ids[i]), self.document(i)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, order: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Encode whole texts and write them below ``folder``; returns the list of files.

    The list has ``part, path, n_docs, n_ids, start``: the files in the given
    ``order`` of the documents, and the ids in all files before each.  ``end_id`` closes every
    document.  A null text is empty.  Rows without a ``doc_id`` are left out;
    rows that repeat one are all written, next to each other.  A file that a
    failed task left behind is not in the list.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        writer, n_ids, path = None, 0, ""
        for batch in batches:
            for part in runs(batch):
                if writer is None and len(part):
                    path = f"{folder}/{uuid.uuid4().hex}.tokens.zst"
                    files, name = FileSystem.from_uri(path)
                    files.create_dir(os.path.dirname(name), recursive=True)
                    writer = TokenFileWriter(files.open_output_stream(name, compression=None), encoder.width)
                ids, ends = encoder.encode(part["text"])
                for doc_id, own in zip(part["doc_id"].to_pylist(), np.split(ids, ends[:-1]), strict=True):
                    writer.add(doc_id, np.append(own, np.array(end_id, dtype=own.dtype)))
                    n_ids += len(own) + 1
        if writer is not None:
            writer.close()
            row = {"part": [TaskContext.get().partitionId()], "path": [path], "n_docs": [len(writer.doc_ids)], "n_ids": [n_ids]}
            yield pa.RecordBatch.from_pydict(row)

    places = [f"_{i}" for i in range(len(order))]
    ordered = (
        docs.filter(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(order)])
        .repartitionByRange(*places)
        .sortWithinPartitions(*places)
        .select("doc_id", "text")
    )
    files = keep(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the listed files.

    ``start`` counts the ids of all documents before it, and the checksum is
    that of the ids as little-endian unsigned 32-bit integers.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                source, name = FileSystem.from_uri(path)
                with source.open_input_file(name) as file:
                    reader = TokenFileReader(file)
                    counts = reader.entries["size"].astype(np.int64) // reader.width
                    checks = [zlib.crc32(reader.document(i).astype("<u4").tobytes()) for i in range(len(counts))]
                columns = [reader.doc_ids, start + np.cumsum(counts) - counts, counts, np.array(checks, dtype=np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start", "part").repartitionByRange(max(1, files.count()), "part").select("path", "start")
    return spread.mapInArrow(scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 1, order: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Write the tokens of ``docs`` to the shared work folder and read them back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, path, end_id, order))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus files, with their number and checksum."""
    return stored_tokens(read(spark, tables_dir, "documents"))
