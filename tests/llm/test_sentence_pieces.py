"""Piece ids against the sentencepiece library, and the round trip."""

import os
import random

import pyarrow as pa
import pytest

from heatcube.llm import sentence_pieces

# Characters with several forms, spaces of all kinds, and strings that look like pieces.
PARTS = ["'", "s", "re", "a", "Z", "É", "ß", "中", "中国", "1", "½", " ", "  ", "   ", "\n", "\t", "\xa0", "　", ".", "́", "😀"]
PARTS += ["▁", "▁▁", "\x00", "<s>", "<0x0A>", "<unk>", "the", "ing"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tricky():
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.choice([0, 1, 2, 3, 5, 9, 30, 1500]))) for _ in range(500)]


def test_ids_equal_the_library(path, tricky):
    encoder = sentence_pieces.PieceEncoder(path)
    assert encoder.encode(pa.array(tricky)).to_pylist() == encoder.library.encode(tricky)
    assert encoder.encode(pa.array(tricky)[7:9]).to_pylist() == encoder.library.encode(tricky[7:9])


def test_a_wrong_id_stops_the_job(path):
    with pytest.raises(AssertionError, match="another way"):
        sentence_pieces.PieceEncoder(path).check(pa.array(["a word"]), pa.array([[1, 2]]))


def test_texts_come_back(spark, path, tricky):
    rows = [*enumerate(tricky), (900, None), (900, None), (901, "x" * 100_000), (None, "a")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, ids string")
    encoded = sentence_pieces.encode_pieces(docs, path, decoded=True)
    found = encoded.collect()
    assert sorted(map(repr, sentence_pieces.decode_pieces(encoded, path).collect())) == sorted(map(repr, found))
    # A literal piece mark is read as a space.
    expected = [(i, (text or "").replace("▁", " ")) for i, text in rows]
    assert sorted([(r["doc_id"], r["text"]) for r in found], key=repr) == sorted(expected, key=repr)
    assert sentence_pieces.encode_pieces(docs.limit(0), path).count() == 0
