"""Token counts of whole texts for byte-level BPE tokenizers.

The rules that cut a text into pieces before BPE are compiled into a
deterministic transducer over character kinds.  Texts run through it in equal
chunks, all at once: each chunk yields the map from every possible start state
to its end state, a parallel prefix scan composes the maps into the true start
states, and a second run marks the transitions at which a piece begins.  Each
of these carries the token count of its piece, which the tokenizer itself
gives once per distinct piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.llm.common import read, text_of
from heatcube.llm.pieces import PieceTable

#: Bytes of text that one vectorised run takes, at least one document.
RUN_BYTES = 4 << 20
#: Characters in a chunk.
CHUNK = 512

# Character kinds.  The letters that can follow an apostrophe in 's 't 'm 'd
# 're 've 'll are kinds of their own.
LETTER, SHORT, R_OR_V, L, E, NUMBER, SPACE, BLANK, OTHER, QUOTE = range(10)
# States, by what was read last.  FRESH: the next character begins a piece.
# TICK: a piece's first character is an apostrophe.  TICK_RV and TICK_L: one
# more letter decides whether it is a contraction.
WORD, DIGITS, SIGNS, TICK, TICK_RV, TICK_L, FRESH, AFTER_SPACE, AFTER_BLANK = range(9)
STATES, KINDS = 9, 10
#: What a transition marks: a piece begins here, or at the character before.
HERE, BEFORE = 1, 2
UNKNOWN = 255


def _transition(state: int, kind: int) -> tuple[int, int]:
    """The next state, and the marks of the transition."""
    letter = kind <= E
    if state == TICK and letter:
        after = {SHORT: FRESH, R_OR_V: TICK_RV, L: TICK_L}.get(kind)
        return (WORD, HERE) if after is None else (after, 0)
    if state in (TICK_RV, TICK_L):
        if kind == (E if state == TICK_RV else L):
            return FRESH, 0
        after, marks = _transition(WORD, kind)
        return after, marks | BEFORE
    if kind in (SPACE, BLANK):
        after = AFTER_SPACE if kind == SPACE else AFTER_BLANK
        return after, 0 if state in (AFTER_SPACE, AFTER_BLANK) else HERE
    after = WORD if letter else {NUMBER: DIGITS, OTHER: SIGNS, QUOTE: TICK}[kind]
    if state == AFTER_SPACE:  # the last space belongs to the piece that follows
        return (SIGNS if kind == QUOTE else after), BEFORE
    if state == AFTER_BLANK:
        return after, BEFORE | HERE
    if state in (SIGNS, TICK) and after in (SIGNS, TICK):
        return SIGNS, 0
    return after, 0 if state == after else HERE


@cache
def compiled() -> tuple[np.ndarray, np.ndarray]:
    """Next states and marks by ``kind * STATES + state``.

    Kinds from ``KINDS`` on are those of a text's first character, which
    begins a piece whatever came before.
    """
    pairs = [_transition(FRESH if first else state, kind) for first in (0, 1) for kind in range(KINDS) for state in range(STATES)]
    after, marks = np.array(pairs, dtype=np.uint8).T
    return np.ascontiguousarray(after), np.ascontiguousarray(marks)


def piece_marks(kinds: np.ndarray) -> np.ndarray:
    """Which characters begin a piece, for kinds as ``compiled`` takes them."""
    after, marks = compiled()
    n = len(kinds)
    chunks = max(1, -(-n // CHUNK))
    steps = np.zeros(chunks * CHUNK, dtype=np.uint8)
    steps[:n] = kinds
    steps *= STATES
    steps = np.ascontiguousarray(steps.reshape(chunks, CHUNK).T)

    maps = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], chunks, axis=1)
    for step in steps:
        maps = after[maps + step]
    reach = 1
    while reach < chunks:  # maps[:, i] then covers the chunks from i - 2 * reach + 1 to i
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    state = np.full(chunks, FRESH, dtype=np.uint8)
    state[1:] = maps[FRESH, :-1]
    found = np.empty_like(steps)
    for i, step in enumerate(steps):
        at = state + step
        found[i] = marks[at]
        state = after[at]
    found = found.T.ravel()[:n]
    begins = (found & HERE).astype(bool)
    begins[:-1] |= (found[1:] & BEFORE).astype(bool)
    return begins


class TokenCounter:
    """Counts the tokens of Arrow string arrays exactly as the tokenizer would."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        cutter = rules["pre_tokenizer"] or {}
        plain = all(not t[k] for t in rules["added_tokens"] for k in ("lstrip", "rstrip", "single_word"))
        if rules["normalizer"] or cutter.get("type") != "ByteLevel" or cutter["add_prefix_space"] or not cutter["use_regex"] or not plain:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"].encode() for t in rules["added_tokens"]]
        self.pieces = PieceTable(self.tokenizer)
        self.kinds = np.full(0x110000, UNKNOWN, dtype=np.uint8)
        for kind, characters in ((SHORT, "stmd"), (R_OR_V, "rv"), (L, "l"), (E, "e"), (SPACE, " "), (QUOTE, "'")):
            self.kinds[[ord(c) for c in characters]] = kind
        self.learn(np.flatnonzero(self.kinds[:128] == UNKNOWN))

    def learn(self, characters: np.ndarray) -> None:
        """Find each character's kind from the number of pieces it makes next to letters, digits and spaces."""
        kinds = {3: LETTER, 4: NUMBER, 5: OTHER, 6: BLANK}
        for at in characters:
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str("a{0}1 {0}x".format(chr(at)))
            self.kinds[at] = kinds[len(pieces)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; ``texts`` has no nulls and less than 2 GB."""
        texts = texts.cast(pa.string())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        if data is None or ends[0] == ends[-1]:
            return np.zeros(len(texts), dtype=np.int64)
        raw = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]

        at = np.flatnonzero((raw & 0xC0) != 0x80)
        kinds = self.kinds_of(raw, at)
        fresh = np.zeros(len(raw) + 1, dtype=bool)
        fresh[ends[:-1]] = True
        inner = self.mark_added(raw, ends, fresh)
        kinds[fresh[at]] += KINDS
        begins = piece_marks(kinds)
        starts = at[begins]
        if inner is not None:
            starts = starts[~inner[starts]]

        cuts = np.append(starts, len(raw)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(raw)).dictionary_encode()
        _, _, counts = self.pieces.find(pieces.dictionary)
        totals = np.append(0, np.cumsum(counts[pieces.indices.to_numpy()]))
        return np.diff(totals[np.searchsorted(starts, ends)])

    def kinds_of(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The kinds of the characters that start at ``at`` in UTF-8 ``raw``."""
        lead = raw[at]
        kinds = self.kinds[lead]
        wide = np.flatnonzero(lead >= 0x80)
        if len(wide):
            points = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)[wide]
            new = np.unique(points)
            self.learn(new[self.kinds[new] == UNKNOWN])
            kinds[wide] = self.kinds[points]
        return kinds

    def mark_added(self, raw: np.ndarray, ends: np.ndarray, fresh: np.ndarray) -> np.ndarray | None:
        """Mark in ``fresh`` where added tokens start and end; returns the bytes inside them."""
        inner, whole = None, raw.tobytes()
        for token in self.added:
            found = whole.find(token)
            while found >= 0:
                end = found + len(token)
                if np.searchsorted(ends, found, "right") == np.searchsorted(ends, end, "left"):
                    inner = np.zeros(len(raw) + 1, dtype=bool) if inner is None else inner
                    fresh[[found, end]] = True
                    inner[found + 1 : end] = True
                    found = whole.find(token, end)
                else:  # it would run over the end of a text
                    found = whole.find(token, found + 1)
        return inner


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def sizes(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; null has none."""
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def runs(batch: pa.RecordBatch, most: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``most`` bytes of ``text`` each, or one row."""
    ends = np.cumsum(sizes(batch["text"]))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs``.

    Whole texts count, without added begin or end tokens, truncation or
    padding; a special token's string inside a text counts as that token.  A
    null text is empty and has no tokens.  Every worker reads the tokenizer
    from ``tokenizer_path``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            for part in runs(batch):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes(part["text"])), pa.array(counter.count(part["text"]))],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_of().alias("text"))
    return texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Token counts of every document, and whether they exceed a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
