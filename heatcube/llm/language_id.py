"""Language identification in two levels.

Linear support vector machines first choose the language family and then,
inside it, the language.  On each level there is one machine per pair of
choices, trained only on texts of that pair, and the choice with most wins is
taken.  Closely related languages so get machines of their own.

Features are the relative frequencies of three-byte sequences, hashed to a
fixed number of buckets.  A margin is then the mean weight of a text's
sequences, which whole texts of any length yield in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatcube.llm.common import read
from heatcube.llm.token_counts import runs
from heatcube.sources.tables import keep

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

BUCKETS = 1 << 14
#: Labelled texts per language that the machines are fitted on at most.
SAMPLE_DOCS = 300
#: Machines fitted at the same time.
FITS_AT_ONCE = 4
#: Bytes of text scored at once, at least one document.
RUN_BYTES = 2 << 20
#: The answer for texts without letters.
UNDETERMINED = "und"


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all three-byte sequences in ``texts``, and where each text's sequences end.

    A-Z count as a-z.  Texts are framed by spaces, so short ones have sequences too.
    """
    framed = pc.binary_join_element_wise(" ", pc.ascii_lower(texts), "  ", "")
    _, offsets, data = framed.buffers()
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    ends = np.frombuffer(offsets, dtype=np.int32)[framed.offset + 1 : framed.offset + len(framed) + 1]
    mixed = raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA77 + raw[2:] * 0xC2B2AE3D
    # The last two sequences of each text run into the next one; a bucket of their own leaves them out.
    buckets = np.append(mixed >> np.uint32(18), [0, 0]).astype(np.int32)
    buckets[np.concatenate([ends - 1, ends - 2])] = BUCKETS
    return buckets, ends


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, ends = sequences(batch["text"])
        rows = []
        for own in np.split(buckets, ends[:-1]):
            at, counts = np.unique(own[own < BUCKETS], return_counts=True)
            rows.append({"at": at, "share": counts / counts.sum()})
        yield pa.RecordBatch.from_arrays(
            [batch["lang"], pa.array([r["at"] for r in rows], pa.list_(pa.int32())), pa.array([r["share"] for r in rows], pa.list_(pa.float64()))],
            names=["lang", "at", "share"],
        )


class LanguageModel:
    """Weights of the machines, one column each, and the pair of choices that each decides."""

    def __init__(self, languages: list[str]):
        self.languages = sorted(languages)
        self.families = sorted({FAMILY_OF.get(x, x) for x in languages})
        self.pairs: dict[tuple[str, str], int] = {}
        self.weights = np.zeros((BUCKETS + 1, 0), dtype=np.float32)
        self.biases = np.zeros(0)

    def members(self, family: str) -> list[str]:
        return [x for x in self.languages if FAMILY_OF.get(x, x) == family]

    def add(self, pair: tuple[str, str], weights: np.ndarray, bias: float) -> None:
        self.pairs[pair] = len(self.biases)
        self.weights = np.column_stack([self.weights, np.append(weights, 0)]).astype(np.float32)
        self.biases = np.append(self.biases, bias)

    def choose(self, margins: np.ndarray, choices: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The position of the choice with most wins, and the smallest margin of its wins."""
        wins = np.zeros((len(margins), len(choices)))
        least = np.full((len(margins), len(choices)), np.inf)
        for i, j in combinations(range(len(choices)), 2):
            margin = margins[:, self.pairs[choices[i], choices[j]]]
            for at, own in ((i, margin), (j, -margin)):
                wins[:, at] += own > 0
                least[:, at] = np.where(own > 0, np.minimum(least[:, at], own), least[:, at])
        best = wins.argmax(axis=1)
        return best, least[np.arange(len(margins)), best]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, and a confidence from 0 to 1."""
        buckets, ends = sequences(texts)
        starts = np.append(0, ends[:-1])
        sums = np.column_stack([np.add.reduceat(w[buckets], starts) for w in self.weights.T]) if self.pairs else np.zeros((len(ends), 0))
        margins = sums / np.maximum(1, ends - starts - 2)[:, None] + self.biases
        family, sure = self.choose(margins, self.families)
        language = np.empty(len(ends), dtype=object)
        for i, name in enumerate(self.families):
            rows = np.flatnonzero(family == i)
            members = self.members(name)
            own, own_sure = self.choose(margins[rows], members)
            language[rows] = np.array(members, dtype=object)[own]
            sure[rows] = np.minimum(sure[rows], own_sure)
        return language, 1 / (1 + np.exp(-2 * np.minimum(sure, 20)))


def train(labelled: DataFrame) -> LanguageModel:
    """Fit the machines on at most ``SAMPLE_DOCS`` texts per language of ``doc_id, text, lang``.

    The sample takes the smallest hashes of ``doc_id``, so it is the same on every run.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= SAMPLE_DOCS)
    # Bounded by the sample size, so the texts stay where they are.
    texts = labelled.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("text", "lang")
    vector = F.udf(lambda at, share: SparseVector(BUCKETS, at, share), VectorUDT())
    rows = keep(texts.mapInArrow(_frequencies, "lang string, at array<int>, share array<double>"), "language-sample")
    languages = [r["lang"] for r in rows.select("lang").distinct().collect()]
    model = LanguageModel(languages)
    sample = rows.coalesce(2).select("lang", vector("at", "share").alias("features")).persist()

    def fit(first: list[str], second: list[str]) -> tuple[np.ndarray, float]:
        pair = sample.filter(F.col("lang").isin(first + second)).withColumn("label", F.col("lang").isin(first).cast("double"))
        machine = LinearSVC(maxIter=15, regParam=0.001).fit(pair)
        return machine.coefficients.toArray(), machine.intercept

    choices = {(a, b): (model.members(a), model.members(b)) for a, b in combinations(model.families, 2)}
    for family in model.families:
        choices.update({(a, b): ([a], [b]) for a, b in combinations(model.members(family), 2)})
    # Each machine is many short jobs on a small sample, so several are fitted at once.
    with ThreadPool(FITS_AT_ONCE) as pool:
        for pair, fitted in zip(choices, pool.starmap(fit, choices.values())):
            model.add(pair, *fitted)
    sample.unpersist()
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    Only ``text`` is looked at.  Null texts and texts without a letter are
    ``und`` with score 0, and so is every text if the model knows no language.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score")])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, RUN_BYTES):
                texts = part["text"].fill_null("")
                known = pc.match_substring_regex(texts, r"\p{L}") if model.languages else pa.array([False] * len(texts))
                languages, scores = model.predict(texts) if model.languages else ([None] * len(texts), np.zeros(len(texts)))
                found = [pc.if_else(known, pa.array(languages, pa.string()), UNDETERMINED), pc.if_else(known, pa.array(scores), 0.0)]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names=[*part.schema.names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(label, T.StructType([*docs.schema.fields, *added]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from training."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    return identify(docs.select("doc_id", "text"), train(labelled)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
