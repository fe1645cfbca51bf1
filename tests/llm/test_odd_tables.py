"""Every operator gives a defined result for empty tables, nulls, repeats and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heatcube.llm import (
    benchmark_leaks,
    exact_copies,
    language_id,
    near_duplicates,
    repeated_lines,
    secrets,
    source_mixing,
    token_counts,
    token_files,
    web_archive,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PHRASE = "one two three four five six seven eight nine ten"
ROWS = [
    (1, PHRASE, "en", "a", 1),
    (1, PHRASE, "en", "a", 1),  # a repeated row
    (2, PHRASE, None, None, None),
    (3, None, "en", "a", None),
    (4, "", "de", "b", 0),
    (5, " \n\t ", "de", "b", 4),
    (6, "z " * 50_000, "de", "b", 1),
    (7, "12 34 !", "xx", "b", 1),
]
#: Names that the operators use themselves.
CLASHES = ["n", "digest", "sketch", "value", "group", "epoch", "size", "head", "row", "words", "kept", "start", "tokens", "score", "window"]



def items(docs):
    rows = [(1, PHRASE), (2, None), (3, "z z z z z z z z"), (None, PHRASE), (4, "too short")]
    return docs.sparkSession.createDataFrame(rows, "item_id long, text string")


OPERATORS = {
    "secrets": lambda d: secrets.find_secrets(d),
    "copies": lambda d: exact_copies.mark_copies(d),
    "lines": lambda d: repeated_lines.remove_repeated_lines(d),
    "mixing": lambda d: source_mixing.mix(d),
    "token files": lambda d: token_files.stored_tokens(d),
    "leaks": lambda d: benchmark_leaks.find_leaks(d, items(d)),
    "token counts": lambda d: token_counts.count_tokens(d, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"),
    "languages": lambda d: language_id.identify(d, language_id.train(d.filter("lang IS NOT NULL AND length(text) > 1"))),
    "near duplicates": lambda d: near_duplicates.near_duplicates(d),
}


def documents(spark, rows):
    df = spark.createDataFrame(rows, DOCUMENTS)
    return df.withColumns({c: F.lit("clash") for c in CLASHES})


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, name):
    found = OPERATORS[name](documents(spark, ROWS)).select("doc_id").collect()
    ids = {r["doc_id"] for r in found}
    if name == "leaks":
        assert ids == {1, 2, 6}
    else:
        assert ids == {1, 2, 3, 4, 5, 6, 7} and len(found) >= len(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_without_id_do_not_fail(spark, name):
    found = OPERATORS[name](documents(spark, [(None, PHRASE, "en", "a", 1), (1, "other words", "de", None, 1)]))
    assert {r["doc_id"] for r in found.select("doc_id").collect()} - {None} == ({1} if name != "leaks" else set())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](documents(spark, [])).count() == 0


def test_archive_of_odd_pages(spark, scratch):
    schema = "page_id long, url string, html string, digest string, n long"
    for rows in ([], [(1, None, None, "x", 1), (2, "http://[bad", "", "x", 1), (2, "http://[bad", "", "x", 1), (None, "u", "h", "x", 1)]):
        pages = spark.createDataFrame(rows, schema)
        archives = web_archive.write_archives(pages, scratch, F.lit(0))
        found = web_archive.capture_history(web_archive.write_runs(archives, scratch), scratch).collect()
        assert [r["page_id"] for r in found] == [r[0] for r in rows if r[0] is not None]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_pipeline_stages(spark, tmp_path, rows):
    spark.createDataFrame([(1, "an item of the benchmark that no document has")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == "near duplicates":
            ids = [r["doc_id"] for r in docs.collect()]
            assert len(ids) == len(set(ids))  # one of the repeated rows is left
    # 1 and 2 are equal, and 3, 4, 5 and 7 have no letter.
    assert {r["doc_id"] for r in docs.collect()} == ({1, 6} if rows else set())
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == docs.count()
