"""The stages from raw documents to packed sequences. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(900, None), (901, ""), (902, " \n\n "), (903, "12 ... !"), (903, "12 ... !")]


def prose(seed, words=60):
    """Different sentences for each seed, one a line."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("ka to mi re su lo ven dar".split(), k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(" ".join(made[i:i + 12]) + ".\n" for i in range(0, words, 12))


@pytest.fixture
def docs(spark):
    return lambda rows: spark.createDataFrame([(i, t, "aa", None, None) for i, t in rows], SCHEMA)


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with a benchmark of one item, and one without text."""
    spark.createDataFrame([(1, prose(77, 24)), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


CLEAN = [(i, prose(i)) for i in range(12)]


def kept(stage, spark, df, tables):
    result = stage(spark, df, tables)
    assert result.columns == df.columns
    return sorted((r.doc_id, r.text) for r in result.collect())


def test_texts_without_letters_go(spark, docs, tables):
    assert kept(P.known_language, spark, docs(CLEAN + ODD), tables) == CLEAN


def test_lines_of_earlier_documents_go(spark, docs, tables):
    repeated = prose(3).splitlines(keepends=True)[1]
    rows = CLEAN + [(50, prose(50) + repeated), (51, repeated), (52, prose(3))]
    found = kept(P.new_lines, spark, docs(rows + ODD), tables)
    assert [r for r in found if r[0] < 900] == CLEAN + [(50, prose(50))]
    assert {i for i, _ in found if i >= 900} >= {900, 901}  # nothing was taken from these


def test_new_texts_are_made_once(spark, docs, tables):
    plan = P.new_lines(spark, docs(CLEAN), tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_one_document_of_each_group_stays(spark, docs, tables):
    near = prose(5, 240)
    rows = CLEAN + [(60, near), (61, near + "vendar"), (62, near), (63, prose(2))]
    found = kept(P.one_of_each_group, spark, docs(rows), tables)
    assert found == CLEAN + [(60, near)]
    # texts without words resemble nothing
    assert {i for i, _ in kept(P.one_of_each_group, spark, docs(rows + ODD), tables)} >= {900, 901, 902, 903}


def test_documents_with_benchmark_passages_go(spark, docs, tables):
    rows = CLEAN + [(70, prose(70) + prose(77, 24).upper() + prose(71))]
    assert kept(P.not_in_benchmark, spark, docs(rows), tables) == CLEAN
    assert len(kept(P.not_in_benchmark, spark, docs(rows + ODD), tables)) == len(CLEAN + ODD)


def test_all_kept_documents_are_packed(spark, docs, tables, tokenizer_dir):
    known = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    rows = CLEAN + [(80, prose(80, 3000))] + ODD[:4]
    pieces = {}
    for r in P.packed(spark, docs(rows), tables).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32))
    assert set(pieces) == {i for i, _ in rows}
    for i, text in rows:
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 0]
        expected = [(k, len(ids[k:k + 2048]), zlib.crc32(np.array(ids[k:k + 2048], "<u4").tobytes())) for k in range(0, len(ids), 2048)]
        assert sorted(pieces[i]) == expected


def test_places_in_sequences_need_no_python(spark, docs, tables):
    plan = P.packed(spark, docs(CLEAN), tables)._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_all_stages_in_a_row(spark, docs, tables):
    rows = CLEAN + [(50, prose(3)), (60, prose(60) + prose(77, 24))] + ODD
    docs(rows).write.parquet(f"{tables}/documents.parquet")
    assert {r.doc_id for r in P.run(spark, tables).collect()} == {i for i, _ in CLEAN}


def test_stages_without_documents(spark, docs, tables):
    for _, stage in P.STAGES:
        assert stage(spark, docs([]), tables).count() == 0
