"""Each stage of the corpus pipeline on made-up documents whose columns have names that the operators use."""

from __future__ import annotations

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans int, redacted string, times int, turn int, size int, column_0 int"
SECRET = "password = abcdefghijkl0"    # made up for the test


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "ab"[i % 2] if i % 5 else None, None, "s", i, "r", i, i, i, i) for i, t in enumerate(texts)], SCHEMA)


def test_stages_keep_columns_and_take_effect(spark, folder):
    texts = [f"clear sentence number {i} about one quiet topic of its own {i * i}" if i % 2 else f"zz%% ## {i} $$ zz%% ##" for i in range(40)]
    texts += [None, "", f"clear sentence with {SECRET} inside", texts[1], texts[1]]
    docs, seen = table(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.keep(stage(spark, docs, folder))
        seen[name] = docs.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.dtypes == before.dtypes
            assert all(r["spans"] == r["times"] == r["turn"] == r["column_0"] == r.doc_id for r in seen[name])
    good, one, masked, mixed, ids = seen.values()
    assert {r.doc_id for r in good} >= {1, 3, 39, 42, 43, 44} and not {r.doc_id for r in good} & {0, 2, 38}
    assert {1, 43, 44} & {r.doc_id for r in one} == {1}
    assert all(SECRET not in (r.text or "") for r in masked) and len(masked) == len(one)
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in masked} and len(ids) == len(mixed)


def test_stages_take_an_empty_table(spark, folder):
    docs = table(spark, ["x"]).where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.isEmpty()
        docs = table(spark, ["x"]).where("doc_id < 0")
