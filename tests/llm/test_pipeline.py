"""The corpus pipeline, stage by stage and as a whole, on odd rows with clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["n_words", "_q_x", "kept", "spans", "size", "taken", "row", "number", "component_id", "_mix_key"]


@pytest.fixture(scope="module")
def docs(spark):
    def prose(i, n=60):
        return " ".join(f"w{(i * 7919 + k * k * 31) % 9973}" for k in range(n))

    rows = [(i, prose(i), "en", f"s{i % 3}") for i in range(60)]
    rows += [(100, prose(1), "en", "s1"), (101, None, "en", "s1"), (102, "", None, None), (103, "too short", "en", "s0")]
    # A made-up address.
    rows += [(104, prose(200) + " write to jane.doe@example.com", None, None), (None, prose(300, 3000), "de", "s2"), rows[5], rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.select("*", *(F.lit(f"own {name}").alias(name) for name in CLASHING))


def test_stages_keep_columns(spark, docs):
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, "").checkpoint()
        assert rows.schema.simpleString() == docs.schema.simpleString()
        assert rows.select(CLASHING).distinct().collect() == docs.select(CLASHING).distinct().collect()
        ids = {r.doc_id for r in rows.collect()}
        assert ids.isdisjoint({101, 102, 103})
    assert 100 not in ids
    assert not rows.where("text like '%jane.doe%'").count()


def test_whole_run(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("length > 0").count() == packed.count() > 60
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
