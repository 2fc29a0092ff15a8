"""The whole pipeline over a small folder of tables with copies, nulls and odd column names."""

import random

import pytest

import corpus_pipeline

rng = random.Random(8)


def prose(n):
    return " ".join(f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.randint(0, 900)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    notice = "This made-up notice stands at the end of many documents"
    item = prose(40)
    texts = {i: f"{prose(120)}\n{notice}" for i in range(30)}
    texts |= {40 + i: texts[0] + " end" * i for i in range(3)}
    texts |= {50: None, 51: "", 52: "again and " * 100, 53: prose(200) + " " + item, 54: item}
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["src0", "src1"]), len(t or ""), "x", 0, "y") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, of string, leaf_key int, `row` string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none/documents.parquet")
    for place in (folder, f"{folder}/none"):
        spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{place}/benchmark.parquet")
    return folder


def test_each_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, tables), "stage")
        assert docs.columns == columns, name
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, deduped, distinct, clean = left
    assert set(good) == {*range(30), 40, 41, 42, 53}  # 50 to 52 and the short 54 go
    assert {i for i, t in deduped.items() if "notice" in t} == {40, 41, 42}  # the last two have a longer line
    assert set(distinct) == {*range(30), 53}  # 40 to 42 are like 0
    assert len(clean[53].split()) == 200 and {**clean, 53: distinct[53]} == distinct


def test_the_mixture_comes_from_the_documents(spark, tables):
    mixture = corpus_pipeline.run(spark, tables).collect()
    assert mixture and {r.doc_id for r in mixture} <= {*range(30), 53}


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, f"{tables}/none").count() == 0
