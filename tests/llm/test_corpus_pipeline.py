"""The corpus stages, with odd rows, clashing column names and empty tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from quarry.llm import language, sharding, warc
from quarry.llm.store import shared_folder

SCHEMA = "kept string, doc_id long, text string, source string, copies string, start string, within string, mixed_id long, document string, size string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents, labels and benchmark; and one with the same tables, empty."""
    rng = random.Random(4)
    good = lambda n: " ".join(rng.choice(["river", "stone", "garden", "letter", "winter", f"name{rng.randrange(500)}"]) for _ in range(n)) + "."
    bad = lambda n: " ".join(rng.choice(["WIN", "$$$", "click", "casino", f"code{rng.randrange(500)}"]) for _ in range(n)) + " !!!"
    item = good(40)
    texts = [good(80) if i % 2 else bad(80) for i in range(120)] + [None, "", "  "]
    texts += [texts[1], texts[1] + " End.", good(30) + " " + item + " " + good(30)]
    marks = ("k", "c", "s", "w", 5, "d", "z")
    rows = [("k", i, t, f"s{i % 3}" if i % 7 else None, *marks[1:]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[5]], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{full}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty, texts


def test_stages_keep_other_columns(spark, tables):
    folder, _, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    wanted = {1: lambda ids: ids >= {i for i in range(120) if i % 2} and not ids & {0, 2, 4, 120, 121, 122}, 2: lambda ids: 1 in ids and not ids & {123, 124}, 3: lambda ids: 125 not in ids and 1 in ids}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        rows = docs.collect()
        assert rows and {(r["kept"], r["copies"], r["start"], r["within"], r["mixed_id"], r["document"], r["size"]) for r in rows} == {("k", "c", "s", "w", 5, "d", "z")}
        assert all(r["text"] == texts[r["doc_id"]] for r in rows)
        assert wanted.get(number, bool)({r["doc_id"] for r in rows})
        assert docs.columns[:10] == [c.split()[0] for c in SCHEMA.split(", ")]
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_empty_tables_give_an_empty_corpus(spark, tables):
    assert corpus_pipeline.run(spark, tables[1]).collect() == []


def test_a_model_without_languages_names_none(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.fit_language_model(docs)).collect()
    assert [(r["language"], r["score"], r["accepted"]) for r in found] == [("und", 0.0, False)]


def test_shards_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "text", "a", "b") for i in range(9)], "doc_id long, text string, start string, within string")
    assert {(r["start"], r["within"]) for r in sharding.assign_shards(docs, shared_folder(spark), shards=2).collect()} == {("a", "b")}


def test_archives_stay_whole_when_files_are_limited(spark):
    pages = spark.createDataFrame([(i, "http://a.example/", f"<p>{i}</p>") for i in range(40)], "page_id long, url string, html string").coalesce(1)
    path = shared_folder(spark)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "5")
    try:
        warc.write_archives(pages, path)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted(r["page_id"] for r in warc.read_archives(spark, path).collect()) == list(range(40))
