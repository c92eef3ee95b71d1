"""Every operator and pipeline stage on odd tables: nulls, empty and very long texts, repeated rows, clashing names, no rows.

All rows below are made up for the tests.
"""

from __future__ import annotations

import pytest

import corpus_pipeline
from loadsmith.llm import decontamination, html_text, jaccard, mixing, neighbours, resampling, toxicity
from loadsmith.session import run_dir

#: Names that the operators use for their own columns.
CLASHING = ["id", "score", "copy", "words", "seed", "start", "key", "spans", "component_id", "rate", "n_rows", "label"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING)
LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(60_000))
ITEM = "which of the seven rivers named in the old song reaches the northern sea before the first snow falls"
TEXTS = [
    (1, "a plain text about the weather in the hills and the rain that fell there all day"),
    (1, "a plain text about the weather in the hills and the rain that fell there all day"),
    (2, "a plain text about the weather in the hills and the rain that fell there all day"),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (6, "one"),
    (7, LONG),
    (8, f"so they asked {ITEM} and nobody knew"),
    (9, "write to ann@example.org or call +44 20 7946 0958 about the MIT License 𝄞"),
    (None, "a row without an id that still has some words to read"),
    (None, None),
]


def _docs(spark, texts):
    rows = [(i, t, None, None if k % 4 == 0 else "web", None if t is None else len(t), *["x"] * len(CLASHING)) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(params=["odd", "empty"])
def docs(request, spark):
    return _docs(spark, TEXTS if request.param == "odd" else [])


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with the tables that the stages read beside the documents."""
    root = run_dir(spark, "odd-tables")
    labels = [(1, 1, 0), (6, None, None), (9, 0, 1), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (None, "two words")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _ids(df, name="doc_id"):
    return sorted((r[name] for r in df.select(name).collect()), key=lambda i: (i is None, i))


def test_groups_of_odd_documents(docs):
    got = {(r.doc_id, r.component_id) for r in jaccard.jaccard_groups(docs).where("doc_id is not null").collect()}
    assert got == ({(i, 1 if i == 2 else i) for i in range(1, 10)} if docs.count() else set())


def test_passages_samples_and_mixtures_of_odd_documents(spark, docs, tables):
    ids = _ids(docs)
    assert _ids(decontamination.find_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))) == [i for i in ids if i == 8]
    assert decontamination.find_passages(docs, _docs(spark, []), item_id_col="doc_id").isEmpty()
    good = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").select("doc_id")
    assert set(_ids(resampling.resample(docs, good))) <= set(ids)
    mixed = mixing.mix_sources(docs, total=40.0 * len(ids))
    assert mixed.columns == [*docs.columns, "copy_"] and set(_ids(mixed)) == set(ids)


def test_odd_pages(spark):
    article = "<html><body><nav><a href='/'>Home</a></nav><article><h1>Rain</h1><p>It rained &amp; rained in the hills all day.</p></article></body></html>"
    htmls = [article, article, None, "", "no markup", "<p>open <div", "<div>" * 3000 + "deep", "<script>var a = '<p>';</script>"]
    pages = spark.createDataFrame([(i, None, h, "x", "x") for i, h in enumerate(htmls)], "page_id long, url string, html string, text string, node string")
    rows = {r.page_id: r.text for r in html_text.extract_text(pages.select("page_id", "url", "html"), html_text.train(pages)).collect()}
    assert rows.keys() == set(range(len(htmls))) and None not in rows.values()
    assert rows[0] == rows[1] == "Rain\nIt rained & rained in the hills all day." and rows[2] == rows[3] == rows[7] == ""
    nothing = pages.limit(0)
    assert html_text.extract_text(nothing.select("page_id", "url", "html"), html_text.train(nothing)).isEmpty()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [1.0, 0.0], [0.0, 2.0], None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame([(i, v, 0.5, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score double, shard int")
    found = neighbours.nearest(table, table.vec_id >= 0).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)}
    assert neighbours.nearest(table.limit(0), table.vec_id >= 0).isEmpty()


def test_stages_keep_clean_odd_documents(spark, docs, tables):
    ids = _ids(docs)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        assert out.columns[: len(docs.columns)] == docs.columns
        kept[name] = _ids(out)
    assert kept["near duplicates"] == sorted(set(ids) - {2, None}) + [i for i in ids if i is None]
    assert kept["benchmark decontamination"] == [i for i in ids if i != 8]
    assert kept["personal data"] == ids
    assert set(kept["toxicity"]) <= set(ids) and set(kept["source mixture"]) <= set(ids)
