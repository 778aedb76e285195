"""Stages of the corpus pipeline on small tables with odd rows."""

import tempfile

import corpus_pipeline
from skewstar.llm.near_dedup import near_duplicates
from tests.llm.test_pairs_and_search import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars int, removed int, row_number long"


def table(spark, rows: list[tuple]):
    """Stored documents from ``(doc_id, text, lang)``; other columns are made up."""
    folder = tempfile.mkdtemp(prefix="skewstar-docs-")
    full = [(i, text, lang, "made up", len(text or ""), n, -n) for n, (i, text, lang) in enumerate(rows)]
    spark.createDataFrame(full, DOCS).repartition(3).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def kept(df) -> list[int]:
    """Which rows remain, by the number that ``table`` gave them."""
    return sorted(r.removed for r in df.collect())


def test_language_keeps_every_text_with_letters(spark):
    rows = [(1, "one text", None), (1, prose(1, 50), None), (None, "é", None), (4, None, None), (5, "", None), (6, "1 2 3", None)]
    docs = table(spark, rows)
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns and kept(found) == [0, 1, 2]
    labelled = table(spark, [(i, prose(1, 30), "aa") for i in range(9)] + [(None, "words", None), (1, "-", "aa")])
    found = corpus_pipeline.identify_language(spark, labelled, "")
    assert kept(found) == [*range(10)] and {r.lang for r in found.collect()} == {"aa"}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    copy, clean = prose(2, 300), prose(3, 300)
    rows = [(7, copy, "a"), (7, copy, "a"), (7, clean, "a"), (None, copy, "a"), (None, prose(4, 300), "a"), (8, None, "a"), (9, "", "a")]
    docs = table(spark, rows)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    remaining = [r.text for r in found.collect()]
    assert found.columns == docs.columns
    assert remaining.count(copy) == 1 and len(remaining) == near_duplicates(table(spark, [(n, *r[1:]) for n, r in enumerate(rows)])).select("component_id").distinct().count()
    assert clean in remaining and prose(4, 300) in remaining


def test_repeated_passages_are_cut_once_for_rows_without_ids(spark):
    passage = prose(5, 80)
    rows = [(None, f"{prose(10 + i, 40)} {passage} {prose(20 + i, 40)}", "a") for i in range(4)] + [(1, None, "a"), (1, "", "a")]
    found = corpus_pipeline.cut_repeated_passages(spark, table(spark, rows), "")
    middle = passage[100:-100]
    assert kept(found) == [*range(6)] and sum(middle in (r.text or "") for r in found.collect()) == 1


def test_only_rows_with_a_benchmark_item_go(spark, scratch):
    item = prose(6, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{prose(7, 50)} {item} {prose(8, 50)}", "a"), (1, prose(7, 50), "a"), (None, item, "a"), (None, "other", "a"), (2, None, "a")]
    found = corpus_pipeline.drop_benchmark_leaks(spark, table(spark, rows), scratch)
    assert kept(found) == [1, 3, 4]


def test_empty_tables_pass_every_stage(spark, scratch):
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table(spark, [(1, "x", "a")]).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
