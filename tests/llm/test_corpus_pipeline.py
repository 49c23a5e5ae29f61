"""The stages of the text-corpus pipeline, on small made-up texts."""

import random

import pytest

import corpus_pipeline


def _text(rng, n_lines=6):
    return "\n".join(" ".join("".join(rng.choices("abcdeghilnoprst", k=6)) for _ in range(12)) for _ in range(n_lines))


def _documents(spark, rows):
    rows = [(doc_id, text, lang, "web", len(text or "")) for doc_id, text, lang in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """A folder with a made-up benchmark that no document holds."""
    folder = tmp_path_factory.mktemp("tables")
    items = [(1, "unseen question words that stand in no document at all here")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def _cleaned(spark, docs, tables_dir):
    """What is left for encoding."""
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir)
    return docs.collect()


def test_one_whole_text_of_many_copies_stays(spark, tables_dir):
    rng = random.Random(11)
    copied, others = _text(rng), [_text(rng) for _ in range(5)]
    rows = [(i, text, "en") for i, text in enumerate(others)] + [(i, copied, "en") for i in range(20, 45)]
    kept = {r.doc_id: r.text for r in _cleaned(spark, _documents(spark, rows), tables_dir) if r.text}
    assert kept == {**dict(enumerate(others)), 20: copied}


def test_documents_without_lang_or_doc_id_stay(spark, tables_dir):
    rng = random.Random(12)
    texts = [_text(rng) for _ in range(6)]
    rows = [(None if i < 2 else i, text, None) for i, text in enumerate(texts)] + [(50, "12 345 !", None), (51, None, None)]
    kept = _cleaned(spark, _documents(spark, rows), tables_dir)
    assert sorted(r.text for r in kept) == sorted(texts)
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 2, 3, 4, 5]


def test_extra_columns_keep_their_values_and_repeated_rows_stay_together(spark, tables_dir):
    rng = random.Random(13)
    texts = [_text(rng) for _ in range(8)]
    rows = [(i, text, "en", "a", "b", "c", "d") for i, text in enumerate(texts)] + 3 * [(0, texts[0], "en", "a", "b", "c", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lines string, language string, _doc string, document string")
    kept = _cleaned(spark, docs, tables_dir)
    assert sorted(map(tuple, kept)) == sorted(rows)


def test_runs_of_line_keys_leave_the_catalog(spark, tables_dir):
    docs = _documents(spark, [(i, "same line\nother", "en") for i in range(12)])
    corpus_pipeline.without_repeated_lines(spark, docs, tables_dir).count()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run")]
