"""Stages of the corpus pipeline on made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline

from .odd_rows import documents, words


def saved(tmp_path, **tables) -> str:
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_classifier_learns_from_documents_that_are_gone(spark, tmp_path):
    texts = [words(k, 80) if k % 3 else words(k, 80).replace(" ", "%%% ") for k in range(300)]
    labels = spark.createDataFrame([(7 * k + 3, int(k % 3 > 0)) for k in range(200)], "doc_id long, quality int")
    root = saved(tmp_path, documents=documents(spark, texts), labels=labels)
    left = documents(spark, texts).where("doc_id >= 1403 or (doc_id - 3) div 7 % 3 > 0")  # no document labelled bad
    kept = {r.doc_id for r in corpus_pipeline.quality_classifier(spark, left, root).collect()}
    assert kept == {7 * k + 3 for k in range(300) if k % 3}


def test_repeated_rows_and_null_ids_pass_each_stage_once(spark, tmp_path):
    docs = documents(spark, [words(k, 80) for k in range(40)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    lost = docs.where("doc_id = 10").selectExpr("cast(null as long) doc_id", "concat(reverse(text), ' x') text", "lang", "source", "n_chars")
    odd = docs.union(docs.where("doc_id < 100")).union(lost).union(lost)
    root = saved(tmp_path, documents=odd, labels=labels)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, odd, root)
        ids = [r.doc_id for r in (out.where("start = 0") if "start" in out.columns else out).collect()]  # a packed text may be in pieces
        made = [i for i in ids if i is None or i >= 1 << 62]
        assert len(made) == 1 and made[0] is not None, name
        assert sorted(set(ids) - set(made)) == [7 * k + 3 for k in range(40)], name
        assert len(ids) == 41, name


def test_of_rows_with_one_id_the_one_with_text_stays(spark):
    rows = [(1, None, "en", "a", 0), (1, "made up", "en", "a", 7), (2, "other", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(corpus_pipeline.one_row_per_id(docs).collect()) == [rows[1], rows[2]]


def test_only_long_repeats_are_cut(spark):
    phrase, passage = words(900, 20), words(901, 60)
    texts = [f"{words(2 * k, 60)} {shared} {words(2 * k + 1, 60)}" for k, shared in enumerate([phrase, phrase, passage, passage])]
    got = {r.doc_id: r.text for r in corpus_pipeline.repeat_removal(spark, documents(spark, texts), "").collect()}
    assert [got[7 * k + 3] for k in range(3)] == texts[:3]
    assert passage not in got[24] and len(got[24]) <= len(texts[3]) - len(passage)


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(1, t, "en", "a", 0) for t in ("one text", "another", "another", None)] + [(2, None, "en", "a", 0)] * 2
    got = corpus_pipeline.one_row_per_id(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")).collect()
    assert sorted((r.text or "", r.doc_id < 1 << 62) for r in got) == [("", True), ("another", False), ("one text", True)]


def test_every_stage_takes_columns_of_any_name(spark, tmp_path):
    names = ["n_removed", "_kept", "kept", "kept_text", "key", "id", "part", "row", "score", "n_words", "component_id", "x_length", "with space", "a.b"]
    docs = documents(spark, [words(k, 80) for k in range(12)]).withColumns({c: F.lit(c) for c in names})
    root = saved(tmp_path, documents=docs.drop("with space", "a.b"), labels=spark.createDataFrame([], "doc_id long, quality int"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root)
        assert {r.doc_id for r in out.collect()} == {7 * k + 3 for k in range(12)}, name
        if name != "packing":
            assert out.columns == docs.columns and out.where(" and ".join(f"`{c}` = '{c}'" for c in names)).count() == 12, name


def test_whole_run_keeps_the_good_documents_once(spark, tmp_path):
    good = [words(k, 90) for k in range(60)]
    texts = [*good, *good[:5], *(words(k, 80).replace(" ", "%%% ") for k in range(100, 106)), "too short", None]
    labels = spark.createDataFrame([(7 * k + 3, int(k < 65)) for k in range(71)], "doc_id long, quality int")
    packed = corpus_pipeline.run(spark, saved(tmp_path, documents=documents(spark, texts), labels=labels)).collect()
    assert {r.doc_id for r in packed} == {7 * k + 3 for k in range(60)}
    assert sum(len(r.ids) for r in packed) == 4 * sum(r.doc_tokens for r in packed if r.start == 0)
