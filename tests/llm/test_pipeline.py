import random
from collections import Counter

import pytest

import corpus_pipeline
from cartwake.llm.corpus import table
from cartwake.llm.pieces.codec import decode_texts
from cartwake.llm.pieces.vocabulary import load_vocabulary
from cartwake.scratch import materialize_as_parquet
from tests.llm.rows import make_documents, with_clashing_columns, split_words


def test_each_stage_processes_previous_stage_output(spark, sample_capture):
    corpus = table(spark, sample_capture, "documents").drop("n_chars")
    non_toxic_docs = corpus.join(
        table(spark, sample_capture, "labels").filter("toxic = 0"), "doc_id"
    )
    english_docs = non_toxic_docs.filter("lang = 'en' AND length(text) > 2000")
    words = split_words(english_docs.orderBy("doc_id").first().text)
    text, long_text = (
        " ".join(random.Random(n).choices(words, k=n)) for n in (300, 400_000)
    )
    # Synthetic cases: clean, toxic, exact duplicate, near duplicate, and unknown-language texts.
    greek = "καλημέρα σε όλους τους φίλους που ήρθαν σήμερα στον κήπο μας"
    injected_texts = [
        text,
        f"{text} stupid idiot",
        text,
        f"{text} the end",
        "12 34",
        "",
        None,
        greek,
    ]
    rows = [(-100 + index, text) for index, text in enumerate(injected_texts)]
    rows += [rows[0], (None, long_text)]
    docs = with_clashing_columns(corpus.union(make_documents(spark, rows)))
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, sample_capture))
        assert docs.columns == columns
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    def get_injected_indices(stage_name):
        return sorted(
            n + 100
            for n in ids_by_stage[stage_name].elements()
            if n is not None and n < 0
        )

    assert get_injected_indices("toxicity") == [0, 0, 2, 3, 4, 5, 6, 7]
    assert get_injected_indices("language_id") == [0, 0, 2, 3]
    assert get_injected_indices("near_dedup") == [0]
    assert ids_by_stage["language_id"].total() == ids_by_stage["toxicity"].total() - 4
    assert ids_by_stage["near_dedup"][None] == 1
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["near_dedup"])
    assert set(ids_by_stage["mixing"].values()) == {1, 2}
    encoded = corpus_pipeline.encode(spark, docs, sample_capture)
    assert encoded.filter("lossless").count() == ids_by_stage["mixing"].total()


def test_output_decodes_to_original_texts(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    texts = dict(table(spark, sf_dir, "documents").select("doc_id", "text").collect())
    decoded = decode_texts(
        corpus_pipeline.run(spark, sf_dir), load_vocabulary()
    ).collect()
    assert decoded and all(row.text == texts[row.doc_id] for row in decoded)


@pytest.mark.parametrize("condition", ["false", "doc_id = 0"])
def test_handles_empty_or_single_document_corpus(
    spark, sample_capture, tmp_path, condition
):
    for name in ("documents", "labels"):
        df = table(spark, sample_capture, name).filter(condition)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = table(spark, str(tmp_path), "documents").count()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == expected


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    make_documents(spark, [(1, "one"), (2, "two")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls = []

    def filter_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id = 2")

    def fail_once_stage(spark, docs, sf_dir):
        calls.append("second")
        return (
            docs.filter("assert_true(doc_id = 0) IS NULL") if len(calls) == 2 else docs
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    argv = [str(tmp_path), f"{tmp_path}/output"]
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [["first", "1"], ["second", "1"]]
    assert spark.read.parquet(report[1][2]).select("text").collect() == [("two",)]
    corpus_pipeline.main(argv)
    assert calls == ["first", "second", "second"]
