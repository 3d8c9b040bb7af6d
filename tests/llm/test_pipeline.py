"""Tests for each corpus pipeline stage, using synthetic clean and low-quality documents."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfspark.sources.folders import materialise
from shelfspark.sources.tables import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text

CLEAN = range(90)
JUNK = range(100, 130)
COPIES = range(200, 210)


def write_corpus(spark, output_dir, rows, labels):
    documents = create_small_df(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA)
    conflicting_columns = [
        f"'mine' AS {name}" for name in ("row", "copies", "lang_pred")
    ]
    documents.selectExpr("*", *conflicting_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    def make_document(key, seed, suffix=""):
        lang = ("en", "de")[seed % 2]
        return (
            key,
            generate_text(seed, 100 + seed, lang) + suffix,
            lang,
            ("a", "b", None)[seed % 3],
        )

    rows = [make_document(key, key) for key in CLEAN] + [make_document(5, 5)]
    rows += [
        (key, generate_text(key, 100).upper().replace(" ", "$$$ "), "en", "a")
        for key in JUNK
    ]
    rows += [make_document(key, key % 3, " more" * (key % 2)) for key in COPIES]
    rows += [(300, None, None, None), (301, "", "en", "a")]
    labels = [(key, int(key in CLEAN)) for key in (*CLEAN, *JUNK)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    results = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialise(stage(spark, [*results.values()][-1], data_dir))
    return results


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_intermediate_stages_preserve_schema_and_row_values(stages):
    input_df, *intermediate_dfs, _ = stages.values()
    for df in intermediate_dfs:
        assert df.dtypes == input_df.dtypes and df.subtract(input_df).isEmpty()


def test_drops_low_quality_and_duplicates_but_keeps_clean_documents(stages):
    assert count_doc_ids(stages["quality"]).keys().isdisjoint(JUNK)
    assert count_doc_ids(stages["language"]) == Counter([*CLEAN, 5, *COPIES])
    assert count_doc_ids(stages["near_duplicates"]) == Counter(CLEAN)


def test_language_stage_drops_texts_without_letters(spark, stages, data_dir):
    filtered_df = corpus_pipeline.keep_known_languages(spark, stages["input"], data_dir)
    assert count_doc_ids(stages["input"]) - count_doc_ids(filtered_df) == Counter(
        [300, 301]
    )


def test_language_stage_drops_long_texts_in_unknown_languages(spark, stages, data_dir):
    # The Finnish sentence and the keyboard gibberish are synthetic test data.
    unknown_texts = [
        "Eilen illalla kävelimme järven rannalla. " * 80,
        "asdf qwer zxcv hjkl uiop " * 200,
    ]
    texts = [*unknown_texts, generate_text(400, 8), generate_text(401, 3000, "de")]
    rows = [(key, text, None, "a", None) for key, text in enumerate(texts, start=400)]
    docs = stages["input"].unionByName(
        create_small_df(spark, rows, DOCUMENT_SCHEMA), True
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert count_doc_ids(docs) - count_doc_ids(filtered_df) == Counter(
        [300, 301, 400, 401]
    )


def test_mix_matches_target_shares_and_is_fully_packed(stages):
    word_counts = Counter()
    for row in stages["mixing"].collect():
        word_counts[row.source] += len(row.text.split())
    shares = {
        source: 8 * count / word_counts.total() for source, count in word_counts.items()
    }
    assert shares == pytest.approx({"a": 5, "b": 2, None: 1}, abs=0.1)
    assert count_doc_ids(stages["packing"].filter("piece = 0")) == count_doc_ids(
        stages["mixing"]
    )


def test_full_run_matches_stage_by_stage_output(spark, stages, data_dir):
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(stages["packing"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
