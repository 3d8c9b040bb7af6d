"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor recomputes only part
of one stage. All stages but the last return their rows unmodified, including any extra columns.

Every stage reads the full text, treats null text as empty, and returns no rows for empty input.
The filters treat duplicate rows identically, and their score thresholds are inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.jaccard_join import drop_near_duplicates
from shelfspark.llm.language import fit_language_model, with_language
from shelfspark.llm.mixing import (
    cyclic_weights,
    mix_sources,
    prose_weight,
    repeat_rows,
    word_count,
)
from shelfspark.llm.quality import fit_quality_model, with_quality
from shelfspark.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    is_held_out,
    build_packing_layout,
    read_corpus,
)
from shelfspark.sources.folders import materialise, materialise_result
from shelfspark.sources.tables import table_path

MIN_LANGUAGE_CONFIDENCE = 0.65
MIN_LANGUAGE_FIT = 0.6


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels`; keep all rows if there are none."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = fit_quality_model(docs, labels.filter(~is_held_out()))
    scored = with_quality(_nest_original_row(docs), model)
    return scored.filter(F.col("quality_score") >= QUALITY_THRESHOLD).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not confidently match a corpus language.

    One language must clearly outscore the others, and must fit the text nearly as well as it fits
    its training texts. This rejects gibberish and unknown languages, though a closely related one
    may pass. If no training document has a language label, all rows are kept.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs
    scored = with_language(_nest_original_row(docs), model)
    is_confident = F.col("lang_score") >= MIN_LANGUAGE_CONFIDENCE
    return scored.filter(is_confident & (F.col("lang_fit") >= MIN_LANGUAGE_FIT)).select(
        "row.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one lowest-id row per near-duplicate group, plus all rows with no words or no id."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights; each document appears 0 to 3 times and keeps its id."""
    weights = cyclic_weights(SOURCE_WEIGHTS)
    mixed = mix_sources(
        _nest_original_row(docs), weights, word_count("text"), prose_weight("text")
    )
    return repeat_rows(mixed).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row's chunks to training sequences, including duplicates and empty texts."""
    return build_packing_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`; empty input returns no rows."""

    def run_stages() -> DataFrame:
        docs = read_corpus(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialise(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialise_result(spark, run_stages)


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Copy each row into a `row` struct to preserve it when operators add or overwrite columns."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
