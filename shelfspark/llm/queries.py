"""Predefined queries that each apply one corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.html_text import with_main_text
from shelfspark.llm.jaccard_join import find_similar_components
from shelfspark.llm.language import fit_language_model, with_language
from shelfspark.llm.license_rules import SIGNATURES, VERSIONED, Rule
from shelfspark.llm.licenses import scan_licenses
from shelfspark.llm.mixing import cyclic_weights, mix_sources, prose_weight, word_count
from shelfspark.llm.neighbours import find_nearest_neighbours
from shelfspark.llm.packing import tokenize_into_pieces, pack_pieces
from shelfspark.llm.pivot_dedup import find_near_duplicate_vectors
from shelfspark.llm.quality import fit_quality_model, with_quality
from shelfspark.llm.token_store import ids_checksum, read_token_store, write_token_store
from shelfspark.llm.tokens import get_tokenizer_path
from shelfspark.sizing import repartition_if_small
from shelfspark.sources.folders import materialise, new_shared_path
from shelfspark.sources.tables import table_path

# The license report counts every match of these phrases, even if another rule overrides it.
BASE_PHRASES = (
    Rule(VERSIONED, "mit", "mit", "under the mit license"),
    Rule(VERSIONED, "apache-2", "apache", "apache license version 2"),
    Rule(VERSIONED, "cc-by-nc", "nc", "cc by nc"),
)
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.5


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it if it has too few files to use all cores."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def is_held_out() -> Column:
    """Flag the third of the documents held out from training. Null ids are never held out."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with byte-level BPE and return the packed position of each piece."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_pieces(
        tokenize_into_pieces(documents, tokenizer_path, end_id=0, keep_ids=False)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses, and count and locate its `BASE_PHRASES` matches."""
    scanned = scan_licenses(read_corpus(spark, data_dir), (*BASE_PHRASES, *SIGNATURES))
    base_matches = F.filter("matches", lambda match: match["rule"] < len(BASE_PHRASES))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned.select("doc_id", F.inline(F.array("license"))).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first"]).cast("long").alias("first_word"),
        F.array_max(base_matches["first"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_similar_components(read_corpus(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings that share a label and have a cosine similarity of 0.93 or more."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return find_near_duplicate_vectors(embeddings, min_cosine=0.93)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by `SOURCE_WEIGHTS` and report the number of words sampled per document."""
    doc_stats = materialise(
        read_corpus(spark, data_dir).select(
            "doc_id",
            "source",
            word_count("text").alias("size"),
            prose_weight("text").alias("quality"),
        )
    )
    mixed = mix_sources(
        doc_stats, cyclic_weights(SOURCE_WEIGHTS), F.col("size"), F.col("quality")
    )
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the training split and score every document."""
    documents = read_corpus(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_quality_model(documents, labels.filter(~is_held_out()))
    return with_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language classifier on the training split and predict every document's language."""
    documents = read_corpus(spark, data_dir)
    model = fit_language_model(documents.filter(~is_held_out()))
    return with_language(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each piece's position."""
    return build_packing_layout(read_corpus(spark, data_dir), tokenizer_dir)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    store_path = out_dir or new_shared_path(spark, "tokens")
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_store(documents, store_path, tokenizer_path, end_id=1)
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", ids_checksum("token_ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return with_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
