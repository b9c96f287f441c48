"""Queries that run each corpus operator on a full table in a data directory, with defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import recipe
from mailsift.llm.decontamination import Decontamination
from mailsift.llm.language_id import LanguageProfiles
from mailsift.llm.line_dedup import LineDedup
from mailsift.llm.near_dedup import NearDuplicates
from mailsift.llm.quality import THRESHOLD
from mailsift.llm.recipe import held_out, read_corpus_table
from mailsift.llm.secret_scan import PATTERN_KINDS, scan_secrets
from mailsift.llm.simhash import SimHash
from mailsift.llm.source_divergence import SourceDivergence
from mailsift.llm.substring_dedup import remove_repeated_passages
from mailsift.llm.vector_search import quantized, top_inner_products


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = LanguageProfiles.fit(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a digest of each cleaned text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents selected for each epoch by the domain, language and source mixture."""
    return recipe.plan_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).selection()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and locate its closest match."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    closest = F.expr(
        "array_min(transform(leaks, it -> struct(it.partial, it.edits, it AS it)))"
    )
    return (
        Decontamination()
        .find_leaks(docs, items)
        .select(
            "doc_id",
            (F.size("leaks") > 0).alias("contaminated"),
            F.size("leaks").cast("bigint").alias("n_items"),
            closest.it.item_id.alias("closest_item"),
            closest.it.edits.alias("edits"),
            closest.it.start.alias("start_word"),
            closest.it.end.alias("end_word"),
            closest.it.partial.alias("partial"),
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for embeddings with an id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantized("embedding", scale=256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of its pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document.

    The maximum edit distance is 2 for lines of 36 or more characters, 1 for 24 to 35, otherwise 0.
    """
    return LineDedup().apply(read_corpus_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each one's offset, length and checksum."""
    return recipe.write_tokens_with_digests(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = recipe.fit_quality_model(spark, data_dir).score(docs)
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return NearDuplicates().classes(read_corpus_table(spark, data_dir, "documents"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences and each source's top 200 overused terms, by language."""
    return SourceDivergence().audit(read_corpus_table(spark, data_dir, "documents"))


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Fingerprints are connected when their Hamming distance is at most 3.
    """
    components = SimHash().components(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )
