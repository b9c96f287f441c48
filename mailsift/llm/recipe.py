"""Corpus table schemas and the settings used by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.mixing import Level, Mixture, with_reading_order
from mailsift.llm.quality import QualityModel
from mailsift.llm.token_store import TokenStore
from mailsift.llm.tokenizing import TokenizerSpec
from mailsift.sources.scratch import new_scratch_path
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Config key for the token output directory. Defaults to a new one under the checkpoint directory.
TOKEN_FOLDER_SETTING = "spark.mailsift.tokenFolder"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
READING_ORDER_TABLE = "reading_order"

# Mixture settings. Documents have no domain, so it is derived from the source, defaulting to web.
SOURCES_BY_DOMAIN = {
    "news": ("src10", "src11", "src12", "src13", "src14"),
    "forum": ("src15", "src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "news": 0.27, "forum": 0.18}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02
MAX_EPOCHS = 2.0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on labelled documents in ``data_dir``, excluding the holdout."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityModel.fit(*(table.filter(~held_out()) for table in tables))


def plan_mixture(docs: DataFrame) -> Mixture:
    """Plan a reweighted mixture whose token budget is the number of tokens in ``docs``.

    Sources are weighted equally within each language.
    """
    domains = [
        F.when(F.col("source").isin(*names), d)
        for d, names in SOURCES_BY_DOMAIN.items()
    ]
    levels = [
        Level("domain", F.coalesce(*domains, F.lit("web")), DOMAIN_WEIGHTS),
        Level("lang", F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source", F.col("source")),
    ]
    return Mixture.plan(docs, levels, max_epochs=MAX_EPOCHS)


def write_tokens_with_digests(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to token files and read back each document's offset, length and checksum."""
    return _read_digests(_write_token_store(docs))


def write_mixture_with_digests(docs: DataFrame) -> DataFrame:
    """Like ``write_tokens_with_digests``, but add the reading order and publish it to the store."""
    store = _write_token_store(docs)
    order = with_reading_order(_read_digests(store))
    snapshot = (
        Snapshot.latest(store.spark, store.path)
        .put(READING_ORDER_TABLE, order)
        .publish()
    )
    return snapshot.table(READING_ORDER_TABLE)


def _write_token_store(docs: DataFrame) -> TokenStore:
    spark = docs.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_scratch_path(
        spark, "tokens"
    )
    tokenizer = TokenizerSpec.load(TOKENIZER_FILE, END_OF_DOCUMENT, wordwise=True)
    return TokenStore.write(docs, output_dir, tokenizer)


def _read_digests(store: TokenStore) -> DataFrame:
    digest = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", digest)
