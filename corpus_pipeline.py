"""Turn raw documents into training token files: filter, deduplicate, decontaminate, mix, tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER

Each stage consumes the output of the previous one. Null text is treated as empty, nulls in
other columns are preserved, columns outside the ``documents`` schema are dropped, and empty
input produces empty output. See each operator's docstring for its tie-breaking rules.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift import build_session, scratch_scope
from mailsift.llm import Decontamination, NearDuplicates, recipe
from mailsift.sources.scratch import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Duplicate rows are kept or dropped together.

    The classifier is trained on the labelled documents in ``sf_dir``. If none are labelled as
    low quality, all rows are kept.
    """
    return recipe.fit_quality_model(spark, sf_dir).keep_good(
        docs.select(*recipe.DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows. Keep one lowest-id row per group."""
    return NearDuplicates().drop_duplicates(docs.select(*recipe.DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Duplicate rows are kept or dropped together."""
    benchmark = recipe.read_corpus_table(spark, sf_dir, "benchmark")
    return Decontamination().drop_contaminated(
        docs.select(*recipe.DOCUMENT_COLUMNS), benchmark
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by the mixture plan: drop each row, keep it once, or repeat it in a second epoch."""
    docs = docs.select(*recipe.DOCUMENT_COLUMNS)
    return recipe.plan_mixture(docs).apply(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, write the token files and return a manifest.

    The manifest lists each row's location, length and checksum, and is also published to the
    store. Training reads the rows ordered by ``epoch``, then ``draw``.
    """
    return recipe.write_mixture_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and print the output document and token counts as one line of JSON."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    args = parser.parse_args()
    spark = build_session({recipe.TOKEN_FOLDER_SETTING: args.tokens})
    with scratch_scope(spark):
        size_aggs = F.count("*").alias("documents"), F.zeroifnull(
            F.sum("n_tokens")
        ).alias("tokens")
        print(json.dumps(run(spark, args.data).agg(*size_aggs).first().asDict()))


if __name__ == "__main__":
    main()
