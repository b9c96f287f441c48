"""Discover spam themes by clustering subjects on shared terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.clustering import UNCLUSTERED, spherical_k_means
from mailsift.operators.counting import explode_tokens
from mailsift.operators.lookup import Lookup, TableSize
from mailsift.operators.ordering import top_n_per_group
from mailsift.operators.sampling import DEFAULT_SEED
from mailsift.operators.scoring import aggregate_tokens
from mailsift.sources.scratch import stage

# Theme ID for subjects that share no term with any other message.
MISCELLANEOUS = 0


def find_themes(
    messages: DataFrame,
    max_themes: int = 20,
    typical_terms: int = 8,
    seed: int = DEFAULT_SEED,
    dimensions: int = 1 << 16,
    max_passes: int = 50,
) -> DataFrame:
    """Cluster messages with a ``subject`` and ``tokens`` into at most ``max_themes`` themes.

    Returns one row per theme, numbered from 1 by descending size, with its count of ``messages``,
    ``share`` of the total, distinct token sets (``wordings``), ``typical_terms`` and most frequent
    subject (``example_subject``). Each message is counted in exactly one row. ``passes`` and
    ``converged`` report whether clustering converged within ``max_passes`` iterations.

    Messages with the same token set are merged into one weighted point for spherical k-means.
    Its TF-IDF vector includes every term that occurs in more than one message, hashed into
    ``dimensions`` features to support any vocabulary size.
    """
    top_subject = F.min(F.struct((-F.col("count")).alias("rarity"), "subject"))
    token_sets = (
        messages.groupBy(
            "subject", F.array_sort(F.array_distinct("tokens")).alias("tokens")
        )
        .count()
        .groupBy("tokens")
        .agg(F.expr("sum(count) AS messages"), top_subject.alias("commonest"))
    )
    points = stage(
        _with_features(stage(token_sets, "wordings"), dimensions), "theme-points"
    )
    clustering = spherical_k_means(
        points, "messages", max_themes, dimensions, seed, max_passes
    )
    clustered = stage(clustering.points.drop("features"), "clustered")
    cluster_stats = clustered.groupBy("cluster").agg(
        F.expr("sum(messages) AS size"),
        F.expr("count(*) AS wordings"),
        F.expr("min(commonest).subject AS example_subject"),
    )
    is_unclustered = F.col("cluster") == UNCLUSTERED
    size_window = Window.orderBy(is_unclustered, F.desc("size"), "example_subject")
    theme_id = F.when(is_unclustered, MISCELLANEOUS).otherwise(
        F.row_number().over(size_window)
    )
    cluster_stats = cluster_stats.select(
        "*", theme_id.alias("theme"), F.expr("sum(size) OVER () AS total")
    )

    size_lookup = Lookup(cluster_stats, ["cluster"], TableSize(max_themes + 1)).select(
        "size", "total"
    )
    top_terms = _typical_terms(clustered, size_lookup, typical_terms)
    return cluster_stats.join(top_terms, "cluster", "left").selectExpr(
        "theme",
        "size AS messages",
        "size / total AS share",
        "wordings",
        "ifnull(typical_terms, array()) AS typical_terms",
        "example_subject",
        f"{clustering.passes} AS passes",
        f"{clustering.converged} AS converged",
    )


def _with_features(token_sets: DataFrame, dimensions: int) -> DataFrame:
    """Add ``features``: the hash index and IDF weight of each term found in multiple messages."""
    idf = F.log1p(token_sets.count() / F.count("*"))
    shared_terms = (
        explode_tokens(token_sets)
        .groupBy("term")
        .agg(idf.alias("value"), F.expr("sum(messages) AS uses"))
        .filter("uses > 1")
        .select(
            "term", F.pmod(F.hash("term"), F.lit(dimensions)).alias("index"), "value"
        )
    )
    features = F.expr(
        "collect_list(struct(index, value)) FILTER (WHERE index IS NOT NULL)"
    )
    keyed = token_sets.selectExpr(
        "*", "md5(array_join(tokens, ' ')) AS key", "tokens AS words"
    )
    term_lookup = Lookup.measured(stage(shared_terms, "shared-terms"), "term")
    points = aggregate_tokens(
        keyed, ["key"], term_lookup, [F.sort_array(features).alias("features")]
    )
    return points.selectExpr("words AS tokens", "messages", "commonest", "features")


def _typical_terms(clustered: DataFrame, size_lookup: Lookup, count: int) -> DataFrame:
    """Return each cluster's top terms, scored by in-cluster frequency and lift over the corpus."""
    term_counts = (
        explode_tokens(clustered)
        .groupBy("cluster", "term")
        .agg(F.expr("sum(messages) AS uses"))
        .selectExpr("*", "sum(uses) OVER (PARTITION BY term) AS all_uses")
    )
    relevance = F.expr("uses / size * ln(1 + (uses / size) / (all_uses / total))")
    return (
        top_n_per_group(
            size_lookup.attach(term_counts),
            ["cluster"],
            [relevance.desc(), "term"],
            count,
        )
        .groupBy("cluster")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, term))).term AS typical_terms"
            )
        )
    )
