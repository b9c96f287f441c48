"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from itertools import product

from mailsift.queries.shared_sql import (
    COMPAT_MODEL_CTES,
    CONFUSION_COUNTS_SQL,
    MAIL_CTES,
    REPORTS_CTES,
    ROUNDED_MARGIN_SQL,
    WORD_MODEL_CTES,
    WORD_VERDICTS_CTES,
    float_scores_cte,
    hashed_scores_cte,
    hashed_input_ctes,
    hashed_model,
    hashed_verdicts,
    model_stats_cte,
    query,
    scored,
    word_model_ctes,
)

_ALL_CLASSIFIERS_CTES = f"""{WORD_VERDICTS_CTES}, {COMPAT_MODEL_CTES},
{float_scores_cte("compat_verdicts", "compat_messages")},
{hashed_verdicts("hashed")}, {hashed_verdicts("hashed_compat", compat=True)}"""

_MARGINS_CTES = f"""{WORD_VERDICTS_CTES}, {REPORTS_CTES},
margins AS (
    SELECT mailbox_id, label, {ROUNDED_MARGIN_SQL} AS margin
    FROM verdicts LEFT JOIN judged USING (msg_id) WHERE verdict NOTNULL)"""

COMPARE_CLASSIFIERS = query(
    _ALL_CLASSIFIERS_CTES,
    REPORTS_CTES,
    """
counted AS ("""
    + " UNION ALL ".join(
        f"""
    SELECT '{classifier}' AS classifier, {CONFUSION_COUNTS_SQL}, count(*) - count(verdict) AS unscored
    FROM {verdicts_table} JOIN judged USING (msg_id)"""
        for classifier, verdicts_table in (
            ("word", "verdicts"),
            ("word_compat", "compat_verdicts"),
            ("hashed", "hashed_verdicts"),
            ("hashed_compat", "hashed_compat_verdicts"),
        )
    )
    + ")",
    """
SELECT *, tp / nullif(tp + fp, 0) AS spam_precision, tp / nullif(tp + fn, 0) AS spam_recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM counted""",
)

CLASSIFIER_AGREEMENT = query(
    _ALL_CLASSIFIERS_CTES,
    """
SELECT coalesce(w.verdict, 'none') AS word_verdict,
       coalesce(wc.verdict, 'none') AS word_compat_verdict,
       coalesce(h.verdict, 'none') AS hashed_verdict,
       coalesce(hc.verdict, 'none') AS hashed_compat_verdict,
       count(*) AS messages, count(*) FILTER (score_spam = 0 AND score_ham = 0) AS underflowed,
       min(msg_id) AS example_id
FROM verdicts w JOIN compat_verdicts wc USING (msg_id) JOIN hashed_verdicts h USING (msg_id)
JOIN hashed_compat_verdicts hc USING (msg_id)
GROUP BY 1, 2, 3, 4""",
)

ROC_CURVE = query(
    _MARGINS_CTES,
    """
flagged AS (
    SELECT DISTINCT margin AS threshold,
           count(*) FILTER (label = 'spam') OVER (ORDER BY margin DESC) AS tp,
           count(*) FILTER (label = 'ham') OVER (ORDER BY margin DESC) AS fp
    FROM margins WHERE label NOTNULL)""",
    """
SELECT *, tp / nullif(max(tp) OVER (), 0) AS spam_recall,
       fp / nullif(max(fp) OVER (), 0) AS ham_loss, tp / (tp + fp) AS spam_precision
FROM flagged""",
)

AUC_BY_DOMAIN = query(
    _MARGINS_CTES,
    """
ranks AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank
    FROM (SELECT unnest([coalesce(mail_domain, '(none)'), '(all)']) AS mail_domain, label, margin
          FROM margins LEFT JOIN mailboxes USING (mailbox_id) WHERE label NOTNULL)
    WINDOW upwards AS (PARTITION BY mail_domain ORDER BY margin))""",
    """
SELECT mail_domain, count(*) FILTER (label = 'spam') AS reported_spam,
       count(*) FILTER (label = 'ham') AS reported_ham,
       (sum(middle_rank) FILTER (label = 'spam') - reported_spam * (reported_spam + 1) / 2)
           / nullif(reported_spam * reported_ham, 0) AS auc
FROM ranks GROUP BY mail_domain""",
)

THRESHOLDS_FOR_HAM_LOSS = query(
    _MARGINS_CTES,
    """
thresholds AS (
    SELECT budget_per_mille, falling[len(falling) * budget_per_mille // 1000 + 1] AS threshold
    FROM (SELECT list(margin ORDER BY margin DESC) AS falling FROM margins WHERE label = 'ham'),
         (SELECT unnest([1, 10, 50]) AS budget_per_mille)
    WHERE falling NOTNULL)""",
    """
SELECT budget_per_mille, threshold,
       count(*) FILTER (margin > threshold AND label = 'ham') AS ham_lost,
       count(*) FILTER (margin > threshold AND label = 'spam') AS spam_caught,
       count(*) FILTER (margin > threshold) AS inbox_flagged
FROM thresholds, margins GROUP BY 1, 2""",
)

WORD_LEARNING_CURVE = query(
    WORD_MODEL_CTES,
    REPORTS_CTES,
    """
shares AS (
    SELECT model, (SELECT count(*) FROM corpus) * model // 100 AS train_messages
    FROM (SELECT unnest([5, 10, 25, 50, 100]) AS model)),
newest AS (
    SELECT shares.model, label, tokens
    FROM (SELECT msg_id, row_number() OVER (ORDER BY received_at DESC, msg_id DESC) AS place
          FROM corpus)
    JOIN shares ON place <= train_messages JOIN records USING (msg_id)),
asked AS (SELECT shares.model, label, tokens FROM shares, messages JOIN judged USING (msg_id))""",
    word_model_ctes("share", "newest"),
    scored("held", "asked", "share"),
    f"""
SELECT model AS train_pct, train_messages, vocab_size, {CONFUSION_COUNTS_SQL}
FROM shares JOIN share_stats USING (model) LEFT JOIN held USING (model)
WHERE spam_terms > 0 AND ham_terms > 0 GROUP BY 1, 2, 3""",
)

WORD_GRID_SEARCH = query(
    WORD_MODEL_CTES,
    REPORTS_CTES,
    """
grid AS (
    SELECT {min_count: m, smoothing: a} AS model
    FROM unnest([1, 2, 5, 10]) counts(m), unnest([0.1, 0.5, 1.0]) smoothings(a)),
pruned_terms AS (
    SELECT grid.model, term, spam_count, ham_count
    FROM grid JOIN word_terms ON spam_count + ham_count >= grid.model.min_count),
asked AS (SELECT grid.model, label, tokens FROM grid, messages JOIN judged USING (msg_id))""",
    model_stats_cte("pruned"),
    scored("held", "asked", "pruned", smoothing="s.model.smoothing"),
    f"""
counted AS (
    SELECT s.model.min_count AS min_count, s.model.smoothing AS smoothing, vocab_size, {CONFUSION_COUNTS_SQL}
    FROM pruned_stats s LEFT JOIN held USING (model)
    WHERE spam_terms > 0 AND ham_terms > 0 GROUP BY 1, 2, 3)""",
    """
SELECT *, row_number() OVER (ORDER BY tp + tn DESC, min_count DESC, smoothing DESC) = 1 AS best
FROM counted""",
)


def _hashed_grid_row_sql(num_buckets: int, smoothing: float) -> str:
    return query(
        hashed_model("model", "hashed_subjects", num_buckets, smoothing),
        hashed_scores_cte("held", "asked", "model", num_buckets),
        f"SELECT {num_buckets} AS buckets, {smoothing} AS smoothing, {CONFUSION_COUNTS_SQL} FROM held",
    )


_HASHED_GRID_SQL = " UNION ALL ".join(
    f"({_hashed_grid_row_sql(*params)})"
    for params in product((100, 1000, 10000, 262144), (0.1, 0.5, 1.0))
)

HASHED_GRID_SEARCH = query(
    MAIL_CTES,
    REPORTS_CTES,
    hashed_input_ctes("hashed"),
    "asked AS (FROM hashed_messages JOIN judged USING (msg_id))",
    f"counted AS ({_HASHED_GRID_SQL})",
    """
SELECT *, row_number() OVER (ORDER BY tp + tn DESC, buckets, smoothing DESC) = 1 AS best
FROM counted""",
)
