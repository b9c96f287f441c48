"""DuckDB SQL equivalents of the queries in ``queries.validation``."""

from mailsift.queries.shared_sql import (
    COMPAT_MODEL_CTES,
    CONFUSION_COUNTS_SQL,
    MAIL_CTES,
    WORD_MODEL_CTES,
    seeded_random_sql,
    float_scores_cte,
    query,
    scored,
    word_model_ctes,
)

_SHUFFLED_CTE = f"""
shuffled AS (
    SELECT *, if(place <= (count(*) OVER () * 70) // 100, 'train', 'test') AS side
    FROM (SELECT *, row_number() OVER (ORDER BY {seeded_random_sql("msg_id", "line_no")}) AS place
          FROM records))"""

SHUFFLE_RECORDS = query(
    WORD_MODEL_CTES, _SHUFFLED_CTE, "SELECT msg_id, line_no, label, place FROM shuffled"
)

SPLIT_BY_PERCENTAGE = query(
    WORD_MODEL_CTES,
    _SHUFFLED_CTE,
    "SELECT msg_id, line_no, label, place, side FROM shuffled",
)

SPLIT_RANDOM = query(
    MAIL_CTES,
    f"SELECT msg_id, label, if({seeded_random_sql('msg_id')} < 0.6, 'train', 'test') side FROM corpus",
)

CONFUSION_MATRIX = query(
    WORD_MODEL_CTES,
    COMPAT_MODEL_CTES,
    scored("own", "records", "word"),
    float_scores_cte("compat_own", "compat_records"),
    f"""
SELECT 'default' AS rule_set, {CONFUSION_COUNTS_SQL} FROM own
UNION ALL SELECT 'compat', {CONFUSION_COUNTS_SQL} FROM compat_own""",
)

WORD_HOLDOUT = query(
    WORD_MODEL_CTES,
    _SHUFFLED_CTE,
    word_model_ctes("train", "(FROM shuffled WHERE side = 'train')"),
    scored("held", "shuffled", "train"),
    """
SELECT msg_id, line_no, label, side, log_spam, log_ham, verdict,
       avg((verdict = label)::INT) FILTER (side = 'test') OVER () AS accuracy
FROM held""",
)

WORD_CROSS_VALIDATION = query(
    WORD_MODEL_CTES,
    """
folded AS (SELECT ((msg_id % 5 + 5) % 5)::INT AS model, label, tokens FROM records),
the_rest AS (SELECT f.model, label, tokens FROM range(5) f(model), folded r
             WHERE r.model <> f.model)""",
    word_model_ctes("fold", "the_rest"),
    scored("held", "folded", "fold"),
    f"""
SELECT model AS fold, vocab_size, {CONFUSION_COUNTS_SQL}
FROM held JOIN fold_stats USING (model) WHERE verdict NOTNULL GROUP BY 1, 2""",
)

WORD_LEAVE_ONE_OUT = query(
    WORD_MODEL_CTES,
    word_model_ctes("own", "(SELECT msg_id AS model, label, tokens FROM records)"),
    """
firsts AS (SELECT msg_id AS model, label, tokens FROM records WHERE record_no = 0),
rest_terms AS (
    SELECT o.model, term, w.spam_count - o.spam_count AS spam_count,
           w.ham_count - o.ham_count AS ham_count, w.spam_count AS all_spam, w.ham_count AS all_ham
    FROM own_terms o JOIN word_terms w USING (term)),
rest_stats AS (
    SELECT *, spam_terms / (spam_terms + ham_terms) AS p_spam,
           ham_terms / (spam_terms + ham_terms) AS p_ham
    FROM (
        SELECT firsts.model,
               any_value(s.spam_terms) - count(*) FILTER (all_spam > 0 AND spam_count = 0)
                   AS spam_terms,
               any_value(s.ham_terms) - count(*) FILTER (all_ham > 0 AND ham_count = 0)
                   AS ham_terms,
               any_value(s.vocab_size) - count(*) FILTER (spam_count + ham_count = 0) AS vocab_size
        FROM firsts LEFT JOIN rest_terms USING (model), word_stats s GROUP BY firsts.model))""",
    scored("held", "firsts", "rest"),
    """
SELECT model AS msg_id, label, log_spam, log_ham, verdict, verdict <> label AS suspect
FROM held""",
)

WORD_WEEKLY_BACKTEST = query(
    WORD_MODEL_CTES,
    """
weekly AS (SELECT date_trunc('week', received_at)::DATE AS model, label, tokens FROM records),
earlier AS (
    SELECT w.model, label, tokens
    FROM (SELECT DISTINCT model FROM weekly) w JOIN weekly r ON r.model < w.model)""",
    word_model_ctes("past", "earlier"),
    scored("held", "weekly", "past"),
    f"""
SELECT model AS week_start, train_records, vocab_size, {CONFUSION_COUNTS_SQL}
FROM held JOIN past_stats USING (model)
JOIN (SELECT model, count(*) AS train_records FROM earlier GROUP BY model) USING (model)
WHERE verdict NOTNULL GROUP BY 1, 2, 3""",
)
