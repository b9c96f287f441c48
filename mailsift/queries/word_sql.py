"""DuckDB SQL equivalents of the queries in ``queries.word``."""

from mailsift.queries.shared_sql import (
    COMPAT_MODEL_CTES,
    WORD_MODEL_CTES,
    WORD_VERDICTS_CTES,
    float_scores_cte,
    query,
    scored,
    tokenize_sql,
    trim_sql,
    word_model_ctes,
)

_ACCURACY = "(SELECT avg((verdict = label)::INT) FROM own) AS accuracy"

BUILD_WORD_MODEL = query(
    WORD_MODEL_CTES,
    scored("own", "records", "word"),
    f"SELECT * EXCLUDE (model), {_ACCURACY} FROM word_terms JOIN word_stats USING (model)",
)

BUILD_WORD_MODEL_COMPAT = query(
    WORD_MODEL_CTES,
    COMPAT_MODEL_CTES,
    float_scores_cte("own", "compat_records"),
    f"SELECT *, {_ACCURACY} FROM compat_terms, compat_stats",
)

CLASSIFY_WORD_MODEL = query(
    WORD_VERDICTS_CTES,
    "SELECT msg_id, subject, log_spam, log_ham, verdict FROM verdicts",
)

CLASSIFY_WITH_BUCKETED_MODEL = CLASSIFY_WORD_MODEL

CLASSIFY_WITH_WORD_PIPELINE = CLASSIFY_WORD_MODEL

CLASSIFY_WORD_MODEL_COMPAT = query(
    WORD_MODEL_CTES,
    COMPAT_MODEL_CTES,
    float_scores_cte("verdicts", "compat_messages"),
    "SELECT msg_id, subject, score_spam, score_ham, verdict FROM verdicts",
)

LOOKUP_SAVED_TERMS = query(
    WORD_VERDICTS_CTES,
    """
strangers AS (
    SELECT msg_id, arg_min(term, position) AS first_unknown
    FROM (SELECT msg_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS position
          FROM messages)
    ANTI JOIN word_terms USING (term) GROUP BY msg_id)""",
    """
SELECT msg_id,
       CASE WHEN tokens ISNULL THEN 'no_subject'
            WHEN first_unknown NOTNULL THEN 'unknown_term' ELSE 'ok' END AS status,
       coalesce(len(tokens), 0)::INT AS token_count, coalesce(unknown_tokens, 0) AS unknown_tokens,
       first_unknown, CASE WHEN first_unknown ISNULL THEN verdict END AS verdict
FROM verdicts LEFT JOIN strangers USING (msg_id)""",
)

SAVE_WORD_MODEL = query(
    WORD_MODEL_CTES,
    """
SELECT unnest([1, 2, 3, 4, 5]) AS header_line, '' AS term,
       unnest([p_ham, p_spam, spam_terms, ham_terms, vocab_size]) AS header_value,
       NULL AS term_line
FROM word_stats
UNION ALL SELECT 0, term, NULL, concat_ws(';', term, spam_count, ham_count) FROM word_terms""",
)

ROUTE_MAIL_BY_VERDICT = query(
    WORD_VERDICTS_CTES,
    """
SELECT coalesce(verdict, 'unsorted') AS folder, received_on, count(*) AS messages,
       count(DISTINCT mailbox_id) AS mailbox_count,
       coalesce(sum(strlen(raw)), 0)::BIGINT AS raw_bytes
FROM verdicts GROUP BY 1, 2""",
)

CLASSIFY_TEXT_TABLE = query(
    f"""
texts AS (
    SELECT doc_id, 0 AS model, {tokenize_sql(trim_sql("text"))} AS tokens,
           CASE quality WHEN 0 THEN 'spam' WHEN 1 THEN 'ham' END AS label
    FROM documents LEFT JOIN labels USING (doc_id))""",
    word_model_ctes("word", "(FROM texts WHERE label NOTNULL)"),
    scored("verdicts", "(FROM texts WHERE label ISNULL)", "word"),
    "SELECT doc_id, len(tokens)::INT AS token_count, log_spam, log_ham, verdict FROM verdicts",
)
