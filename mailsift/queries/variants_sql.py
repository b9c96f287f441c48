"""DuckDB SQL equivalents of the queries in ``queries.variants``."""

from mailsift.queries.shared_sql import (
    CONFUSION_COUNTS_SQL,
    VERDICT_SQL,
    WORD_MODEL_CTES,
    query,
    scored,
    word_model_ctes,
)

_RECORD_COUNTS = """
sizes AS (
    SELECT count(*) FILTER (label = 'spam') AS spam_size,
           count(*) FILTER (label = 'ham') AS ham_size, count(*) AS size
    FROM records)"""

_PRESENCE_MODEL = word_model_ctes(
    "present", "(SELECT * REPLACE (list_distinct(tokens) AS tokens) FROM records)"
)

_SELECT_VERDICTS = f"""
SELECT msg_id, log_spam, log_ham, {VERDICT_SQL} AS verdict FROM inbox LEFT JOIN logs USING (msg_id)"""

TEXTBOOK_WORD_MODEL = query(
    WORD_MODEL_CTES,
    _RECORD_COUNTS,
    """
weights AS (
    SELECT term, (1 + spam_count) / sum(1 + spam_count) OVER () AS spam_weight,
           (1 + ham_count) / sum(1 + ham_count) OVER () AS ham_weight
    FROM word_terms),
logs AS (
    SELECT msg_id, ln(any_value(spam_size / size)) + coalesce(sum(ln(spam_weight)), 0) AS log_spam,
           ln(any_value(ham_size / size)) + coalesce(sum(ln(ham_weight)), 0) AS log_ham
    FROM (SELECT msg_id, unnest(list_append(tokens, NULL)) term FROM messages WHERE tokens NOTNULL)
    LEFT JOIN weights USING (term), sizes GROUP BY msg_id)""",
    _SELECT_VERDICTS,
)

PRESENCE_WORD_MODEL = query(
    WORD_MODEL_CTES,
    _RECORD_COUNTS,
    _PRESENCE_MODEL,
    """
chances AS (
    SELECT term, (1 + spam_count) / (spam_size + 2) AS s, (1 + ham_count) / (ham_size + 2) AS h
    FROM present_terms, sizes),
logs AS (
    SELECT msg_id,
           ln(any_value((spam_size + 1) / (size + 2))) + (SELECT sum(ln(1 - s)) FROM chances)
               + coalesce(sum(ln(s / (1 - s))), 0) AS log_spam,
           ln(any_value((ham_size + 1) / (size + 2))) + (SELECT sum(ln(1 - h)) FROM chances)
               + coalesce(sum(ln(h / (1 - h))), 0) AS log_ham
    FROM (SELECT DISTINCT msg_id, unnest(list_append(tokens, NULL)) AS term
          FROM messages WHERE tokens NOTNULL)
    LEFT JOIN chances USING (term), sizes GROUP BY msg_id)""",
    _SELECT_VERDICTS,
)

SELECT_TERMS_CHI_SQUARE = query(
    WORD_MODEL_CTES,
    _RECORD_COUNTS,
    _PRESENCE_MODEL,
    """
SELECT term, a AS spam_records, b AS ham_records,
       coalesce(size * (a * ham_size - b * spam_size) ** 2
                / nullif(spam_size::HUGEINT * ham_size * (a + b) * (size - a - b), 0), 0)
           AS chi_square,
       chi_square > 10.83 AS selected, if(a * ham_size > b * spam_size, 'spam', 'ham') AS leaning
FROM (SELECT term, spam_count AS a, ham_count AS b FROM present_terms), sizes""",
)

WORD_MODELS_PER_DOMAIN = query(
    WORD_MODEL_CTES,
    """
located AS (SELECT mail_domain, label, tokens FROM records JOIN mailboxes USING (mailbox_id)),
own_model AS (
    SELECT mail_domain, [mail_domain] AS model FROM located WHERE mail_domain NOTNULL
    GROUP BY mail_domain
    HAVING count(*) FILTER (label = 'spam') >= 20 AND count(*) FILTER (label = 'ham') >= 20
       AND count(DISTINCT label) FILTER (len(tokens) > 0) = 2),
teaching AS (
    SELECT model, label, tokens FROM located JOIN own_model USING (mail_domain)
    UNION ALL SELECT [], label, tokens FROM records),
assigned AS (
    SELECT msg_id, mail_domain, tokens, coalesce(own_model.model, []) AS model
    FROM messages LEFT JOIN mailboxes USING (mailbox_id)
    LEFT JOIN own_model USING (mail_domain))""",
    word_model_ctes("local", "teaching"),
    scored("verdicts", "assigned", "local"),
    """
SELECT msg_id, mail_domain, if(model = [], 'global', 'domain') AS model_used,
       log_spam, log_ham, verdict
FROM verdicts""",
)


def _build_self_training_ctes(number: int) -> str:
    return f"""{scored(f"scored{number}", "messages", f"model{number - 1}")},
labels{number} AS MATERIALIZED (
    SELECT msg_id, model, tokens,
           CASE WHEN log_spam - log_ham > 5 THEN 'spam'
                WHEN log_spam - log_ham < -5 THEN 'ham' END AS label
    FROM scored{number}),
teaching{number} AS (
    SELECT model, label, tokens FROM records
    UNION ALL SELECT model, label, tokens FROM labels{number} WHERE label NOTNULL),
{word_model_ctes(f"model{number}", f"teaching{number}")}"""


SELF_TRAINING_WORD_MODEL = query(
    WORD_MODEL_CTES,
    word_model_ctes("model0", "records"),
    *map(_build_self_training_ctes, range(1, 6)),
    scored("verdicts", "labels5", "model5"),
    "SELECT msg_id, label AS provisional_label, log_spam, log_ham, verdict FROM verdicts",
)


def _build_error_training_ctes(number: int) -> str:
    oversampled_sql = (
        f"(SELECT model, label, tokens, unnest(range(weight)) FROM weighted{number})"
    )
    return f"""{word_model_ctes(f"model{number}", oversampled_sql)},
{scored(f"scored{number}", f"weighted{number}", f"model{number}")},
result{number} AS (
    SELECT {number} AS round_no,
           sum(weight * len(tokens)) FILTER (label = 'spam')::BIGINT AS spam_tokens,
           sum(weight * len(tokens)) FILTER (label = 'ham')::BIGINT AS ham_tokens, {CONFUSION_COUNTS_SQL}
    FROM scored{number}),
weighted{number + 1} AS MATERIALIZED (
    SELECT model, label, tokens, weight + (verdict <> label)::INT AS weight FROM scored{number})"""


TRAIN_ON_ERRORS = query(
    WORD_MODEL_CTES,
    "weighted0 AS (SELECT model, label, tokens, 1 AS weight FROM records)",
    *map(_build_error_training_ctes, range(6)),
    " UNION ALL ".join(f"SELECT * FROM result{round_no}" for round_no in range(6)),
)
