"""DuckDB SQL equivalents of the queries in ``queries.model_steps``."""

from mailsift.queries.hashed_sql import HOLDOUT_CTES
from mailsift.queries.model_files_sql import MODEL_FILES_CTES
from mailsift.queries.shared_sql import (
    MAIL_CTES,
    WORD_MODEL_CTES,
    WORD_VERDICTS_CTES,
    hashed_scores_cte,
    hashed_input_ctes,
    hashed_verdicts,
    query,
    scored,
)

_TRAINING_SCORES_CTES = f"{WORD_MODEL_CTES}, {scored('own', 'records', 'word')}"
_HASHED_VERDICTS_CTES = f"{MAIL_CTES}, {hashed_verdicts('hashed')}"

TERM_COUNTS = query(
    WORD_MODEL_CTES,
    """
SELECT label, term, count(*) AS occurrences
FROM (SELECT label, unnest(tokens) AS term FROM records) GROUP BY ALL""",
)

MERGE_CLASS_COUNTS = query(
    WORD_MODEL_CTES, "SELECT term, spam_count, ham_count FROM word_terms"
)

VOCABULARY = query(WORD_MODEL_CTES, "SELECT term FROM word_terms")

CLASS_VOCABULARY_SIZE = query(
    WORD_MODEL_CTES, "SELECT spam_terms, ham_terms, vocab_size FROM word_stats"
)

CLASS_PRIORS = query(WORD_MODEL_CTES, "SELECT p_spam, p_ham FROM word_stats")

TERM_LIKELIHOODS = query(
    WORD_MODEL_CTES,
    """
SELECT term, (1 + spam_count) / (spam_terms + vocab_size) AS spam_weight,
       (1 + ham_count) / (ham_terms + vocab_size) AS ham_weight
FROM word_terms JOIN word_stats USING (model)""",
)

LOOKUP_TERM_COUNTS = query(
    WORD_MODEL_CTES,
    """
SELECT msg_id, position, term, coalesce(spam_count, 0) AS spam_count,
       coalesce(ham_count, 0) AS ham_count
FROM (SELECT msg_id, generate_subscripts(tokens, 1)::INT - 1 AS position, unnest(tokens) AS term
      FROM messages)
LEFT JOIN word_terms USING (term)""",
)

ATTACH_MODEL_STATS = query(
    WORD_MODEL_CTES,
    """
SELECT msg_id, len(tokens)::INT AS token_count, spam_terms, ham_terms, vocab_size, p_spam, p_ham
FROM messages JOIN word_stats USING (model)""",
)

MESSAGE_SCORES = query(
    _TRAINING_SCORES_CTES, "SELECT msg_id, record_no, label, log_spam, log_ham FROM own"
)

DECIDE_CLASS = query(
    WORD_VERDICTS_CTES,
    "SELECT msg_id, log_spam - log_ham AS margin, verdict FROM verdicts",
)

WRITE_VERDICTS = query(
    WORD_VERDICTS_CTES,
    "SELECT msg_id, subject, (verdict = 'spam')::INT::DOUBLE AS prediction, verdict FROM verdicts",
)

CORRECT_PREDICTIONS = query(
    _TRAINING_SCORES_CTES,
    "SELECT msg_id, record_no, label FROM own WHERE verdict = label",
)

TRAINING_ACCURACY = query(
    _TRAINING_SCORES_CTES,
    """
SELECT count(*) AS records, count(*) FILTER (verdict = label) AS correct,
       avg((verdict = label)::INT) AS accuracy
FROM own""",
)

DEDUP_MODEL_TERMS = query(
    MODEL_FILES_CTES,
    "SELECT model AS model_id, term, spam_count, ham_count FROM file_terms",
)

SAVE_HASHED_MODEL = query(
    _HASHED_VERDICTS_CTES,
    """
SELECT label, 100 AS buckets, 1::DOUBLE AS smoothing, count(*) AS subjects,
       sum(len(words))::BIGINT AS words
FROM hashed_subjects GROUP BY label""",
)

LOAD_HASHED_MODEL = query(
    _HASHED_VERDICTS_CTES,
    """
SELECT bucket, s.log_weight - h.log_weight AS spam_pull
FROM hashed_model s JOIN hashed_model h USING (bucket)
WHERE s.label = 'spam' AND h.label = 'ham'""",
)

PREDICT_MULTINOMIAL = query(
    _HASHED_VERDICTS_CTES,
    hashed_scores_cte("own", "hashed_subjects", "hashed_model"),
    "SELECT subject, (label = 'spam')::INT::DOUBLE AS label, prediction FROM own",
)

HOLDOUT_ACCURACY = query(
    MAIL_CTES, hashed_input_ctes("hashed"), HOLDOUT_CTES, "SELECT * FROM figure"
)
