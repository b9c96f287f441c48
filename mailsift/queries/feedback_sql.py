"""DuckDB reference SQL for ``queries.feedback``. Every model is built from scratch."""

from mailsift.queries.shared_sql import (
    CONFUSION_COUNTS_SQL,
    REPORTS_CTES,
    WORD_MODEL_CTES,
    WORD_VERDICTS_CTES,
    hashed_lines_cte,
    query,
    records_cte,
    scored,
    word_model_ctes,
)

_KNOWN_MAIL_CTES = f"""
known AS (
    SELECT msg_id, raw, CASE WHEN label IN ('ham', 'spam') THEN label END AS old_label
    FROM labeled_mail
    UNION ALL SELECT msg_id, raw, NULL FROM inbox ANTI JOIN labeled_mail USING (msg_id)),
{records_cte("known_records", "known")}"""

_MERGED_CORPUS_CTES = f"""{REPORTS_CTES}, {_KNOWN_MAIL_CTES},
merged AS (
    SELECT *, 0 AS model FROM (
        SELECT known.*, if(report_id ISNULL, old_label, label) AS label
        FROM known LEFT JOIN last_report USING (msg_id))
    WHERE label IN ('ham', 'spam')),
{word_model_ctes("new", "merged JOIN known_records USING (msg_id)")}"""

MERGE_REPORTS_INTO_CORPUS = query(
    WORD_MODEL_CTES,
    _MERGED_CORPUS_CTES,
    """
SELECT msg_id, label, old_label,
       CASE WHEN old_label ISNULL THEN 'added'
            WHEN old_label <> label THEN 'relabeled' ELSE 'kept' END AS outcome,
       strlen(raw) AS raw_bytes
FROM merged""",
)

UPDATE_WORD_MODEL = query(
    WORD_MODEL_CTES,
    _MERGED_CORPUS_CTES,
    """
SELECT term, n.spam_count, n.ham_count, n.spam_count - coalesce(o.spam_count, 0) AS spam_change,
       n.ham_count - coalesce(o.ham_count, 0) AS ham_change,
       spam_terms, ham_terms, vocab_size, p_spam, p_ham
FROM new_terms n JOIN new_stats USING (model) LEFT JOIN word_terms o USING (term)""",
)

RESCORE_AFTER_REPORTS = query(
    WORD_VERDICTS_CTES,
    _MERGED_CORPUS_CTES,
    scored("rescored", "messages", "new"),
    """
SELECT msg_id, n.mailbox_id, o.verdict AS old_verdict, n.verdict AS new_verdict,
       n.log_spam, n.log_ham
FROM rescored n JOIN verdicts o USING (msg_id) WHERE n.verdict <> o.verdict""",
)

CLASSIFY_WITH_DAILY_MODELS = query(
    WORD_MODEL_CTES,
    _KNOWN_MAIL_CTES,
    """
dates AS (SELECT DISTINCT received_on AS model FROM inbox),
reports_until AS (
    SELECT * FROM dates JOIN mail_reports ON reported_at < model
    QUALIFY row_number() OVER (
        PARTITION BY model, msg_id ORDER BY reported_at DESC, report_id DESC) = 1),
daily_records AS (
    SELECT * FROM (
        SELECT model, tokens, if(report_id ISNULL, old_label, label) AS label
        FROM (FROM dates, known_records) LEFT JOIN reports_until USING (model, msg_id))
    WHERE label IN ('ham', 'spam'))""",
    word_model_ctes("daily", "daily_records"),
    scored(
        "verdicts",
        "(SELECT msg_id, tokens, received_on AS model FROM messages)",
        "daily",
    ),
    """
SELECT msg_id, model AS received_on, coalesce(vocab_size, 0) AS vocab_size,
       log_spam, log_ham, verdict
FROM verdicts LEFT JOIN daily_stats USING (model)""",
)

RETRAIN_AND_PROMOTE = query(
    WORD_MODEL_CTES,
    REPORTS_CTES,
    _KNOWN_MAIL_CTES,
    """
early_reports AS (
    SELECT * FROM mail_reports WHERE reported_at < '2025-04-21'
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY reported_at DESC, report_id DESC) = 1),
early_records AS (
    SELECT * FROM (
        SELECT 0 AS model, tokens, if(report_id ISNULL, old_label, label) AS label
        FROM known_records LEFT JOIN early_reports USING (msg_id)
        WHERE msg_id IN (SELECT msg_id FROM labeled_mail
                         UNION SELECT msg_id FROM inbox WHERE received_at < '2025-04-21'))
    WHERE label IN ('ham', 'spam')),
later AS (FROM messages JOIN judged USING (msg_id) WHERE received_at >= '2025-04-21')""",
    word_model_ctes("early", "early_records"),
    scored("by_current", "later", "word"),
    scored("by_candidate", "later", "early"),
    f"""
tested AS (
    SELECT 'current' AS model_name, (SELECT count(*) FROM word_terms) AS vocab_size, {CONFUSION_COUNTS_SQL}
    FROM by_current
    UNION ALL SELECT 'candidate', (SELECT count(*) FROM early_terms), {CONFUSION_COUNTS_SQL}
    FROM by_candidate),
decision AS (
    SELECT if(n.tp + n.tn > o.tp + o.tn AND n.fp <= o.fp, n.model_name, o.model_name) AS winner
    FROM tested n, tested o WHERE n.model_name = 'candidate' AND o.model_name = 'current')""",
    "SELECT tested.* EXCLUDE (accuracy), model_name = winner AS live FROM tested, decision",
)

REFRESH_SUBJECT_LISTS = query(
    WORD_MODEL_CTES,
    _MERGED_CORPUS_CTES,
    hashed_lines_cte("old_lines", "corpus"),
    hashed_lines_cte("new_lines", "merged"),
    """
SELECT *
FROM (SELECT subject, min(label) || '.txt' AS file_name FROM new_lines GROUP BY subject)
LEFT JOIN (SELECT subject, min(label) || '.txt' AS old_file_name FROM old_lines GROUP BY subject)
USING (subject)""",
)

ERASE_CLOSED_MAILBOXES = query(
    WORD_MODEL_CTES,
    """
erased AS (
    SELECT DISTINCT msg_id
    FROM (SELECT msg_id, mailbox_id FROM labeled_mail UNION SELECT msg_id, mailbox_id FROM inbox)
    ANTI JOIN mailboxes USING (mailbox_id) WHERE mailbox_id NOTNULL)""",
    hashed_lines_cte("listed", "corpus"),
    """
uses AS (
    SELECT 'corpus' AS store, msg_id::TEXT AS item, msg_id FROM corpus
    UNION ALL SELECT 'verdicts', msg_id::TEXT, msg_id FROM inbox
    UNION ALL SELECT DISTINCT 'reports', report_id::TEXT, msg_id FROM mail_reports
    UNION ALL SELECT label || '_terms', unnest(tokens), msg_id FROM records),
counted AS (
    SELECT store, item, 1 AS was, (msg_id NOT IN (FROM erased))::INT AS stays FROM uses
    UNION ALL SELECT min(label) || '_subjects', subject, 1, 0 FROM listed GROUP BY subject
    UNION ALL SELECT min(label) || '_subjects', subject, 0, 1
    FROM listed ANTI JOIN erased USING (msg_id) GROUP BY subject)""",
    """
SELECT store, item, sum(was)::BIGINT AS old_count, sum(stays)::BIGINT AS new_count
FROM counted GROUP BY store, item HAVING old_count <> new_count""",
)
