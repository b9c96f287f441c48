"""DuckDB SQL equivalents of the final tables of ``queries.streams``, computed in a single batch."""

from mailsift.queries.shared_sql import (
    MAIL_CTES,
    WORD_MODEL_CTES,
    WORD_VERDICTS_CTES,
    hashed_input_ctes,
    hashed_verdicts,
    query,
)

STREAM_CLASSIFY_WORD = query(
    WORD_VERDICTS_CTES,
    "SELECT msg_id, mailbox_id, subject, log_spam, log_ham, verdict FROM verdicts",
)

STREAM_CLASSIFY_HASHED = query(
    MAIL_CTES,
    hashed_verdicts("hashed"),
    "SELECT msg_id, coalesce(verdict, 'unsorted') folder, subject, prediction FROM hashed_verdicts",
)

STREAM_WORD_MODEL = query(
    WORD_MODEL_CTES,
    "SELECT * EXCLUDE (model) FROM word_terms JOIN word_stats USING (model)",
)

STREAM_DEDUP_SUBJECTS = query(
    MAIL_CTES,
    hashed_input_ctes("hashed"),
    """
SELECT subject, min(label) AS label, count(DISTINCT msg_id) AS messages,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM hashed_filed GROUP BY subject""",
)

STREAM_HOURLY_VERDICTS = query(
    WORD_VERDICTS_CTES,
    """
SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) FILTER (verdict = 'spam') AS spam_messages,
       count(*) FILTER (verdict = 'ham') AS ham_messages,
       count(*) FILTER (verdict ISNULL) AS unscored,
       spam_messages / nullif(spam_messages + ham_messages, 0) AS spam_share,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS delayed
FROM verdicts GROUP BY 1""",
)

STREAM_VERDICTS_WITH_REPORTS = query(
    WORD_VERDICTS_CTES,
    """
SELECT DISTINCT report_id, msg_id, label, verdict,
       (epoch_us(reported_at) - epoch_us(received_at)) // 1000000 AS delay_seconds,
       CASE WHEN verdict ISNULL THEN 'unscored' WHEN verdict = label THEN 'agreed'
            WHEN verdict = 'ham' THEN 'missed_spam' ELSE 'lost_ham' END AS outcome
FROM mail_reports JOIN verdicts USING (msg_id)
WHERE label IN ('ham', 'spam')
  AND reported_at BETWEEN received_at AND received_at + INTERVAL 72 HOUR""",
)
