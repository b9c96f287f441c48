"""DuckDB reference SQL for ``queries.model_files``."""

from mailsift.queries.shared_sql import (
    REPORTS_CTES,
    WORD_MODEL_CTES,
    WORD_VERDICTS_CTES,
    lines_cte,
    model_stats_cte,
    query,
    scored,
    word_model_ctes,
)

# Defines ``file_terms`` for all model files and ``file_stats`` for the usable ones.
MODEL_FILES_CTES = rf"""{lines_cte("file_lines", "model_files", "model_text")},
header_values AS (
    SELECT model_id, line_no,
           CASE WHEN regexp_full_match(line, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(line AS DOUBLE) END AS prior,
           CASE WHEN regexp_full_match(line, '\d{{1,18}}') THEN line::BIGINT END AS size
    FROM file_lines WHERE line_no <= 5),
file_stats AS (
    SELECT model_id AS model,
           max(size) FILTER (line_no = 3) AS spam_terms,
           max(size) FILTER (line_no = 4) AS ham_terms,
           max(size) FILTER (line_no = 5) AS vocab_size,
           max(prior) FILTER (line_no = 2) AS p_spam, max(prior) FILTER (line_no = 1) AS p_ham
    FROM header_values GROUP BY model_id
    HAVING count(*) FILTER (if(line_no <= 2, prior > 0 AND prior <= 1, size > 0)) = 5),
term_lines AS (
    SELECT model_id AS model, line_no, split_part(line, ';', 1) AS term,
           try_cast(split_part(line, ';', 2) AS BIGINT) AS spam_count,
           try_cast(split_part(line, ';', 3) AS BIGINT) AS ham_count
    FROM file_lines
    WHERE line_no > 5 AND split_part(line, ';', 1) <> ''
      AND regexp_full_match(split_part(line, ';', 2), '\d{{1,18}}')
      AND regexp_full_match(split_part(line, ';', 3), '\d{{1,18}}')),
file_terms AS (
    SELECT model, term, spam_count, ham_count FROM term_lines
    QUALIFY line_no = max(line_no) OVER (PARTITION BY model, term))"""

LOAD_WORD_MODEL = query(
    MODEL_FILES_CTES,
    "SELECT model AS model_id, * EXCLUDE (model) FROM file_terms JOIN file_stats USING (model)",
)

VALIDATE_MODEL_FILES = query(
    MODEL_FILES_CTES,
    """
counted AS (
    SELECT model_id,
           (SELECT count(*) FROM file_lines l WHERE l.model_id = f.model_id AND line_no > 5)
               AS body_lines,
           (SELECT count(*) FROM term_lines WHERE model = model_id) AS good_lines,
           (SELECT count(*) FROM file_terms WHERE model = model_id) AS terms,
           (SELECT count(*) FROM file_terms WHERE model = model_id AND spam_count > 0) AS in_spam,
           (SELECT count(*) FROM file_terms WHERE model = model_id AND ham_count > 0) AS in_ham,
           (SELECT count(*) FROM (
                SELECT model FROM term_lines GROUP BY model, term
                HAVING count(DISTINCT (spam_count, ham_count)) > 1
            ) WHERE model = model_id) AS conflicting_terms
    FROM model_files f)""",
    """
SELECT model_id, model NOTNULL AS usable, body_lines, body_lines - good_lines AS bad_lines, terms,
       conflicting_terms,
       spam_terms = in_spam AND ham_terms = in_ham AND vocab_size = terms AS sizes_match
FROM counted LEFT JOIN file_stats ON model = model_id""",
)

MERGE_MODEL_FILES = query(
    MODEL_FILES_CTES,
    """
merged_terms AS (
    SELECT 0 AS model, term, sum(spam_count)::BIGINT AS spam_count,
           sum(ham_count)::BIGINT AS ham_count, count(*) AS models
    FROM file_terms SEMI JOIN file_stats USING (model)
    GROUP BY term HAVING sum(spam_count + ham_count) > 0)""",
    model_stats_cte("merged"),
    "SELECT * EXCLUDE (model) FROM merged_terms JOIN merged_stats USING (model)",
)

CLASSIFY_WITH_MODEL_FILES = query(
    WORD_MODEL_CTES,
    MODEL_FILES_CTES,
    """
assigned AS (
    SELECT msg_id, tokens, model_id AS model,
           CASE WHEN model_id ISNULL OR model_id NOT IN (SELECT model_id FROM model_files)
                    THEN 'no_model'
                WHEN model_id NOT IN (SELECT model FROM file_stats) THEN 'bad_model'
                WHEN tokens ISNULL THEN 'no_subject' ELSE 'ok' END AS status
    FROM messages LEFT JOIN mailboxes USING (mailbox_id))""",
    scored("verdicts", "assigned", "file"),
    """
SELECT msg_id, model AS model_id, status, unknown_tokens, log_spam, log_ham, verdict
FROM verdicts""",
)

AUDIT_MODEL_FILES = query(
    WORD_VERDICTS_CTES,
    REPORTS_CTES,
    MODEL_FILES_CTES,
    """
assigned AS (
    SELECT model_id AS model, tokens, label, verdict AS global_verdict
    FROM verdicts JOIN judged USING (msg_id) JOIN mailboxes USING (mailbox_id))""",
    scored("own", "assigned", "file"),
    """
SELECT model AS model_id, count(*) AS judged_messages, avg((verdict = label)::INT) AS accuracy,
       avg((global_verdict = label)::INT) AS global_accuracy
FROM own WHERE verdict NOTNULL GROUP BY model""",
)

# The maximum count supported by the model file format.
_MAX_COUNT_LITERAL = "9" * 18

REFRESH_MODEL_FILES = query(
    WORD_MODEL_CTES,
    REPORTS_CTES,
    MODEL_FILES_CTES,
    """
teaching AS (
    SELECT model, label, tokens
    FROM incoming JOIN judged USING (msg_id) JOIN mailboxes USING (mailbox_id)
    JOIN file_stats ON model = model_id)""",
    word_model_ctes("taught", "teaching"),
    f"""
refreshed AS (
    SELECT model, term, coalesce(o.spam_count, 0) AS old_spam, coalesce(o.ham_count, 0) AS old_ham,
           old_spam + coalesce(t.spam_count, 0) AS spam,
           old_ham + coalesce(t.ham_count, 0) AS ham, o.term ISNULL AS is_new
    FROM (FROM file_terms SEMI JOIN taught_terms USING (model)) o
    FULL JOIN taught_terms t USING (model, term)),
grown AS (
    SELECT model,
           max(s.spam_terms) + count(*) FILTER (old_spam = 0 AND spam > 0) AS spam_terms,
           max(s.ham_terms) + count(*) FILTER (old_ham = 0 AND ham > 0) AS ham_terms,
           max(s.vocab_size) + count(*) FILTER (is_new) AS vocab_size,
           max(greatest(spam, ham)) AS most
    FROM refreshed JOIN file_stats s USING (model) GROUP BY model),
fitting AS (FROM grown WHERE greatest(spam_terms, ham_terms, vocab_size, most) <= {_MAX_COUNT_LITERAL})""",
    """
SELECT model AS model_id, term, spam AS spam_count, ham AS ham_count,
       spam_terms, ham_terms, vocab_size, spam_terms / (spam_terms + ham_terms) AS p_spam,
       ham_terms / (spam_terms + ham_terms) AS p_ham
FROM refreshed JOIN fitting USING (model)""",
)
