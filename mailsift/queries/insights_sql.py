"""DuckDB reference SQL for ``queries.insights``, with exact values for its approximate queries."""

from mailsift.queries.shared_sql import (
    MAIL_CTES,
    REPORTS_CTES,
    ROUNDED_MARGIN_SQL,
    WORD_MODEL_CTES,
    WORD_VERDICTS_CTES,
    hash_bucket_sql,
    hashed_input_ctes,
    lines_cte,
    query,
)

MESSAGES_PER_CLASS = query(
    MAIL_CTES,
    """
classed AS (
    SELECT if(label IN ('ham', 'spam'), label, 'other') AS mail_class, msg_id, raw FROM labeled_mail
    UNION ALL SELECT 'inbox', msg_id, raw FROM inbox)""",
    lines_cte("all_lines", "classed"),
    """
found AS (
    SELECT mail_class, msg_id, any_value(coalesce(raw, '') = '') AS is_empty,
           count(*) FILTER (contains(line, 'Subject:')) AS word,
           count(*) FILTER (split_part(line, ' ', 1) ILIKE '%subject%') AS hashed
    FROM classed LEFT JOIN all_lines USING (mail_class, msg_id) GROUP BY 1, 2)""",
    """
SELECT mail_class, count(*) AS messages, count(*) FILTER (is_empty) AS empty_messages,
       sum(word)::BIGINT AS word_records, count(*) FILTER (word = 0) AS no_subject,
       count(*) FILTER (word >= 2) AS several_subjects, sum(hashed)::BIGINT AS hashed_records
FROM found GROUP BY mail_class""",
)

SUBJECT_LABEL_CONFLICTS = query(
    MAIL_CTES,
    hashed_input_ctes("hashed"),
    """
SELECT subject, count(DISTINCT msg_id) FILTER (label = 'spam') AS spam_messages,
       count(DISTINCT msg_id) FILTER (label = 'ham') AS ham_messages,
       first(msg_id ORDER BY received_at, msg_id) FILTER (label = 'ham') AS first_ham_id,
       spam_messages > ham_messages AS overruled
FROM hashed_filed GROUP BY subject HAVING count(DISTINCT label) = 2""",
)

BUCKET_COLLISIONS = query(
    MAIL_CTES,
    hashed_input_ctes("hashed"),
    f"""
used AS (
    SELECT word, {hash_bucket_sql("word")} AS bucket, count(*) AS uses,
           bool_and(label = 'spam') AS spam_only, bool_and(label = 'ham') AS ham_only
    FROM (SELECT label, unnest(words) AS word FROM hashed_subjects) GROUP BY word)""",
    """
SELECT bucket::INT AS bucket, coalesce(sum(uses), 0)::BIGINT AS occurrences,
       count(word) AS distinct_words, count(*) FILTER (spam_only) AS spam_only_words,
       count(*) FILTER (ham_only) AS ham_only_words,
       first(word ORDER BY uses DESC, word) AS top_word, max(uses) / sum(uses) AS top_share
FROM range(100) buckets(bucket) LEFT JOIN used USING (bucket) GROUP BY bucket""",
)

TOP_TERMS_PER_CLASS = query(
    WORD_MODEL_CTES,
    """
leaning AS (
    SELECT 'spam' AS label, (1 + spam_count) / (1 + ham_count) AS ratio, *
    FROM word_terms WHERE spam_count > 0
    UNION ALL
    SELECT 'ham', (1 + ham_count) / (1 + spam_count), * FROM word_terms WHERE ham_count > 0)""",
    """
SELECT label,
       row_number() OVER (
           PARTITION BY label ORDER BY ratio DESC, spam_count + ham_count DESC, term)::INT AS place,
       term, spam_count, ham_count, (1 + spam_count) / (spam_terms + vocab_size) AS spam_weight,
       (1 + ham_count) / (ham_terms + vocab_size) AS ham_weight
FROM leaning JOIN word_stats USING (model) QUALIFY place <= 100""",
)

VOCABULARY_GROWTH = query(
    WORD_MODEL_CTES,
    """
uses AS (SELECT DISTINCT received_at::DATE AS used_on, label, unnest(tokens) AS term FROM records),
sizes AS (
    SELECT received_on, count(DISTINCT term) FILTER (label = 'spam') AS spam_terms,
           count(DISTINCT term) FILTER (label = 'ham') AS ham_terms,
           count(DISTINCT term) AS vocab_size
    FROM (SELECT DISTINCT received_at::DATE AS received_on FROM records)
    LEFT JOIN uses ON used_on <= received_on GROUP BY received_on)""",
    """
SELECT received_on, vocab_size - lag(vocab_size, 1, 0) OVER (ORDER BY received_on) AS new_terms,
       spam_terms, ham_terms, vocab_size, spam_terms / nullif(spam_terms + ham_terms, 0) AS p_spam
FROM sizes""",
)

DAILY_TERM_DRIFT = query(
    WORD_MODEL_CTES,
    """
dates AS (SELECT received_on, count(*) AS messages FROM messages GROUP BY received_on),
seen AS (
    SELECT received_on, term, count(*) AS uses,
           count(*) / sum(count(*)) OVER (PARTITION BY received_on) AS p
    FROM (SELECT received_on, unnest(tokens) AS term FROM messages) GROUP BY 1, 2),
trained AS (
    SELECT received_on, term,
           (spam_count + ham_count) / sum(spam_count + ham_count) OVER (PARTITION BY received_on) q
    FROM dates, word_terms),
compared AS (
    SELECT *, (coalesce(p, 0) + coalesce(q, 0)) / 2 AS m
    FROM seen FULL JOIN trained USING (received_on, term))""",
    """
SELECT received_on, messages, coalesce(sum(uses), 0)::BIGINT AS token_count,
       coalesce(sum(uses) FILTER (q ISNULL), 0)::BIGINT AS unknown_tokens,
       count(term) FILTER (q ISNULL) AS unknown_terms,
       CASE WHEN sum(uses) > 0
            THEN (sum(p * log2(p / m)) + sum(q * log2(q / m))) / 2 END AS divergence
FROM dates LEFT JOIN compared USING (received_on) GROUP BY 1, 2""",
)

EXPLAIN_VERDICTS = query(
    WORD_VERDICTS_CTES,
    """
pulls AS (
    SELECT msg_id, verdict, term, occurrences,
           if(verdict = 'spam', 1, -1) * occurrences * (
               ln((1 + coalesce(spam_count, 0)) / (spam_terms + vocab_size))
               - ln((1 + coalesce(ham_count, 0)) / (ham_terms + vocab_size))) AS contribution
    FROM (SELECT *, count(*)::INT AS occurrences
          FROM (SELECT msg_id, model, verdict, unnest(tokens) AS term FROM verdicts) GROUP BY ALL)
    JOIN word_stats USING (model) LEFT JOIN word_terms USING (model, term))""",
    """
SELECT msg_id,
       row_number() OVER (PARTITION BY msg_id ORDER BY round(contribution, 6) DESC, term)::INT
           AS place,
       verdict, term, occurrences, contribution
FROM pulls WHERE round(contribution, 6) > 0 QUALIFY place <= 3""",
)

MAILBOX_SPAM_DIGEST = query(
    WORD_VERDICTS_CTES,
    f"""
daily AS (
    SELECT mailbox_id, received_on, address, count(*) AS messages,
           count(*) FILTER (verdict = 'spam') AS spam_messages,
           (list(msg_id ORDER BY {ROUNDED_MARGIN_SQL}, msg_id) FILTER (verdict = 'spam'))[:5] review_ids
    FROM verdicts JOIN mailboxes USING (mailbox_id) GROUP BY 1, 2, 3)""",
    """
SELECT * EXCLUDE (review_ids),
       (SELECT sum(w.spam_messages) / sum(w.messages) FROM daily w
        WHERE w.mailbox_id = d.mailbox_id AND d.received_on - w.received_on BETWEEN 0 AND 6)
           AS spam_share_7d,
       review_ids
FROM daily d WHERE spam_messages > 0""",
)

SUBJECT_BURSTS = query(
    WORD_VERDICTS_CTES,
    """
paused AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY wording ORDER BY received_at)
                            + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT *, array_to_string(tokens, ' ') AS wording FROM verdicts WHERE len(tokens) > 0)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY wording ORDER BY received_at) burst
    FROM paused)""",
    """
SELECT wording, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS messages,
       count(DISTINCT mailbox_id) AS mailbox_count, any_value(verdict) AS verdict
FROM numbered GROUP BY wording, burst HAVING count(*) >= 3""",
)

TAGGED_SUBJECT_WAVES = query(
    WORD_VERDICTS_CTES,
    """
placed AS (
    SELECT *, count(DISTINCT msg_id) OVER (PARTITION BY term) = 1 AS is_tag
    FROM (SELECT msg_id, verdict, date_trunc('hour', received_at) AS slot,
                 unnest(tokens) AS term, generate_subscripts(tokens, 1) AS position
          FROM verdicts)),
untagged AS (
    SELECT verdict, slot, string_agg(term, ' ' ORDER BY position) FILTER (NOT is_tag) AS template,
           bool_or(is_tag) AS tagged
    FROM placed GROUP BY msg_id, verdict, slot
    HAVING count(DISTINCT term) FILTER (NOT is_tag AND term NOT IN ('re', 'fw', 'fwd')) >= 2),
peaks AS (
    SELECT template, opening.slot AS peak_start, count(*) AS peak_tagged
    FROM (SELECT DISTINCT template, slot FROM untagged WHERE tagged) opening
    JOIN untagged later USING (template)
    WHERE tagged AND later.slot BETWEEN opening.slot AND opening.slot + INTERVAL 11 HOUR
    GROUP BY template, peak_start
    QUALIFY row_number() OVER (PARTITION BY template ORDER BY peak_tagged DESC, peak_start) = 1)""",
    """
SELECT template, count(*) AS messages, count(*) FILTER (tagged) AS tagged_messages,
       count(*) FILTER (verdict = 'spam') AS spam_messages, peak_start, peak_tagged
FROM untagged JOIN peaks USING (template) GROUP BY ALL
HAVING peak_tagged >= 3 AND 2 * peak_tagged > tagged_messages""",
)

EMERGING_TERMS = query(
    WORD_MODEL_CTES,
    REPORTS_CTES,
    """
SELECT term, min(received_on) AS first_seen_on, count(*) AS messages,
       count(*) FILTER (label = 'spam') AS reported_spam,
       count(*) FILTER (label = 'ham') AS reported_ham
FROM (SELECT DISTINCT msg_id, received_on, unnest(tokens) AS term FROM messages)
LEFT JOIN judged USING (msg_id) ANTI JOIN word_terms USING (term)
GROUP BY term HAVING count(*) >= 3""",
)

EXACT_VOCABULARY_SIZES = query(
    WORD_MODEL_CTES,
    """
uses AS (
    SELECT DISTINCT date_trunc('week', received_at)::DATE AS used_in, label, unnest(tokens) AS term
    FROM records)""",
    """
SELECT week_start, mail_class, count(DISTINCT term) FILTER (used_in = week_start) AS week_terms,
       count(DISTINCT term) AS terms_to_date
FROM (SELECT DISTINCT used_in AS week_start, unnest(['spam', 'ham', 'both']) mail_class FROM uses)
LEFT JOIN uses ON used_in <= week_start AND mail_class IN (label, 'both') GROUP BY 1, 2""",
)

EXACT_DAILY_TERM_COUNTS = query(
    WORD_MODEL_CTES,
    """
SELECT received_on, term, count(*) AS uses,
       sum(count(*)) OVER (PARTITION BY received_on) AS day_tokens
FROM (SELECT received_on, unnest(tokens) AS term FROM messages) GROUP BY 1, 2""",
)

EXACT_DAILY_MARGINS = query(
    WORD_VERDICTS_CTES,
    """
SELECT received_on, list_sort(list(log_spam - log_ham)) AS margins
FROM verdicts WHERE verdict NOTNULL GROUP BY received_on""",
)

EXACT_INCOMING_TERM_COUNTS = query(
    WORD_MODEL_CTES,
    """
SELECT term, coalesce(spam_count, 0) AS spam_count, coalesce(ham_count, 0) AS ham_count,
       (SELECT sum(spam_count) FROM word_terms) AS spam_tokens,
       (SELECT sum(ham_count) FROM word_terms) AS ham_tokens
FROM (SELECT DISTINCT unnest(tokens) AS term FROM messages) LEFT JOIN word_terms USING (term)""",
)
