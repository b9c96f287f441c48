"""DuckDB SQL equivalents of the queries in ``queries.text_steps``."""

from mailsift.queries.shared_sql import (
    COMPAT_MODEL_CTES,
    MAIL_CTES,
    WORD_MODEL_CTES,
    hash_bucket_sql,
    hashed_input_ctes,
    pieces_of,
    query,
    trim_sql,
    normalize_text_sql,
)

_HASHED_CTES = f"{MAIL_CTES}, {hashed_input_ctes('hashed')}"
_SUBJECT_WITHOUT_MARKER = "replace(line, 'Subject: ', '')"
_NORMALIZED_SUBJECT = trim_sql(r"regexp_replace(subject, '[ \x09-\x0d]+', ' ', 'g')")
_COMPAT_NORMALIZED_SUBJECT = trim_sql(r"replace(subject, '\s+', ' ')")

MAIL_LINES = query(
    WORD_MODEL_CTES, "SELECT msg_id, line_no, label, line FROM records_lines"
)

SUBJECT_LINES_CONTAINS = query(
    WORD_MODEL_CTES, "SELECT msg_id, line_no, label, line FROM records"
)

SUBJECT_LINES_FIRST_WORD = query(
    _HASHED_CTES, "SELECT msg_id, line_no, label, line FROM hashed_filed"
)

SUBJECT_BY_OFFSET = query(
    WORD_MODEL_CTES,
    f"SELECT msg_id, line_no, subject, {trim_sql('line[9:]')} AS compat_subject FROM records",
)

SUBJECT_BY_MARKER = query(
    _HASHED_CTES,
    f"SELECT msg_id, line_no, {_SUBJECT_WITHOUT_MARKER} AS subject FROM hashed_filed",
)

SUBJECT_FIRST_SEGMENT = query(
    WORD_MODEL_CTES,
    COMPAT_MODEL_CTES,
    "SELECT msg_id, line_no, segment FROM compat_records",
)

FIRST_SUBJECT = query(
    WORD_MODEL_CTES,
    hashed_input_ctes("hashed"),
    """
SELECT msg_id, w.subject AS word_subject, h.subject AS hashed_subject
FROM messages w JOIN hashed_messages h USING (msg_id)""",
)

CLEAN_ALPHANUMERIC = query(
    _HASHED_CTES,
    f"SELECT msg_id, line_no, {_SUBJECT_WITHOUT_MARKER} AS subject, f.subject AS cleaned FROM hashed_filed f",
)

CLEAN_PUNCTUATION = query(
    WORD_MODEL_CTES,
    f"SELECT msg_id, line_no, subject, {normalize_text_sql('subject')} AS cleaned FROM records",
)

NORMALIZE_WHITESPACE = query(
    WORD_MODEL_CTES,
    f"""
SELECT msg_id, line_no, {_NORMALIZED_SUBJECT} AS normalized, {_COMPAT_NORMALIZED_SUBJECT} AS compat_normalized
FROM records""",
)

TOKENIZE = query(
    WORD_MODEL_CTES,
    """
SELECT msg_id, line_no, generate_subscripts(tokens, 1)::INT - 1 AS position, unnest(tokens) AS token
FROM records""",
)

WORD_SUBJECT_TOKENS = query(
    WORD_MODEL_CTES,
    COMPAT_MODEL_CTES,
    """
SELECT msg_id, line_no, label, subject, r.tokens, c.tokens AS compat_tokens
FROM records r JOIN compat_records c USING (msg_id, line_no, label)""",
)

DROP_EMPTY_TOKENS = query(
    WORD_MODEL_CTES,
    COMPAT_MODEL_CTES,
    f"SELECT msg_id, {pieces_of('subject')} AS pieces, tokens FROM compat_messages",
)

ROUTE_BY_CLASS = query(
    WORD_MODEL_CTES, "SELECT msg_id, line_no, label, subject FROM records"
)

DEDUP_SUBJECTS = query(_HASHED_CTES, "SELECT subject, label FROM hashed_subjects")

HASH_WHOLE_SUBJECT = query(
    _HASHED_CTES,
    f"SELECT subject, {hash_bucket_sql('subject')} AS bucket FROM hashed_subjects",
)

HASH_SUBJECT_WORDS = query(
    _HASHED_CTES,
    f"""
SELECT subject, list_transform(words, lambda word: {hash_bucket_sql("word")}) AS buckets
FROM hashed_subjects""",
)
