"""DuckDB reference SQL for ``queries.hashed``."""

from mailsift.queries.shared_sql import (
    MAIL_CTES,
    hash_bucket_sql,
    hashed_scores_cte,
    hashed_input_ctes,
    hashed_model,
    hashed_verdicts,
    query,
)

HOLDOUT_CTES = f"""{hashed_model("model", "(FROM hashed_subjects WHERE side = 'train')")},
{hashed_scores_cte("held", "hashed_subjects", "model")},
figure AS (SELECT 100 * avg((verdict = label)::INT) AS accuracy_pct FROM held WHERE side = 'test')
"""

_HOLDOUT_COLUMNS = "side, log_spam, log_ham, verdict, accuracy_pct"
_SELECT_VERDICTS = "SELECT msg_id, subject, log_spam, log_ham, prediction, verdict FROM hashed_verdicts"

BUILD_HASHED_MODEL = query(
    MAIL_CTES,
    hashed_input_ctes("hashed"),
    HOLDOUT_CTES,
    f"SELECT subject, label, {_HOLDOUT_COLUMNS} FROM held, figure",
)

BUILD_HASHED_MODEL_COMPAT = query(
    MAIL_CTES,
    hashed_input_ctes("hashed", compat=True),
    HOLDOUT_CTES,
    f"SELECT subject, label, {hash_bucket_sql('subject')} bucket, {_HOLDOUT_COLUMNS} FROM held, figure",
)

CLASSIFY_HASHED_MODEL = query(MAIL_CTES, hashed_verdicts("hashed"), _SELECT_VERDICTS)

CLASSIFY_HASHED_MODEL_COMPAT = query(
    MAIL_CTES, hashed_verdicts("hashed", compat=True), _SELECT_VERDICTS
)

CLASSIFY_WITH_ML_PIPELINE = CLASSIFY_HASHED_MODEL

WRITE_SUBJECTS_BY_CLASS = query(
    MAIL_CTES, hashed_input_ctes("hashed"), "SELECT subject, label FROM hashed_subjects"
)

LABELED_POINTS = query(
    MAIL_CTES,
    hashed_input_ctes("hashed"),
    f"""
SELECT subject, (label = 'spam')::INT::DOUBLE AS label,
       list_transform(range(100), lambda b: len(list_filter(buckets, lambda x: x = b))::DOUBLE)
           AS features,
       {hash_bucket_sql("subject")} AS whole_bucket
FROM (SELECT *, list_transform(words, lambda word: {hash_bucket_sql("word")}) AS buckets
      FROM hashed_subjects)""",
)

FIT_MULTINOMIAL = query(
    MAIL_CTES, hashed_verdicts("hashed"), "SELECT * FROM hashed_model"
)
