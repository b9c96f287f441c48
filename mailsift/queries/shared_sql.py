"""DuckDB SQL fragments implementing the classifiers, shared by the other ``_sql`` modules.

The SQL uses the most direct implementation, such as fitting a full model per fold, and shares no
code with the Spark jobs. It expects each table in the data directory as a view of the same name.
"""

from __future__ import annotations


def query(*parts: str) -> str:
    """Build a ``WITH`` statement from CTEs followed by a final ``SELECT``."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH " + ",\n".join(ctes) + "\n" + select


def trim_sql(text: str) -> str:
    """Build SQL that strips leading and trailing characters up to U+0020 from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def normalize_text_sql(text: str) -> str:
    """Build SQL that removes punctuation from ``text`` and lowercases it.

    DuckDB lowercases one character at a time, so dotted I and final sigma need special handling.
    """
    stripped = rf"""regexp_replace({text}, '[,#;"''!.\[\]()+?:/*-]', '', 'g')"""
    with_final_sigma = rf"regexp_replace({stripped}, '(\pL)\x{{3a3}}(\PL|$)', '\1' || chr(962) || '\2', 'g')"
    return f"lower(replace({with_final_sigma}, chr(304), 'i' || chr(775)))"


def tokenize_sql(text: str) -> str:
    """Build SQL that tokenizes already trimmed ``text`` for the word classifier."""
    return rf"regexp_extract_all({normalize_text_sql(text)}, '[^ \x09-\x0d]+')"


def words_of(text: str) -> str:
    """Build SQL that splits ``text`` on spaces and drops empty tokens."""
    return f"regexp_extract_all({text}, '[^ ]+')"


def pieces_of(text: str) -> str:
    """Build SQL for the compat split on spaces, which drops only trailing empty tokens."""
    return (
        f"CASE WHEN {text} <> '' AND rtrim({text}, ' ') = '' THEN []"
        f" ELSE string_split(rtrim({text}, ' '), ' ') END"
    )


def hash_bucket_sql(text: str, num_buckets: str = "100") -> str:
    """Build SQL that computes the hash bucket of ASCII ``text``."""
    char_codes = (
        f"list_transform(regexp_extract_all({text}, '.'), lambda c: ascii(c)::BIGINT)"
    )
    unsigned_hash = f"list_reduce(list_prepend(0, {char_codes}), lambda h, c: (31 * h + c) % 4294967296)"
    signed_hash = f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)"
    return f"(({signed_hash} % {num_buckets} + {num_buckets}) % {num_buckets})::INT"


def seeded_random_sql(*key_exprs: str) -> str:
    """Build SQL that hashes a key to a deterministic value in [0, 1), using seed 42."""
    return f"('0x' || md5(concat_ws(':', 42, {', '.join(key_exprs)}))[:13])::BIGINT / 16 ** 13"


def lines_cte(name: str, mail_table: str, text: str = "raw") -> str:
    """Build CTE ``name``, exploding ``text`` to ``line_no`` and ``line``; other columns remain."""
    return rf"""
{name} AS (
    SELECT * EXCLUDE (pieces), unnest(pieces) AS line, generate_subscripts(pieces, 1)::INT line_no
    FROM (
        SELECT * EXCLUDE ({text}),
               regexp_split_to_array(
                   regexp_replace({text}, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS pieces
        FROM {mail_table} WHERE {text} <> ''))"""


def records_cte(name: str, mail_table: str) -> str:
    """Build CTE ``name`` with the subject and tokens of each subject line in ``mail_table``."""
    return f"""{lines_cte(f"{name}_lines", mail_table)},
{name} AS (
    SELECT *, {tokenize_sql("subject")} AS tokens,
           (row_number() OVER (PARTITION BY msg_id ORDER BY line_no) - 1)::INT AS record_no
    FROM (
        SELECT *, {trim_sql("substr(line, instr(line, 'Subject:') + 8)")} AS subject
        FROM {name}_lines WHERE contains(line, 'Subject:')))"""


def word_model_ctes(prefix: str, records_table: str) -> str:
    """Build CTEs ``<prefix>_terms`` and ``<prefix>_stats``, with one word model per ``model``."""
    return f"""
{prefix}_terms AS (
    SELECT model, term, count(*) FILTER (label = 'spam') AS spam_count,
           count(*) FILTER (label = 'ham') AS ham_count
    FROM (SELECT model, label, unnest(tokens) AS term FROM {records_table}) GROUP BY ALL),
{model_stats_cte(prefix)}"""


def model_stats_cte(prefix: str) -> str:
    """Build CTE ``<prefix>_stats`` with vocabulary sizes and priors from ``<prefix>_terms``."""
    return f"""
{prefix}_stats AS (
    SELECT model, count(*) FILTER (spam_count > 0) AS spam_terms,
           count(*) FILTER (ham_count > 0) AS ham_terms, count(*) AS vocab_size,
           spam_terms / (spam_terms + ham_terms) AS p_spam,
           ham_terms / (spam_terms + ham_terms) AS p_ham
    FROM {prefix}_terms GROUP BY model)"""


VERDICT_SQL = """CASE WHEN log_spam - log_ham > 1e-9 THEN 'spam'
                  WHEN log_spam IS NOT NULL THEN 'ham' END"""

ROUNDED_MARGIN_SQL = "(log_spam - log_ham)::DECIMAL(18, 6)"

CONFUSION_COUNTS_SQL = """count(*) FILTER (label = 'spam' AND verdict = 'spam') AS tp,
       count(*) FILTER (label = 'spam' AND verdict = 'ham') AS fn,
       count(*) FILTER (label = 'ham' AND verdict = 'spam') AS fp,
       count(*) FILTER (label = 'ham' AND verdict = 'ham') AS tn,
       (tp + tn) / nullif(tp + fn + fp + tn, 0) AS accuracy"""


def scored(
    name: str, records_table: str, model_prefix: str, smoothing: str = "1"
) -> str:
    """Build CTE ``name``, scoring each record with the word model matching its ``model`` key."""

    def score_sql(label: str) -> str:
        weight = (
            f"({smoothing} + coalesce({label}_count, 0))::DOUBLE"
            f" / (s.{label}_terms + {smoothing} * s.vocab_size)"
        )
        return f"ln(any_value(s.p_{label})) + coalesce(sum(ln({weight})) FILTER (term NOTNULL), 0)"

    return f"""
{name}_input AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {records_table}),
{name}_scores AS (
    SELECT row_id, {score_sql("spam")} AS log_spam, {score_sql("ham")} AS log_ham,
           (count(term) - count(spam_count))::INT AS unknown_tokens
    FROM (SELECT row_id, model, unnest(list_append(tokens, NULL)) AS term
          FROM {name}_input WHERE tokens NOTNULL)
    JOIN {model_prefix}_stats s USING (model) LEFT JOIN {model_prefix}_terms USING (model, term)
    WHERE s.spam_terms > 0 AND s.ham_terms > 0 GROUP BY row_id),
{name} AS (
    SELECT * EXCLUDE (row_id), {VERDICT_SQL} AS verdict
    FROM {name}_input LEFT JOIN {name}_scores USING (row_id))"""


def float_scores_cte(name: str, records_table: str) -> str:
    """Build CTE ``name``, scoring each record with the compat word model in 32-bit floats."""

    def factors_sql(label: str) -> str:
        factor = f"(1 + coalesce({label}_count, 0))::FLOAT / ({label}_terms + vocab_size)::FLOAT"
        return f"list(({factor})::FLOAT ORDER BY position) AS {label}_factors"

    def score_sql(label: str) -> str:
        factors = f"list_prepend(1::FLOAT, coalesce({label}_factors, []))"
        product = f"p_{label} * list_reduce({factors}, lambda a, b: a * b)"
        return f"CASE WHEN tokens NOTNULL THEN {product} END AS score_{label}"

    return f"""
{name}_input AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM {records_table}, compat_stats),
{name}_factors AS (
    SELECT row_id, {factors_sql("spam")}, {factors_sql("ham")}
    FROM (SELECT row_id, spam_terms, ham_terms, vocab_size, unnest(tokens) AS term,
                 generate_subscripts(tokens, 1) AS position FROM {name}_input)
    LEFT JOIN compat_terms USING (term) GROUP BY row_id),
{name} AS (
    SELECT *, {score_sql("spam")}, {score_sql("ham")},
           CASE WHEN score_spam > score_ham THEN 'spam' WHEN tokens NOTNULL THEN 'ham' END verdict
    FROM {name}_input LEFT JOIN {name}_factors USING (row_id))"""


def hashed_lines_cte(name: str, mail_table: str, compat: bool = False) -> str:
    """Build CTE ``name`` with the subject lines and cleaned subjects for the hashed classifier."""
    seen_spaces_only_line = "bool_or(regexp_full_match(line, ' +')) OVER (PARTITION BY msg_id ORDER BY line_no)"
    return f"""{lines_cte(f"{name}_all", mail_table)},
{name} AS (
    SELECT *, regexp_replace(replace(line, 'Subject: ', ''), '[^a-zA-Z0-9 ]', '', 'g') AS subject
    FROM (SELECT *, {seen_spaces_only_line if compat else "false"} AS blocked FROM {name}_all)
    WHERE NOT blocked AND contains(lower(split_part(line, ' ', 1)), 'subject'))"""


def hashed_input_ctes(prefix: str, compat: bool = False) -> str:
    """Build tokenized CTEs ``<prefix>_subjects`` (training) and ``<prefix>_messages`` (scoring)."""
    return f"""{hashed_lines_cte(f"{prefix}_filed", "corpus", compat)},
{hashed_lines_cte(f"{prefix}_incoming", "inbox", compat)},
{prefix}_subjects AS (
    SELECT subject, if(bool_or(label = 'ham'), 'ham', 'spam') AS label,
           {"[subject]" if compat else words_of("subject")} AS words,
           if({seeded_random_sql("subject")} < 0.6, 'train', 'test') AS side
    FROM {prefix}_filed GROUP BY subject),
{prefix}_messages AS (
    SELECT msg_id, subject, {(pieces_of if compat else words_of)("subject")} AS words
    FROM inbox LEFT JOIN (
        SELECT msg_id, arg_min(subject, line_no) AS subject FROM {prefix}_incoming GROUP BY msg_id
    ) USING (msg_id))"""


def hashed_model(
    name: str, subjects_table: str, num_buckets: int = 100, smoothing: float = 1
) -> str:
    """Build CTE ``name`` with the log prior and log weight for each label and bucket."""
    alpha = f"{smoothing}::DOUBLE"
    return f"""
{name} AS (
    SELECT label, bucket, ln((n + {alpha}) / (everything + 2 * {alpha})) AS log_prior,
           ln((coalesce(uses, 0) + {alpha})
              / sum(coalesce(uses, 0) + {alpha}) OVER (PARTITION BY label)) AS log_weight
    FROM (SELECT label, count(*) AS n, sum(count(*)) OVER () AS everything,
                 unnest(range({num_buckets}))::INT AS bucket FROM {subjects_table} GROUP BY label)
    LEFT JOIN (
        SELECT label, {hash_bucket_sql("word", str(num_buckets))} AS bucket, count(*) AS uses
        FROM (SELECT label, unnest(words) AS word FROM {subjects_table}) GROUP BY 1, 2
    ) USING (label, bucket))"""


def hashed_scores_cte(
    name: str, input_table: str, model_table: str, num_buckets: int = 100
) -> str:
    """Build CTE ``name``, scoring each input row's ``words`` with a hashed model."""

    def score_sql(label: str) -> str:
        log_prior = f"(SELECT any_value(log_prior) FROM {model_table} m WHERE m.label = '{label}')"
        return f"CASE WHEN subject NOTNULL THEN {log_prior} + coalesce({label}_sum, 0) END log_{label}"

    return f"""
{name}_input AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {input_table}),
{name}_sums AS (
    SELECT row_id, sum(log_weight) FILTER (label = 'spam') AS spam_sum,
           sum(log_weight) FILTER (label = 'ham') AS ham_sum
    FROM (SELECT row_id, {hash_bucket_sql("word", str(num_buckets))} AS bucket
          FROM (SELECT row_id, unnest(words) AS word FROM {name}_input))
    JOIN {model_table} USING (bucket) GROUP BY row_id),
{name} AS (
    SELECT *, {VERDICT_SQL} AS verdict, (verdict = 'spam')::INT::DOUBLE AS prediction
    FROM (SELECT *, {score_sql("spam")}, {score_sql("ham")}
          FROM {name}_input LEFT JOIN {name}_sums USING (row_id)))"""


# Defines ``corpus`` (training mail) and ``inbox`` (deduplicated incoming mail).
MAIL_CTES = """
corpus AS (SELECT *, 0 AS model FROM labeled_mail WHERE label IN ('ham', 'spam')),
inbox AS (SELECT DISTINCT *, received_at::DATE AS received_on FROM inbox_mail)"""

# Adds training ``records``, the model (``word_terms``, ``word_stats``) and incoming ``messages``.
WORD_MODEL_CTES = f"""{MAIL_CTES},
{records_cte("records", "corpus")},
{word_model_ctes("word", "records")},
{records_cte("incoming", "inbox")},
messages AS (
    SELECT *, 0 AS model FROM inbox
    LEFT JOIN (SELECT msg_id, line, subject, tokens FROM incoming WHERE record_no = 0)
    USING (msg_id))"""

WORD_VERDICTS_CTES = f"{WORD_MODEL_CTES}, {scored('verdicts', 'messages', 'word')}"

_COMPAT_SEGMENT_SQL = f"nullif(regexp_extract({trim_sql('line[9:]')}, '[^|]+'), '')"
_COMPAT_TRAINING_TEXT_SQL = normalize_text_sql(
    trim_sql(r"replace(segment, '\s+', ' ')")
)
_COMPAT_SUBJECT_SQL = trim_sql(
    normalize_text_sql(trim_sql(r"replace(line[9:], '\s+', ' ')"))
)

# Compat versions of the word model CTEs, prefixed ``compat_``. Must follow ``WORD_MODEL_CTES``.
COMPAT_MODEL_CTES = f"""
compat_records AS (
    SELECT msg_id, line_no, label, segment, coalesce({pieces_of("cleaned")}, []) AS spellings,
           list_transform(spellings, lambda piece: {trim_sql("piece")}) AS tokens
    FROM (SELECT *, {_COMPAT_TRAINING_TEXT_SQL} AS cleaned
          FROM (SELECT *, {_COMPAT_SEGMENT_SQL} AS segment FROM records))),
compat_terms AS (
    SELECT term, count(*) FILTER (label = 'spam') AS spam_count,
           count(*) FILTER (label = 'ham') AS ham_count
    FROM (SELECT label, unnest(tokens) AS term FROM compat_records) GROUP BY term),
compat_stats AS (
    SELECT count(*) FILTER (spam_count > 0) AS spam_terms,
           count(*) FILTER (ham_count > 0) AS ham_terms,
           (SELECT count(DISTINCT s) FROM (SELECT unnest(spellings) AS s FROM compat_records))
               AS vocab_size,
           spam_terms::FLOAT / (spam_terms + ham_terms)::FLOAT AS p_spam,
           ham_terms::FLOAT / (spam_terms + ham_terms)::FLOAT AS p_ham
    FROM compat_terms),
compat_messages AS (
    SELECT *, {words_of("subject")} AS tokens
    FROM (SELECT msg_id, {_COMPAT_SUBJECT_SQL} AS subject FROM messages))"""

# Defines ``last_report`` (latest report per message) and ``judged`` (those labeled ham or spam).
REPORTS_CTES = """
last_report AS (
    SELECT * FROM mail_reports
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY reported_at DESC, report_id DESC) = 1),
judged AS (SELECT msg_id, label FROM last_report WHERE label IN ('ham', 'spam'))"""


def hashed_verdicts(prefix: str, compat: bool = False) -> str:
    """Build CTEs ``<prefix>_model``, fitted on all training subjects, and ``<prefix>_verdicts``.

    Must follow ``MAIL_CTES``.
    """
    return f"""{hashed_input_ctes(prefix, compat)},
{hashed_model(f"{prefix}_model", f"{prefix}_subjects")},
{hashed_scores_cte(f"{prefix}_verdicts", f"{prefix}_messages", f"{prefix}_model")}"""
