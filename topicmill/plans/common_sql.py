"""Shared SQL fragments and CTE builders for the DuckDB reference queries."""

from __future__ import annotations


def lower_case(expr: str) -> str:
    """Build SQL for full Unicode lowercasing, as DuckDB mishandles dotted I and final sigma."""
    dotted_i_expr = f"replace({expr}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


_PRINTABLE_TEXT = r"regexp_replace(text, '[^\x09-\x0d\x20-\x7e]', '', 'g')"

COMMENT_RUNS = f"regexp_extract_all({lower_case('text')}, '[a-z0-9_]+')"
MESSAGE_RUNS = f"regexp_extract_all(lower({_PRINTABLE_TEXT}), '[a-z0-9_]+')"
UNICODE_RUNS = rf"regexp_extract_all({lower_case('text')}, '[\pL\pN_]+')"

FORUM_CORPUS = """
    SELECT * RENAME (subreddit AS topic, body AS text)
    FROM forum_comments WHERE subreddit IS NOT NULL
"""
ENGLISH_MESSAGES = "SELECT delivery_id AS id, * FROM messages WHERE lang = 'en'"
STRIPPED_LINE = r"regexp_replace(line, '^[ \x09-\x0d]+|[ \x09-\x0d]+$', '', 'g')"


def json_object(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a JSON object, and null otherwise."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def json_string(path: str) -> str:
    """Build SQL that extracts the string at ``path`` from the JSON column ``doc``."""
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def json_integer(path: str) -> str:
    """Build SQL that extracts the integer at ``path`` from the JSON column ``doc``."""
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '$.{path}' AS BIGINT) END"


DUMP_OBJECTS = f"""
    SELECT line_id, {json_object(STRIPPED_LINE)} AS doc FROM comment_lines WHERE doc IS NOT NULL
"""
DUMP_CORPUS = f"""
    SELECT {json_string("subreddit")} AS topic, {json_string("body")} AS text
    FROM ({DUMP_OBJECTS}) WHERE topic IS NOT NULL
"""
BOTH_CORPORA = f"SELECT topic, text FROM ({FORUM_CORPUS}) UNION ALL {DUMP_CORPUS}"
ARCHIVE_LINES = f"""
    SELECT *, {json_string("text")} AS text, {json_string("lang")} AS lang
    FROM (SELECT *, {STRIPPED_LINE} AS value, {json_object("value")} AS doc FROM archive_lines)
"""
ACCEPTED_LINES = f"""
    SELECT line_id AS id, * FROM ({ARCHIVE_LINES}) WHERE text IS NOT NULL AND lang = 'en'
"""
LOG_RECORDS = f"""
    SELECT shard_id || ':' || log_offset AS id, *, {json_string("text")} AS text
    FROM (SELECT *, {json_object("try(decode(payload))")} AS doc FROM stream_records)
"""


def tokens_sql(corpus: str, runs: str = COMMENT_RUNS) -> str:
    """Build a query that returns one (``topic``, ``word``) row per token in a corpus."""
    return f"""
        SELECT * FROM (SELECT topic, unnest({runs}) AS word FROM ({corpus}))
        ANTI JOIN stop_words USING (word)"""


def model_ctes(
    corpus: str = FORUM_CORPUS, prefix: str = "", tokens: str | None = None
) -> str:
    """Build the ``totals`` and ``weights`` CTEs for a model trained on a corpus."""
    return f"""
    {prefix}counts AS MATERIALIZED (
        SELECT topic, word, count(*) AS n FROM ({tokens or tokens_sql(corpus)}) GROUP BY ALL),
    {prefix}totals AS MATERIALIZED (
        SELECT topic, coalesce(sum(n), 0)::BIGINT AS word_count, count(*) OVER () AS n_topics
        FROM (SELECT DISTINCT topic FROM ({corpus})) LEFT JOIN {prefix}counts USING (topic)
        GROUP BY topic),
    {prefix}weights AS MATERIALIZED (
        SELECT *, n / word_count AS tf, count(*) OVER (PARTITION BY word) AS df,
               ln(n_topics / df) AS idf, tf * idf AS weight
        FROM {prefix}counts JOIN {prefix}totals USING (topic))"""


def tokenize_ctes(
    texts: str = ENGLISH_MESSAGES, prefix: str = "", runs: str = MESSAGE_RUNS
) -> str:
    """Build the CTEs for ``texts``, keyed by ``id``, and their distinct ``words``."""
    return f"""
    {prefix}texts AS MATERIALIZED ({texts}),
    {prefix}words AS MATERIALIZED (
        SELECT DISTINCT * FROM (SELECT id, unnest({runs}) AS word FROM {prefix}texts)
        ANTI JOIN stop_words USING (word))"""


def label_ctes(
    texts: str = ENGLISH_MESSAGES,
    prefix: str = "",
    weight: str = "weight",
    threshold: int = 100,
    runs: str = MESSAGE_RUNS,
) -> str:
    """Build the ``candidates``, ``labels`` and ``wins`` CTEs for the model with the same prefix."""
    return f"""{tokenize_ctes(texts, prefix, runs)},
    {prefix}candidates AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(score, 12) DESC, topic) AS rank
        FROM (SELECT id, topic, word_count, sum({weight}) AS score
              FROM {prefix}words JOIN {prefix}weights USING (word) GROUP BY ALL)),
    {prefix}outcomes AS (
        SELECT *,
            CASE WHEN topic IS NOT NULL THEN 'classified'
                 WHEN id IN (SELECT id FROM {prefix}candidates) THEN 'below_threshold'
                 WHEN id IN (SELECT id FROM {prefix}words) THEN 'no_known_words'
                 ELSE 'no_tokens' END AS status
        FROM {prefix}texts LEFT JOIN (
            SELECT id, arg_min(topic, rank) AS topic, arg_min(score, rank) AS score
            FROM {prefix}candidates WHERE rank <= 10 AND word_count > {threshold} GROUP BY id
        ) USING (id)),
    {prefix}labels AS MATERIALIZED (
        SELECT *,
            CASE status WHEN 'classified' THEN topic
                 WHEN 'no_tokens' THEN 'No matched reddit'
                 WHEN 'no_known_words' THEN 'No matched subreddit'
                 ELSE 'No subreddit match the threshould constraints' END AS label
        FROM {prefix}outcomes),
    {prefix}wins AS (SELECT * FROM {prefix}labels WHERE status = 'classified')"""


FORUM_MODEL = model_ctes()
LABELLED_MESSAGES = f"{FORUM_MODEL}, {label_ctes()}"
LABELLED_RECORDS = f"{FORUM_MODEL}, {label_ctes(LOG_RECORDS)}"
TOPIC_RANKING_CTE = """
    standings AS (
        SELECT *, row_number() OVER (ORDER BY n_messages DESC, topic) AS position
        FROM (SELECT topic, word_count, count(id) AS n_messages
              FROM totals LEFT JOIN wins USING (topic) GROUP BY ALL))"""
