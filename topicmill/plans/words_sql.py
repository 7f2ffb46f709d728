"""DuckDB reference queries for ``words``."""

from topicmill.plans.common_sql import (
    COMMENT_RUNS,
    FORUM_CORPUS,
    FORUM_MODEL,
    tokenize_ctes,
)

COMMENT_TOKENS = f"""
    WITH comments AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, id, topic, {COMMENT_RUNS} AS runs
        FROM ({FORUM_CORPUS})),
    tokens AS (
        SELECT * FROM (
            SELECT row_id, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
            FROM comments)
        ANTI JOIN stop_words USING (word))
    SELECT id, topic, coalesce(string_agg(word, ' ' ORDER BY place), '') AS tokens,
           count(word) AS n_tokens
    FROM comments LEFT JOIN tokens USING (row_id) GROUP BY row_id, id, topic
"""

MESSAGE_WORDS = f"WITH {tokenize_ctes()} SELECT id AS delivery_id, word FROM words"

DOCUMENT_TERMS = f"""
    SELECT id, retrieved_on, word, topic, count(*) AS n
    FROM (SELECT *, unnest({COMMENT_RUNS}) AS word FROM (SELECT DISTINCT * FROM ({FORUM_CORPUS})))
    ANTI JOIN stop_words USING (word) GROUP BY ALL
"""

VOCABULARY = f"""
    WITH {FORUM_MODEL}
    SELECT word, sum(n)::BIGINT AS occurrences, df, n_topics, idf FROM weights GROUP BY ALL
"""

TOPICS_BY_COUNT = f"""
    WITH {FORUM_MODEL}
    SELECT word, topic, n, row_number() OVER (PARTITION BY word ORDER BY n DESC, topic) AS rank
    FROM counts
"""

KEYWORDS = f"""
    WITH {FORUM_MODEL}
    SELECT topic,
           row_number() OVER (PARTITION BY topic ORDER BY round(weight, 12) DESC, word) AS rank,
           word, n, weight
    FROM weights QUALIFY rank <= 10
"""
