"""DuckDB reference queries for ``topics``."""

from topicmill.plans.common_sql import (
    DUMP_CORPUS,
    FORUM_MODEL,
    LABELLED_MESSAGES,
    TOPIC_RANKING_CTE,
    model_ctes,
)

_COSINES = """
    vectors AS (
        SELECT topic, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY topic)) AS value
        FROM weights WHERE word_count > 100 AND weight > 0),
    cosines AS MATERIALIZED (
        SELECT a.topic, b.topic AS neighbour, sum(a.value * b.value) AS cosine
        FROM vectors a JOIN vectors b ON a.word = b.word AND a.topic <> b.topic GROUP BY ALL)"""

UNIT_VECTORS = f"WITH {FORUM_MODEL}, {_COSINES} SELECT * FROM vectors"

PAIR_COSINES = (
    f"WITH {FORUM_MODEL}, {_COSINES} SELECT * FROM cosines WHERE topic < neighbour"
)

DRIFT = f"""
    WITH {FORUM_MODEL}, {model_ctes(DUMP_CORPUS, "new_")},
    shares AS (
        SELECT topic, coalesce(weights.tf, 0) AS p, coalesce(new_weights.tf, 0) AS q,
               (p + q) / 2 AS m
        FROM weights FULL JOIN new_weights USING (topic, word))
    SELECT topic, totals.word_count AS old_word_count, new_totals.word_count AS new_word_count,
           count(*) FILTER (p = 0) AS n_new_words,
           sum(coalesce(p * log2(nullif(p, 0) / m), 0) + coalesce(q * log2(nullif(q, 0) / m), 0))
               / 2 AS divergence
    FROM shares JOIN totals USING (topic) JOIN new_totals USING (topic)
    WHERE totals.word_count > 0 AND new_totals.word_count > 0 GROUP BY ALL
"""

NEAREST_TOPICS = f"""
    WITH {FORUM_MODEL}, {_COSINES}
    SELECT topic,
           row_number() OVER (PARTITION BY topic ORDER BY round(cosine, 9) DESC, neighbour) AS rank,
           neighbour, cosine
    FROM cosines QUALIFY rank <= 5
"""

LINKED_GROUPS = f"""
    WITH RECURSIVE {LABELLED_MESSAGES}, {TOPIC_RANKING_CTE}, {_COSINES},
    links AS MATERIALIZED (
        SELECT topic AS member, neighbour FROM cosines WHERE round(cosine, 9) >= 0.1),
    reach AS (
        SELECT topic, topic AS member FROM totals WHERE word_count > 100
        UNION SELECT topic, neighbour FROM reach JOIN links USING (member))
    SELECT reach.topic, first(member ORDER BY word_count DESC, member) AS group_name,
           count(*) AS group_size, sum(n_messages)::BIGINT AS group_messages
    FROM reach JOIN standings ON standings.topic = member GROUP BY reach.topic
"""
