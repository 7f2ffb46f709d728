"""DuckDB reference queries for ``models``."""

from topicmill.plans.common_sql import (
    BOTH_CORPORA,
    DUMP_CORPUS,
    FORUM_CORPUS,
    FORUM_MODEL,
    model_ctes,
)
from topicmill.plans.inputs_sql import TYPED_DUMP

TERM_FREQUENCIES = (
    f"WITH {FORUM_MODEL} SELECT word, topic, tf, word_count, n_topics FROM weights"
)

TOPIC_TOTALS = f"""
    WITH {FORUM_MODEL}
    SELECT topic, n_comments, word_count, count(word) AS n_words
    FROM (SELECT topic, count(*) AS n_comments FROM ({FORUM_CORPUS}) GROUP BY topic)
    JOIN totals USING (topic) LEFT JOIN counts USING (topic) GROUP BY ALL
"""

REFRESHED_TOPICS = f"""
    WITH {model_ctes(DUMP_CORPUS)}
    SELECT topic, totals.word_count, count(word) AS n_words, coalesce(sum(tf), 0) AS tf_sum
    FROM totals LEFT JOIN weights USING (topic) GROUP BY ALL
"""

SUMMED_TOTALS = f"WITH {model_ctes(BOTH_CORPORA)} SELECT topic, word_count FROM totals"

UPDATED_WEIGHTS = (
    f"WITH {model_ctes(BOTH_CORPORA)} SELECT word, topic, n, tf, idf FROM weights"
)

RECOVERED_WEIGHTS = f"WITH {FORUM_MODEL} SELECT word, topic, n, weight FROM weights"

MERGED_CORPUS = f"""
    SELECT id, subreddit, body, score, retrieved_on,
           CASE WHEN line_id IS NULL THEN 'kept'
                WHEN id IN (SELECT id FROM forum_comments) THEN 'updated'
                ELSE 'inserted' END AS action
    FROM (SELECT * FROM forum_comments UNION ALL BY NAME {TYPED_DUMP})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, line_id DESC NULLS FIRST) = 1
"""

_LATEST_FETCHES = """
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
"""
_CORPUS_OF = (
    "SELECT subreddit AS topic, body AS text FROM ({}) WHERE subreddit IS NOT NULL"
)

EDITED_COUNTS = f"""
    WITH {model_ctes(_CORPUS_OF.format(_LATEST_FETCHES), "old_")},
         {model_ctes(_CORPUS_OF.format(MERGED_CORPUS), "new_")}
    SELECT word, topic, coalesce(old_counts.n, 0) AS n_before,
           coalesce(new_weights.n, 0) AS n_after, coalesce(tf, 0) AS tf
    FROM old_counts FULL JOIN new_weights USING (word, topic)
"""
