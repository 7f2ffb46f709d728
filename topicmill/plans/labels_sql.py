"""DuckDB reference queries for ``labels``. The session time zone must be UTC."""

from topicmill.plans.common_sql import (
    BOTH_CORPORA,
    FORUM_CORPUS,
    FORUM_MODEL,
    LABELLED_MESSAGES,
    UNICODE_RUNS,
    label_ctes,
    tokens_sql,
    model_ctes,
)

_OUTCOMES = "SELECT delivery_id, status, topic, score FROM labels"

THRESHOLDED_LABELS = f"""
    WITH {LABELLED_MESSAGES} SELECT delivery_id, status, topic, score, label FROM labels
"""

BEST_SCORE_LABELS = f"WITH {FORUM_MODEL}, {label_ctes(threshold=-1)} {_OUTCOMES}"

TF_LABELS = f"WITH {FORUM_MODEL}, {label_ctes(weight='tf')} {_OUTCOMES}"

UNICODE_LABELS = f"""
    WITH {model_ctes(tokens=tokens_sql(FORUM_CORPUS, UNICODE_RUNS))},
         {label_ctes("SELECT delivery_id AS id, * FROM messages", runs=UNICODE_RUNS)}
    {_OUTCOMES}
"""

TOP_TEN_CANDIDATES = f"""
    WITH {LABELLED_MESSAGES}
    SELECT id AS delivery_id, rank, topic, score, word_count > 100 AS eligible
    FROM candidates WHERE rank <= 10
"""

INDEX_COVERAGE = f"""
    WITH {LABELLED_MESSAGES}
    SELECT delivery_id, count(DISTINCT word) AS n_words,
           count(DISTINCT word) FILTER (topic IS NOT NULL) AS n_known,
           count(topic) AS n_postings, count(DISTINCT topic) AS n_candidates
    FROM texts LEFT JOIN words USING (id) LEFT JOIN counts USING (word) GROUP BY delivery_id
"""

BLOCKING_TOPICS = f"""
    WITH {LABELLED_MESSAGES}
    SELECT topic, word_count, count(*) AS n_blocked, count(*) FILTER (rank = 1) AS n_first,
           count(*) FILTER (largest > 100) AS n_recoverable
    FROM (SELECT *, max(word_count) OVER (PARTITION BY id) AS largest FROM candidates)
    ANTI JOIN wins USING (id)
    WHERE rank <= 10 GROUP BY ALL
"""

WORD_CONTRIBUTIONS = f"""
    WITH {LABELLED_MESSAGES}
    SELECT delivery_id, word, topic, weight AS contribution,
           row_number() OVER (PARTITION BY id ORDER BY round(weight, 12) DESC, word) AS rank
    FROM wins JOIN words USING (id) JOIN weights USING (word, topic)
"""

MISSING_VOCABULARY = f"""
    WITH {LABELLED_MESSAGES}
    SELECT word, count(*) AS n_deliveries, count(DISTINCT user_id) AS n_users,
           count(*) FILTER (status = 'no_known_words') AS n_unmatched,
           min(received_at) AS first_seen
    FROM labels JOIN words USING (id) ANTI JOIN counts USING (word) GROUP BY word
"""

WIDESPREAD_WORDS = f"""
    WITH {LABELLED_MESSAGES}
    SELECT word, df, idf, count(DISTINCT id) AS n_deliveries, count(*) AS n_postings
    FROM words JOIN weights USING (word) WHERE 4 * df >= n_topics GROUP BY ALL
"""

LABEL_TRANSITIONS = f"""
    WITH {LABELLED_MESSAGES}, {model_ctes(BOTH_CORPORA, "new_")}, {label_ctes(prefix="new_")}
    SELECT labels.status AS old_status, labels.label AS old_label,
           new_labels.status AS new_status, new_labels.label AS new_label, count(*) AS n_messages
    FROM labels JOIN new_labels USING (id) GROUP BY ALL
"""

DAILY_HEALTH = f"""
    WITH {LABELLED_MESSAGES},
    coverage AS (
        SELECT id, count(*) AS n_words,
               count(*) FILTER (word NOT IN (SELECT word FROM counts)) AS n_unknown
        FROM words GROUP BY id)
    SELECT messages.received_at::DATE AS day,
           count(*) AS n_deliveries, count(status) AS n_english,
           count(*) FILTER (status = 'classified') AS n_classified,
           count(*) FILTER (status = 'no_tokens') AS n_no_tokens,
           count(*) FILTER (status = 'no_known_words') AS n_no_known_words,
           count(*) FILTER (status = 'below_threshold') AS n_below_threshold,
           sum(n_unknown) / sum(n_words) AS unknown_word_rate
    FROM messages LEFT JOIN labels USING (delivery_id) LEFT JOIN coverage USING (id) GROUP BY day
"""
