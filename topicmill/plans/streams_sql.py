"""DuckDB reference queries for ``streams``. The session time zone must be UTC."""

from topicmill.plans.common_sql import (
    ACCEPTED_LINES,
    ARCHIVE_LINES,
    DUMP_CORPUS,
    FORUM_MODEL,
    LABELLED_MESSAGES,
    LABELLED_RECORDS,
    LOG_RECORDS,
    TOPIC_RANKING_CTE,
    json_integer,
    json_string,
    label_ctes,
    tokenize_ctes,
    model_ctes,
)

FINAL_SNAPSHOTS = f"""
    WITH {LABELLED_RECORDS}, {TOPIC_RANKING_CTE}
    SELECT 'tweet_count' AS category, topic, n_messages FROM standings
    UNION ALL SELECT 'tweet_count_web', topic, n_messages FROM standings WHERE position <= 10
"""

SERVED_TOPICS_AND_COUNTS = f"""
    WITH {model_ctes(DUMP_CORPUS)}, {label_ctes(LOG_RECORDS)}, {TOPIC_RANKING_CTE}
    SELECT topic, word_count, count(word) AS n_words, coalesce(sum(tf), 0) AS tf_sum, n_messages
    FROM standings LEFT JOIN weights USING (topic, word_count) GROUP BY ALL
"""

CHART_ROWS = f"""
    WITH {LABELLED_RECORDS}, {TOPIC_RANKING_CTE}
    SELECT position - 1 AS position, topic, n_messages
    FROM standings WHERE standings.position BETWEEN 2 AND 10
"""

ARCHIVE_TOPIC_RANKING = f"""
    WITH {FORUM_MODEL}, {label_ctes(ACCEPTED_LINES)}, {TOPIC_RANKING_CTE}
    SELECT topic, n_messages, position <= 10 AS on_leaderboard,
           CASE WHEN position BETWEEN 2 AND 10 THEN position - 1 END AS feed_position
    FROM standings
"""

RECORD_LABELS = f"""
    WITH {LABELLED_RECORDS}
    SELECT shard_id, log_offset, if(doc IS NULL, 'bad_payload', status) AS status, topic, score,
           if(doc IS NULL, NULL, label) AS label
    FROM labels
"""

SHARD_PROGRESS = f"""
    WITH {LABELLED_RECORDS}
    SELECT shard_id, count(*) AS n_records, count(*) - count(doc) AS n_bad,
           count(topic) AS n_classified, min(log_offset) AS first_offset,
           max(log_offset) AS last_offset, last_offset - first_offset + 1 - n_records AS n_missing
    FROM labels GROUP BY shard_id
"""

DECODED_MESSAGES = f"""
    SELECT shard_id, log_offset, {json_integer("id")} AS msg_id,
           CASE WHEN regexp_full_match(millis, '[0-9]{{1,14}}')
                THEN epoch_ms(millis::BIGINT)::TIMESTAMPTZ END AS created_at,
           {json_integer("user.id")} AS user_id, {json_string("lang")} AS lang, text,
           {json_string("place.country")} AS country
    FROM (SELECT *, {json_string("timestamp_ms")} AS millis FROM ({LOG_RECORDS}))
    WHERE text IS NOT NULL
"""

DISTINCT_PAYLOAD_COUNTS = f"""
    WITH {LABELLED_RECORDS}
    SELECT topic, count(payload) AS n_records, count(DISTINCT payload) AS n_messages
    FROM totals LEFT JOIN wins USING (topic) GROUP BY topic
"""

COUNTS_AFTER_DELETIONS = f"""
    WITH {FORUM_MODEL}, {label_ctes(ACCEPTED_LINES)},
    notices AS (SELECT DISTINCT {json_integer("delete.id")} AS deleted_id FROM ({ARCHIVE_LINES}))
    SELECT topic, count(id) - count(deleted_id) AS n_messages, count(deleted_id) AS n_withdrawn
    FROM totals LEFT JOIN wins USING (topic) LEFT JOIN notices ON deleted_id = {json_integer("id")}
    GROUP BY topic
"""

ON_TIME_HOURLY_COUNTS = f"""
    WITH {LABELLED_MESSAGES}
    SELECT date_trunc('hour', created_at) AS window_start, topic, count(*) AS n_messages
    FROM wins WHERE received_at <= created_at + INTERVAL 60 MINUTE GROUP BY ALL
"""

SLIDING_LEADERBOARDS = f"""
    WITH {LABELLED_MESSAGES}
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, topic) AS position,
           topic, count(*) AS n_messages
    FROM (SELECT topic, date_trunc('hour', received_at) - to_hours(unnest(range(6))) AS window_start
          FROM wins)
    GROUP BY window_start, topic QUALIFY position <= 10
"""

USER_SESSIONS = f"""
    WITH {LABELLED_MESSAGES},
    pauses AS (
        SELECT user_id, created_at, topic,
               created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
                            + INTERVAL 30 MINUTE AS after_pause
        FROM wins WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
    parts AS (
        SELECT user_id, session, topic, count(*) AS n,
               min(created_at) AS earliest, max(created_at) AS latest
        FROM (SELECT *, count(*) FILTER (after_pause)
                            OVER (PARTITION BY user_id ORDER BY created_at) AS session FROM pauses)
        GROUP BY ALL)
    SELECT user_id, min(earliest) AS session_start, max(latest) AS session_end,
           sum(n)::BIGINT AS n_messages, count(*) AS n_topics,
           first(topic ORDER BY n DESC, topic) AS topic
    FROM parts GROUP BY user_id, session
"""

TRAINED_WEIGHTS = f"WITH {FORUM_MODEL} SELECT word, topic, n, tf, idf FROM weights"

EXACT_WORD_COUNTS = f"""
    WITH {tokenize_ctes()} SELECT word, count(*) AS n_deliveries FROM words GROUP BY word
"""
