"""DuckDB reference queries for ``reports``. The session time zone must be UTC."""

from topicmill.plans.common_sql import LABELLED_MESSAGES, TOPIC_RANKING_CTE, lower_case

TOPIC_RANKING = f"WITH {LABELLED_MESSAGES}, {TOPIC_RANKING_CTE} SELECT * FROM standings"

FRACTIONAL_TOPIC_COUNTS = f"""
    WITH {LABELLED_MESSAGES},
    sharers AS (
        SELECT topic, rank = min(rank) OVER message AS won,
               coalesce(score / nullif(sum(score) OVER message, 0), 1 / count(*) OVER message)
                   AS part
        FROM candidates WHERE rank <= 10 AND word_count > 100 WINDOW message AS (PARTITION BY id))
    SELECT topic, count(*) AS n_candidate, count(*) FILTER (won) AS n_won, sum(part) AS soft_count
    FROM sharers GROUP BY topic
"""

DAILY_LEADERBOARDS = f"""
    WITH {LABELLED_MESSAGES},
    places AS (
        SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_messages DESC, topic) AS position
        FROM (SELECT created_at::DATE AS day, topic, count(*) AS n_messages
              FROM wins WHERE created_at IS NOT NULL GROUP BY ALL))
    SELECT today.day, today.position, today.topic, today.n_messages,
           yesterday.position AS previous_position
    FROM places today
    LEFT JOIN places yesterday ON yesterday.topic = today.topic AND yesterday.day = today.day - 1
    WHERE today.position <= 10
"""

CUMULATIVE_LEADERBOARDS = f"""
    WITH {LABELLED_MESSAGES},
    hours AS (
        SELECT DISTINCT date_trunc('hour', received_at) + INTERVAL 1 HOUR AS hour_end
        FROM messages),
    events AS (
        SELECT topic, received_at, 1 AS n FROM wins
        UNION ALL SELECT topic, (SELECT min(received_at) FROM messages), 0 FROM totals)
    SELECT hour_end,
           row_number() OVER (PARTITION BY hour_end ORDER BY sum(n) DESC, topic) AS position,
           topic, sum(n)::BIGINT AS n_messages
    FROM hours JOIN events ON received_at < hour_end
    GROUP BY hour_end, topic QUALIFY position <= 10
"""

BURSTS = f"""
    WITH {LABELLED_MESSAGES},
    hourly AS (
        SELECT topic, date_trunc('hour', created_at) AS hour_start, count(*) AS n_messages
        FROM wins WHERE created_at IS NOT NULL GROUP BY ALL),
    compared AS (
        SELECT this.*, coalesce(sum(earlier.n_messages), 0)::BIGINT AS n_before
        FROM hourly this LEFT JOIN hourly earlier
          ON earlier.topic = this.topic AND earlier.hour_start < this.hour_start
         AND earlier.hour_start >= this.hour_start - INTERVAL 24 HOUR
        GROUP BY ALL)
    SELECT *, 24 * n_messages / (n_before + 1) AS lift, n_messages >= 5 AND lift >= 10 AS trending
    FROM compared
"""

TOP_TOPICS_PER_USER = f"""
    WITH {LABELLED_MESSAGES}
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n_messages DESC, topic) AS rank,
           topic, n_messages, n_messages / sum(n_messages) OVER (PARTITION BY user_id) AS share
    FROM (SELECT user_id, topic, count(DISTINCT msg_id) AS n_messages
          FROM wins WHERE user_id IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 3
"""

TOP_TOPICS_BY_AUDIENCE = f"""
    WITH {LABELLED_MESSAGES}
    SELECT row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, topic) AS position, topic,
           count(DISTINCT user_id) AS n_users, count(*) AS n_messages,
           max(by_user) / count(*) AS top_user_share
    FROM (SELECT *, count(*) OVER (PARTITION BY topic, user_id) AS by_user
          FROM wins WHERE user_id IS NOT NULL)
    GROUP BY topic QUALIFY position <= 10
"""

AUDIENCE_OVERLAP = f"""
    WITH {LABELLED_MESSAGES},
    members AS (
        SELECT *, count(*) OVER (PARTITION BY topic) AS n_users
        FROM (SELECT DISTINCT topic, user_id FROM wins WHERE user_id IS NOT NULL))
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_shared,
           count(*) / (a.n_users + b.n_users - count(*)) AS jaccard
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.topic < b.topic
    GROUP BY a.topic, b.topic, a.n_users, b.n_users
"""

RECOMMENDED_TOPICS = f"""
    WITH {LABELLED_MESSAGES},
    members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY topic) AS n_users
        FROM (SELECT DISTINCT topic, user_id FROM wins WHERE user_id IS NOT NULL)),
    pairs AS (
        SELECT a.topic, b.topic AS other, count(*) / (a.n_users + b.n_users - count(*)) AS jaccard
        FROM members a JOIN members b USING (user_id)
        GROUP BY a.topic, b.topic, a.n_users, b.n_users),
    affinities AS (
        SELECT user_id, other AS topic, sum(jaccard) AS affinity
        FROM members JOIN pairs USING (topic) GROUP BY user_id, other)
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(affinity, 9) DESC, topic) AS rank,
           topic, affinity
    FROM affinities ANTI JOIN members USING (user_id, topic) QUALIFY rank <= 3
"""

TOP_TOPIC_PER_HASHTAG = f"""
    WITH {LABELLED_MESSAGES},
    tags AS (SELECT DISTINCT id, topic, {lower_case("unnest(hashtags)")} AS hashtag FROM wins),
    uses AS (SELECT hashtag, topic, count(*) AS n FROM tags WHERE hashtag <> '' GROUP BY ALL)
    SELECT hashtag, sum(n)::BIGINT AS n_messages, count(*) AS n_topics,
           first(topic ORDER BY n DESC, topic) AS topic, max(n) / sum(n) AS share
    FROM uses GROUP BY hashtag
"""

COUNTRY_ROLLUP = f"""
    WITH {LABELLED_MESSAGES},
    placed AS (SELECT topic, coalesce(country, 'unknown') AS country, user_id FROM wins)
    SELECT level, topic, country, count(*) AS n_messages, count(DISTINCT user_id) AS n_users
    FROM (SELECT 'topic_country' AS level, * FROM placed
          UNION ALL SELECT 'topic', topic, '*', user_id FROM placed
          UNION ALL SELECT 'country', '*', country, user_id FROM placed
          UNION ALL SELECT 'total', '*', '*', user_id FROM placed)
    GROUP BY ALL
"""

MOST_REPEATED_TEXTS = f"""
    WITH {LABELLED_MESSAGES}
    SELECT topic,
           row_number() OVER (
               PARTITION BY topic ORDER BY n_messages DESC, round(score, 12) DESC, text) AS rank,
           text, n_messages, score
    FROM (SELECT topic, text, count(DISTINCT msg_id) AS n_messages, max(score) AS score
          FROM wins GROUP BY ALL)
    QUALIFY rank <= 3
"""
