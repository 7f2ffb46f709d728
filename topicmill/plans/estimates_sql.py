"""DuckDB reference queries for the exact values that ``estimates`` approximates."""

from topicmill.plans.common_sql import LABELLED_MESSAGES

EXACT_REACH = f"""
    WITH {LABELLED_MESSAGES},
    visits AS (
        SELECT topic, user_id, received_at::DATE AS day,
               min(day) OVER (PARTITION BY topic, user_id) AS first_day
        FROM wins WHERE user_id IS NOT NULL)
    SELECT topic, day, count(*) AS n_messages, count(DISTINCT user_id) AS day_users,
           sum(count(DISTINCT user_id) FILTER (day = first_day))
               OVER (PARTITION BY topic ORDER BY day)::BIGINT AS total_users
    FROM visits GROUP BY topic, day
"""

SORTED_WINNING_SCORES = f"""
    WITH {LABELLED_MESSAGES}
    SELECT topic, list(score ORDER BY score) AS scores FROM wins GROUP BY topic
"""
