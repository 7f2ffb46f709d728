"""DuckDB reference queries for the deterministic queries in ``learning``."""

from topicmill.plans.common import CALIBRATION_START
from topicmill.plans.common_sql import (
    FORUM_CORPUS,
    FORUM_MODEL,
    LABELLED_MESSAGES,
    label_ctes,
    tokenize_ctes,
    tokens_sql,
    model_ctes,
)
from topicmill.plans.evaluation_sql import holdout_ctes

PROPAGATED_TOPICS = f"""
    WITH RECURSIVE {LABELLED_MESSAGES},
    threads AS MATERIALIZED (
        SELECT messages.msg_id, messages.reply_to_id, topic
        FROM messages LEFT JOIN wins USING (delivery_id)
        QUALIFY row_number() OVER (PARTITION BY messages.msg_id ORDER BY delivery_id) = 1),
    inherited AS (
        SELECT msg_id, topic, msg_id AS source_msg_id, 0::BIGINT AS hops
        FROM threads WHERE topic IS NOT NULL
        UNION ALL
        SELECT threads.msg_id, inherited.topic, source_msg_id, hops + 1
        FROM inherited JOIN threads ON reply_to_id = inherited.msg_id AND threads.topic IS NULL)
    SELECT msg_id, inherited.topic, source_msg_id, hops
    FROM threads LEFT JOIN inherited USING (msg_id)
"""


def _mixture_step(step: int) -> str:
    return f"""
    shares_{step} AS MATERIALIZED (
        SELECT topic, sum(part) / (SELECT sum(c) FROM usage) AS share
        FROM (SELECT topic, c * share * tf / sum(share * tf) OVER (PARTITION BY word) AS part
              FROM weights JOIN usage USING (word) JOIN shares_{step - 1} USING (topic))
        GROUP BY topic)"""


MIXTURE_SHARES = f"""
    WITH {FORUM_MODEL}, {tokenize_ctes()},
    usage AS MATERIALIZED (
        SELECT word, count(*) AS c FROM words
        WHERE word IN (SELECT word FROM weights WHERE word_count > 100) GROUP BY word),
    shares_0 AS (SELECT topic, 1 / count(*) OVER () AS share FROM totals WHERE word_count > 100),
    {",".join(_mixture_step(step) for step in range(1, 21))}
    SELECT topic, coalesce(shares_20.share, 0) AS share
    FROM shares_0 LEFT JOIN shares_20 USING (topic)
"""


def _self_training_ctes(previous_prefix: str, prefix: str) -> str:
    pseudo_labelled = (
        f"SELECT topic, word FROM {previous_prefix}wins JOIN words USING (id)"
    )
    model = model_ctes(
        prefix=prefix, tokens=f"{tokens_sql(FORUM_CORPUS)} UNION ALL {pseudo_labelled}"
    )
    return f"{model}, {label_ctes(prefix=prefix)}"


SELF_TRAINED_LABELS = f"""
    WITH {LABELLED_MESSAGES},
         {_self_training_ctes("", "once_")},
         {_self_training_ctes("once_", "twice_")},
         {_self_training_ctes("twice_", "final_")}
    SELECT id AS delivery_id, a.topic AS first_topic, d.status, d.topic,
           (a.topic IS DISTINCT FROM b.topic)::BIGINT + (b.topic IS DISTINCT FROM c.topic)::BIGINT
               + (c.topic IS DISTINCT FROM d.topic)::BIGINT AS n_changes
    FROM labels a JOIN once_labels b USING (id) JOIN twice_labels c USING (id)
    JOIN final_labels d USING (id)
"""

NAIVE_BAYES_LABELS = f"""
    WITH {FORUM_MODEL}, {tokenize_ctes()},
    priors AS (
        SELECT topic, count(*) / sum(count(*)) OVER () AS prior
        FROM ({FORUM_CORPUS}) GROUP BY topic),
    trials AS (
        SELECT id, word, unnest((SELECT list(topic) FROM totals)) AS topic
        FROM words SEMI JOIN counts USING (word)),
    scores AS (
        SELECT id, topic, ln(prior) + sum(ln((coalesce(n, 0) + 0.1)
                   / (word_count + 0.1 * (SELECT count(DISTINCT word) FROM counts)))) AS log_score
        FROM trials JOIN totals USING (topic) JOIN priors USING (topic)
        LEFT JOIN counts USING (topic, word) GROUP BY id, topic, prior)
    SELECT delivery_id, topic, log_score FROM texts LEFT JOIN scores USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(log_score, 9) DESC, topic) = 1
"""

CALIBRATION_AND_TEST_LABELS = f"""
    WITH {holdout_ctes(f"created_utc >= {CALIBRATION_START}")}
    SELECT comment_id AS id, retrieved_on, topic, topic = true_topic AS correct, created_utc
    FROM wins
"""
