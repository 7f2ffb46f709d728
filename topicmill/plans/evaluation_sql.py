"""DuckDB reference queries for ``evaluation``."""

from topicmill.plans.common import TEST_START
from topicmill.plans.common_sql import FORUM_CORPUS, label_ctes, model_ctes


def holdout_ctes(is_test: str, weight: str = "weight") -> str:
    """Build CTEs that label the comments matching ``is_test`` with a model trained on the rest."""
    test_messages = f"""
        SELECT row_number() OVER () AS id, id AS comment_id, retrieved_on, created_utc,
               topic AS true_topic, text
        FROM ({FORUM_CORPUS}) WHERE {is_test}"""
    return f"{model_ctes(f'{FORUM_CORPUS} AND NOT ({is_test})')}, {label_ctes(test_messages, weight=weight)}"


def _fold_results_sql(fold: int, scoring: str, weight: str) -> str:
    return f"""(
        WITH {holdout_ctes(f"(floor(created_utc / 86400)::BIGINT % 4 + 4) % 4 = {fold}", weight)}
        SELECT {fold}::BIGINT AS fold, '{scoring}' AS scoring, count(*) AS n_test,
               count(labels.topic) AS n_classified,
               count(*) FILTER (labels.topic = true_topic) AS n_correct,
               count(*) FILTER (rank <= 10) AS n_in_top
        FROM labels
        LEFT JOIN candidates ON labels.id = candidates.id AND candidates.topic = true_topic
        HAVING count(*) > 0)"""


_TEST_SET_CTES = holdout_ctes(f"created_utc >= {TEST_START}")

PRECISION_AND_RECALL = f"""
    WITH {_TEST_SET_CTES},
    actual AS (
        SELECT true_topic AS topic, count(*) AS n,
               count(*) FILTER (labels.topic = true_topic) AS hits
        FROM labels GROUP BY true_topic),
    predicted AS (SELECT topic, count(*) AS n FROM wins GROUP BY topic)
    SELECT topic, coalesce(actual.n, 0) AS n_true, coalesce(predicted.n, 0) AS n_predicted,
           coalesce(hits, 0) AS n_correct,
           n_correct / predicted.n AS precision, n_correct / actual.n AS recall
    FROM (SELECT DISTINCT topic FROM ({FORUM_CORPUS}))
    LEFT JOIN actual USING (topic) LEFT JOIN predicted USING (topic)
"""

CONFUSION_MATRIX = f"""
    WITH {_TEST_SET_CTES}
    SELECT true_topic, status, label, count(*) AS n_comments,
           count(*) / sum(count(*)) OVER (PARTITION BY true_topic) AS share
    FROM labels GROUP BY true_topic, status, label
"""

RULE_PARAM_SWEEP = f"""
    WITH {_TEST_SET_CTES},
    grid AS (
        SELECT top_k, unnest([0, 100, 1000, 10000])::BIGINT AS threshold
        FROM (SELECT unnest([1, 3, 10, 30])::BIGINT AS top_k)),
    results AS (
        SELECT id, true_topic, top_k, threshold, count(topic) AS n_candidates,
               arg_min(topic, rank) FILTER (rank <= top_k AND word_count > threshold) AS winner
        FROM grid LEFT JOIN texts ON true
        LEFT JOIN (SELECT * FROM candidates WHERE rank <= 30) USING (id) GROUP BY ALL)
    SELECT top_k, threshold, count(id) AS n_test, count(winner) AS n_classified,
           count(*) FILTER (winner = true_topic) AS n_correct,
           count(*) FILTER (winner IS NULL AND n_candidates > 0) AS n_below_threshold
    FROM results GROUP BY ALL
"""

CROSS_VALIDATION = " UNION ALL ".join(
    _fold_results_sql(fold, scoring, weight)
    for fold in range(4)
    for scoring, weight in (("tfidf", "weight"), ("tf", "tf"))
)
