"""DuckDB SQL for the queries in `classifier`, assuming a saved four-layer network."""

from shelfspark.plans.shared_sql import SPLIT_EXPR, VALID_RATINGS

_EXAMPLES = f"""(
    SELECT user_id, book_id, {SPLIT_EXPR} AS split, rating::INT AS label
    FROM {VALID_RATINGS} WHERE rating IN (0, 1, 2, 3, 4, 5)
)"""


def _build_prediction_sql(relation: str) -> str:
    """Return a subquery that adds `probability` and `predicted_rating` to rows with both ids."""
    forward_pass_sql = f"""(
        SELECT DISTINCT user_id, book_id, [user_id::DOUBLE, book_id::DOUBLE] AS outputs
        FROM {relation} WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    )"""
    for layer, lower_bound in enumerate(["0", "0", "0", "'-inf'::DOUBLE"]):
        activation_expr = (
            f"greatest(bias + list_dot_product(weights, outputs), {lower_bound})"
        )
        forward_pass_sql = f"""(
            SELECT user_id, book_id, list({activation_expr} ORDER BY unit) AS outputs
            FROM {forward_pass_sql}, (SELECT * FROM network_weights WHERE layer = {layer})
            GROUP BY user_id, book_id
        )"""
    return f"""(
        SELECT *,
            [exp(output - list_max(outputs)) FOR output IN outputs] AS powers,
            [power / list_sum(powers) FOR power IN powers] AS probability,
            list_position(probability, list_max(probability))::INT - 1 AS predicted_rating
        FROM {relation} JOIN {forward_pass_sql} USING (user_id, book_id)
    )"""


_CLASSIFIED_TEST_SET = _build_prediction_sql(
    f"(SELECT * FROM {_EXAMPLES} WHERE split = 'test')"
)

CLASSIFIER_EXAMPLES = f"""
SELECT user_id, book_id, split, [user_id::DOUBLE, book_id::DOUBLE] AS features, label,
    [(class = label)::DOUBLE FOR class IN range(n_classes)] AS label_onehot
FROM (SELECT *, max(label) OVER () + 1 AS n_classes FROM {_EXAMPLES})
"""

CLASSIFIER_PROBABILITIES = f"""
SELECT DISTINCT user_id, book_id, probability FROM {_build_prediction_sql("ratings")}
"""

CLASSIFIER_PREDICT_REQUESTS = f"""
SELECT request_id, user_id, book_id, predicted_rating, list_max(probability) AS confidence
FROM {_build_prediction_sql("score_requests")}
"""

CLASSIFIER_METRICS = f"""
SELECT count(*) AS n_test, count(*) FILTER (predicted_rating = label) AS n_correct,
    round_even(10000 * n_correct / nullif(n_test, 0), 0) / 100 AS accuracy_pct,
    avg(-ln(greatest(probability[label + 1], 1e-7))) AS log_loss
FROM {_CLASSIFIED_TEST_SET}
"""

CLASSIFIER_CONFUSION = f"""
SELECT actual::INT AS actual_rating, guess::INT AS predicted_rating, count(label) AS n_examples,
    count(label) / nullif(sum(count(label)) OVER (PARTITION BY actual), 0) AS share
FROM range(6) AS actuals(actual) CROSS JOIN range(6) AS guesses(guess)
    LEFT JOIN {_CLASSIFIED_TEST_SET} ON label = actual AND predicted_rating = guess
GROUP BY actual, guess
"""
