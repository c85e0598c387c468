"""DuckDB SQL equivalents of the non-approximate queries in :mod:`retailspark.plans.evaluation`."""

CASES = "SELECT DISTINCT * FROM scored_cases WHERE actual IS NOT NULL AND probability IS NOT NULL"


def _confusion_counts(threshold: str) -> str:
    return f"""
        count(*) FILTER (NOT actual AND probability < {threshold}) AS tn,
        count(*) FILTER (NOT actual AND probability >= {threshold}) AS fp,
        count(*) FILTER (actual AND probability < {threshold}) AS fn,
        count(*) FILTER (actual AND probability >= {threshold}) AS tp
    """


def _quantile(quantile: str) -> str:
    position = f"{quantile} * (len(scores) - 1)"
    lower = f"scores[floor({position})::BIGINT + 1]"
    upper = f"scores[ceil({position})::BIGINT + 1]"
    return f"{lower} + ({position} - floor({position}))::DOUBLE * ({upper} - {lower})"


_PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
_RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
_SPECIFICITY = "coalesce(tn / nullif(tn + fp, 0), 0)"
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

CLASSIFICATION_METRICS = f"""
    SELECT model, {_confusion_counts("0.5")}, (tn + tp) / count(*) AS accuracy,
           CASE WHEN count(DISTINCT actual) = 1 THEN accuracy ELSE ({_RECALL} + {_SPECIFICITY}) / 2 END
               AS balanced_accuracy,
           {_PRECISION} AS precision, {_RECALL} AS recall, {_SPECIFICITY} AS specificity, {_F1} AS f1,
           avg(pow(probability - actual::INT, 2)) AS brier_score
    FROM ({CASES})
    GROUP BY model
"""

CLASSIFICATION_REPORT = f"""
    SELECT model, actual_class, {_PRECISION} AS precision, {_RECALL} AS recall, {_F1} AS f1, tp + fn AS support
    FROM (
        SELECT model, actual_class,
               count(*) FILTER (guess = actual_class AND actual::INT = actual_class) AS tp,
               count(*) FILTER (guess = actual_class AND actual::INT <> actual_class) AS fp,
               count(*) FILTER (guess <> actual_class AND actual::INT = actual_class) AS fn
        FROM (SELECT *, (probability >= 0.5)::INT AS guess, unnest([0, 1]) AS actual_class FROM ({CASES}))
        GROUP BY ALL
    )
"""

ROC_AUC_AVERAGE_PRECISION = f"""
    SELECT model, count(*) AS n_cases, count(*) FILTER (actual) AS n_positive,
           (sum(average_rank) FILTER (actual) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * (n_cases - n_positive), 0) AS roc_auc,
           coalesce(avg(precision) FILTER (actual), 0) AS average_precision
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS average_rank,
               avg(actual::INT) OVER (PARTITION BY model ORDER BY probability DESC) AS precision
        FROM ({CASES})
        WINDOW rising AS (PARTITION BY model ORDER BY probability)
    )
    GROUP BY model
"""

ROC_PR_CURVES = f"""
    SELECT DISTINCT model, probability AS threshold,
           count(*) FILTER (actual) OVER falling AS tp, count(*) FILTER (NOT actual) OVER falling AS fp,
           tp / nullif(count(*) FILTER (actual) OVER (PARTITION BY model), 0) AS recall,
           fp / nullif(count(*) FILTER (NOT actual) OVER (PARTITION BY model), 0) AS false_positive_rate,
           tp / (tp + fp) AS precision
    FROM ({CASES})
    WINDOW falling AS (PARTITION BY model ORDER BY probability DESC)
"""

TOP_FRACTION_LIFT = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY probability DESC, fold_id, case_id) AS place
        FROM ({CASES})
    ),
    cuts AS (
        SELECT model, unnest(['top_10', 'top_25', 'positives']) AS cut,
               unnest([(count(*) + 9) // 10, (count(*) + 3) // 4, count(*) FILTER (actual)]) AS k
        FROM ranked
        GROUP BY model
    )
    SELECT model, cut, k, count(*) FILTER (actual AND place <= k) AS hits, hits / nullif(k, 0) AS precision_at_k,
           coalesce(hits / nullif(count(*) FILTER (actual), 0), 0) AS recall_at_k,
           coalesce(precision_at_k / nullif(avg(actual::INT), 0), 0) AS lift_at_k
    FROM cuts JOIN ranked USING (model)
    GROUP BY model, cut, k
"""

THRESHOLD_SWEEP = f"""
    SELECT model, fold_id, threshold_pct, tp, fp, fn, precision, recall, f1,
           row_number() OVER (
               PARTITION BY model, fold_id ORDER BY f1 DESC, recall DESC, precision DESC, threshold_pct
           ) = 1 AS is_best
    FROM (
        SELECT model, fold_id, threshold_pct, {_confusion_counts("threshold_pct / 100")},
               {_PRECISION} AS precision, {_RECALL} AS recall, {_F1} AS f1
        FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM ({CASES}))
        GROUP BY model, fold_id, threshold_pct
    )
"""

THRESHOLD_MODEL_SELECTION = f"""
    WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY fold_id DESC) AS age FROM ({CASES})),
    chosen AS (
        SELECT model, threshold_pct AS chosen_pct, f1 AS validation_f1
        FROM ({THRESHOLD_SWEEP})
        WHERE is_best AND fold_id IN (SELECT fold_id FROM aged WHERE age = 4)
    )
    SELECT *, row_number() OVER (ORDER BY test_f1 DESC, model) = 1 AS is_best
    FROM (
        SELECT model, coalesce(chosen_pct, 50) AS threshold_pct, validation_f1,
               {_confusion_counts("coalesce(chosen_pct, 50) / 100")}, {_F1} AS test_f1
        FROM aged LEFT JOIN chosen USING (model)
        WHERE age <= 3
        GROUP BY model, chosen_pct, validation_f1
    )
"""

ERROR_CASES = f"""
    SELECT model, fold_id, case_id, probability, case_revenue,
           CASE WHEN actual = (probability >= 0.54) THEN 'T' ELSE 'F' END
               || CASE WHEN probability >= 0.54 THEN 'P' ELSE 'N' END AS outcome,
           row_number() OVER (
               PARTITION BY model, outcome
               ORDER BY CASE outcome WHEN 'FN' THEN -case_revenue::DOUBLE WHEN 'TN' THEN probability
                                     ELSE -probability END NULLS LAST, fold_id, case_id
           ) AS review_rank
    FROM ({CASES})
"""

CATEGORY_RECOMMENDATION_SUMMARY = f"""
    SELECT model, category, fold_id, count(*) AS n_cases, count(*) FILTER (probability >= 0.54) AS predicted_high,
           count(*) FILTER (actual) AS actual_high, avg(probability) AS avg_probability,
           avg(coalesce(case_revenue, 0))::DOUBLE AS avg_revenue
    FROM (SELECT * FROM ({CASES}) QUALIFY fold_id = max(fold_id) OVER (PARTITION BY model))
    WHERE category IS NOT NULL
    GROUP BY ALL
"""

SCORE_LEVEL_SUMMARY = f"""
    SELECT model,
           CASE WHEN probability >= high_cutoff THEN 'High' WHEN probability >= medium_cutoff THEN 'Medium'
                ELSE 'Low' END AS score_level,
           count(*) AS n_cases, avg(actual::INT) AS actual_rate, avg(probability) AS avg_score,
           high_cutoff, medium_cutoff
    FROM ({CASES})
    JOIN (
        SELECT model, {_quantile("0.9")} AS high_cutoff, {_quantile("0.5")} AS medium_cutoff
        FROM (SELECT model, list(probability ORDER BY probability) AS scores FROM ({CASES}) GROUP BY model)
    ) USING (model)
    GROUP BY ALL
"""
