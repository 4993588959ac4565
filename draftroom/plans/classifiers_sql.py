"""SQL equivalents of the naive Bayes queries in `classifiers`. Other models have no closed form."""

from draftroom.plans.preparation_sql import WITH_MODEL_INPUT

NAIVE_BAYES_PREDICTIONS = f"""
    {WITH_MODEL_INPUT},
    cells AS (
        SELECT prospect_id, round, split, unnest(range(len(features))) AS feature,
               unnest(features) AS x
        FROM model_input
    ),
    training AS (SELECT * FROM cells WHERE split = 'train'),
    normals AS (
        SELECT round AS candidate, feature, count(*) AS size, avg(x) AS mean,
               var_pop(x) + 1e-9 * (SELECT max(v)
                           FROM (SELECT var_pop(x) AS v FROM training GROUP BY feature))
                   AS variance
        FROM training GROUP BY round, feature
    ),
    scores AS (
        SELECT prospect_id, split, round, candidate,
               ln(size) - sum(ln(2 * pi() * variance) + pow(x - mean, 2) / variance) / 2 AS score
        FROM cells JOIN normals USING (feature)
        GROUP BY prospect_id, split, round, candidate, size
    )
    SELECT prospect_id, split, round AS actual, arg_max(candidate, score) AS predicted
    FROM scores GROUP BY prospect_id, split, round
"""

PREDICTED_ROUND_COUNTS = f"""
    WITH predictions AS ({NAIVE_BAYES_PREDICTIONS}),
    pairs AS (
        SELECT DISTINCT actual, unnest((SELECT list(DISTINCT actual) FROM predictions)) AS predicted
        FROM predictions
    )
    SELECT actual, predicted, count(prospect_id) AS n_rows,
           sum(count(prospect_id)) OVER (PARTITION BY actual)::BIGINT AS n_actual,
           sum(count(prospect_id)) OVER (PARTITION BY predicted)::BIGINT AS n_predicted
    FROM pairs LEFT JOIN (SELECT * FROM predictions WHERE split = 'test') USING (actual, predicted)
    GROUP BY actual, predicted
"""
