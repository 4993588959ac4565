"""Reference SQL for the `baseline` queries."""

from draftroom.plans.prospects_sql import PROSPECT_TABLE

BASELINE_FORECAST = f"""
    WITH prospects AS ({PROSPECT_TABLE})
    SELECT p.prospect_id, p.year, p.round AS actual, count(h.round) AS n_history,
           sum(h.round)::DOUBLE / nullif(count(h.round), 0) AS predicted
    FROM prospects p
    LEFT JOIN prospects h ON h.college = p.college AND h.pos = p.pos AND h.year < p.year
    GROUP BY p.prospect_id, p.year, p.round
"""

_WITH_SCORED = f"""
    WITH scored AS (
        SELECT *, round_even(predicted, 0)::INTEGER AS rounded
        FROM ({BASELINE_FORECAST}) WHERE predicted IS NOT NULL
    )
"""


def _metrics_by_year_sql(metric_exprs: str) -> str:
    return f"""
        {_WITH_SCORED}
        SELECT year::VARCHAR AS scope, {metric_exprs} FROM scored GROUP BY year
        UNION ALL
        SELECT 'all', {metric_exprs} FROM scored
    """


REGRESSION_METRICS = _metrics_by_year_sql("""
    count(*) AS n_rows,
    1 - sum(pow(actual - predicted, 2)) / nullif(count(*) * var_pop(actual), 0) AS r2,
    avg(pow(actual - predicted, 2)) AS mse, avg(abs(actual - predicted)) AS mae
""")

CLASSIFICATION_METRICS = _metrics_by_year_sql("""
    count(*) AS n_rows, count(*) FILTER (rounded = actual) AS n_correct,
    avg((rounded = actual)::INTEGER) AS accuracy,
    avg(pow(actual - rounded, 2)) AS mse, avg(abs(actual - rounded)) AS mae
""")

ROUNDED_MATCHES = f"""
    {_WITH_SCORED}
    SELECT prospect_id, actual, predicted, rounded, rounded = actual AS hit,
           avg((rounded = actual)::INTEGER) OVER (PARTITION BY actual) AS round_hit_rate
    FROM scored
"""

PREDICTION_DENSITY = f"""
    {_WITH_SCORED},
    cells AS (
        SELECT unnest(['actual', 'predicted']) AS series, unnest([actual, predicted]) AS value
        FROM scored
    ),
    widths AS (
        SELECT series, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
        FROM cells GROUP BY series HAVING min(value) < max(value)
    ),
    grid AS (
        SELECT series, unnest(range(91))::INTEGER AS grid_point
        FROM (VALUES ('actual'), ('predicted')) s(series)
    ),
    estimates AS (
        SELECT series, grid_point, grid_point / 10 AS x, bandwidth,
               avg(exp(-pow((grid_point / 10 - value) / bandwidth, 2) / 2))
                   / bandwidth / sqrt(2 * pi()) AS density
        FROM grid LEFT JOIN widths USING (series) LEFT JOIN cells USING (series)
        GROUP BY series, grid_point, bandwidth
    )
    SELECT * REPLACE (IF(density < 1e-12, 0, density) AS density) FROM estimates
"""
