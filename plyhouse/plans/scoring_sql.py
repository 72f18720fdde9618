"""DuckDB reference query for ``plans.scoring.feature_drift``, which needs the saved scaler but not the network."""

from plyhouse.plans.training_sql import NUMERIC_INPUTS

INPUT_DRIFT = f"""
WITH scaled AS (
    SELECT *, (value - (SELECT vals FROM model_tensors WHERE tensor = 'scaler_mean')[position])
        / (SELECT vals FROM model_tensors WHERE tensor = 'scaler_scale')[position] AS z
    FROM ({NUMERIC_INPUTS})
)
SELECT dataset_id, feature, name, count(*) AS games, avg(z) AS mean_z, stddev_pop(z) AS std_z,
    count(*) FILTER (z NOT BETWEEN -3 AND 3) AS outliers
FROM scaled LEFT JOIN datasets ON dataset_id = id GROUP BY 1, 2, 3"""
