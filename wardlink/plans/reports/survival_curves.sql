-- Kaplan-Meier survival per group.
-- uses: follow_up
WITH deaths AS (SELECT dx_group, time_days, count(*) AS n_deaths FROM follow_up WHERE died GROUP BY ALL),
risk_sets AS (
    SELECT dx_group, d.time_days, count(*) AS n_at_risk, n_deaths
    FROM deaths d JOIN follow_up f USING (dx_group) WHERE f.time_days >= d.time_days GROUP BY ALL
)
SELECT *, product(1 - n_deaths / n_at_risk) OVER (PARTITION BY dx_group ORDER BY time_days) AS survival FROM risk_sets
