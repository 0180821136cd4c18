-- Each day's fall in survival, shared out among that day's deaths and added up by kind of cause.
-- uses: survival_curves, follow_up, underlying_causes
WITH kinds AS (
    SELECT dx_group, time_days,
        count(*) FILTER (regexp_matches(cause, '^(G|I6|S0|C7[012]|D[34][23])')) AS n_neurological
    FROM follow_up JOIN underlying_causes USING (lopnr) WHERE died GROUP BY ALL
),
falls AS (
    SELECT *, coalesce(lag(survival) OVER (PARTITION BY dx_group ORDER BY time_days), 1) - survival AS fall
    FROM survival_curves JOIN kinds USING (dx_group, time_days)
)
SELECT dx_group, time_days, n_at_risk, n_neurological, n_deaths - n_neurological AS n_other,
    sum(fall * n_neurological / n_deaths) OVER (PARTITION BY dx_group ORDER BY time_days) AS neurological_risk,
    1 - survival - neurological_risk AS other_risk
FROM falls
