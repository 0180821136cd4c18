-- The log-rank test of each group against all others.
-- uses: follow_up
WITH death_times AS (SELECT time_days AS t, count(*) AS d FROM follow_up WHERE died GROUP BY ALL),
risk_sets AS (
    SELECT *, sum(own) OVER (PARTITION BY t) AS n
    FROM (SELECT dx_group, t, d, count(*) AS own FROM death_times JOIN follow_up ON time_days >= t GROUP BY ALL)
),
moments AS (
    SELECT dx_group, sum(d * own / n) AS mean, sum(d * own * (n - own) * (n - d) / nullif(n * n * (n - 1), 0)) AS variance
    FROM risk_sets GROUP BY ALL
),
counts AS (SELECT dx_group, count(*) AS n_patients, count(*) FILTER (died) AS observed FROM follow_up GROUP BY ALL)
SELECT counts.*, coalesce(mean, 0) AS expected, (observed - expected) / nullif(sqrt(variance), 0) AS z_score
FROM counts LEFT JOIN moments USING (dx_group)
