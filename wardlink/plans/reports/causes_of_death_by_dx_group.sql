-- Causes of early and late deaths in the first year, per group.
-- uses: cohort_index_stays, underlying_causes
WITH counts AS (
    SELECT dx_group, CASE WHEN days_alive <= 30 THEN 'early' ELSE 'late' END AS death_period,
        coalesce(cause, '(none)') AS cause_category, count(*) AS n_deaths
    FROM cohort_index_stays JOIN underlying_causes USING (lopnr) WHERE days_alive BETWEEN 0 AND 365 GROUP BY ALL
)
SELECT *, n_deaths / sum(n_deaths) OVER (PARTITION BY dx_group, death_period) AS share_of_deaths FROM counts
