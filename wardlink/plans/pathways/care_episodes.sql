-- Admissions merged into episodes wherever they overlap or adjoin.
WITH spells AS (
    SELECT *, CASE WHEN utdatum >= indatum THEN utdatum ELSE indatum END AS ends,
        row_number() OVER (PARTITION BY lopnr ORDER BY indatum) AS place
    FROM (SELECT DISTINCT * FROM par WHERE lopnr IS NOT NULL AND indatum IS NOT NULL)
),
marked AS (
    SELECT *, coalesce(indatum - 1 > max(ends) OVER (
        PARTITION BY lopnr ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)::INTEGER AS opens
    FROM spells
)
SELECT lopnr, episode_no, min(indatum) AS first_day, max(ends) AS last_day, count(*) AS n_admissions,
    count(DISTINCT sjukhus) AS n_hospitals
FROM (SELECT *, (sum(opens) OVER (PARTITION BY lopnr ORDER BY place))::INTEGER AS episode_no FROM marked)
GROUP BY ALL
