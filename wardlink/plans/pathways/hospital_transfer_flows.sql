-- Transfers between each pair of listed hospitals.
WITH visits AS (
    SELECT *, lag(sjukhus) OVER route AS from_hospital, lag(utdatum) OVER route AS left_on,
        lag(care_region) OVER route AS from_region
    FROM (SELECT DISTINCT lopnr, sjukhus, indatum, utdatum FROM par WHERE lopnr IS NOT NULL AND utdatum >= indatum)
    JOIN hospitals USING (sjukhus)
    WINDOW route AS (PARTITION BY lopnr ORDER BY indatum, utdatum, center_name IS NOT NULL, sjukhus)
)
SELECT from_hospital, sjukhus AS to_hospital, center_name AS to_center,
    (care_region <> from_region)::INTEGER AS crosses_region, count(*) AS n_transfers, count(DISTINCT lopnr) AS n_patients
FROM visits WHERE from_hospital <> sjukhus AND indatum - left_on IN (0, 1)
GROUP BY ALL
