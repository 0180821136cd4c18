-- Observed and expected deaths per unit and year.
-- uses: stay_outcomes, stays_on_arrival
WITH risks AS (
    SELECT avdnamn, start_year, died_30d, avg(died_30d) OVER (PARTITION BY floor(saps3_score / 5)) AS risk
    FROM stay_outcomes JOIN stays_on_arrival USING (vtfid_lopnr)
    WHERE avdnamn IS NOT NULL AND saps3_score IS NOT NULL
)
SELECT avdnamn, start_year, count(*) AS n_stays, sum(died_30d)::BIGINT AS observed, sum(risk) AS expected,
    observed / nullif(expected, 0) AS mortality_ratio
FROM risks GROUP BY avdnamn, start_year
