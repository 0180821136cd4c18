-- Each unit's CUSUM: the running sum of the weights, above the lowest that it has been so far.
-- uses: stay_outcomes, stays_on_arrival
WITH risks AS (
    SELECT vtfid_lopnr, avdnamn, inskrtidpunkt, died_30d,
        avg(died_30d) OVER (PARTITION BY floor(saps3_score / 5)) AS expected_risk
    FROM stay_outcomes JOIN stays_on_arrival USING (vtfid_lopnr)
    WHERE avdnamn IS NOT NULL AND saps3_score IS NOT NULL
),
sums AS (
    SELECT *, row_number() OVER unit AS stay_no, sum(died_30d * ln(2) - ln(1 + expected_risk)) OVER unit AS total
    FROM risks WINDOW unit AS (PARTITION BY avdnamn ORDER BY inskrtidpunkt, vtfid_lopnr)
)
SELECT vtfid_lopnr, avdnamn, stay_no, died_30d, expected_risk,
    total - least(0, min(total) OVER (PARTITION BY avdnamn ORDER BY stay_no)) AS cusum,
    (cusum >= 4.5)::INTEGER AS alarm
FROM sums
