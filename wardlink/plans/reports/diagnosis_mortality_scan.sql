-- A stratified test of each earlier diagnosis category, from its full two-by-two tables.
-- uses: first_icu_stay_per_patient, stay_outcomes, stays_on_arrival, admission_codes
WITH stays AS (
    SELECT f.lopnr, f.inskrtidpunkt // 86400 AS start_day, died_30d = 1 AS died, floor(saps3_score / 5) AS stratum
    FROM first_icu_stay_per_patient f JOIN stay_outcomes USING (vtfid_lopnr) JOIN stays_on_arrival USING (vtfid_lopnr)
    WHERE saps3_score IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY stratum) > 1
),
exposures AS (
    SELECT DISTINCT lopnr, code[:3] AS category, true AS exposed
    FROM stays JOIN admission_codes USING (lopnr)
    WHERE code_kind = 'diagnosis' AND start_day - indatum BETWEEN 1 AND 1825
),
cells AS (
    SELECT category, count(*)::DOUBLE AS n,
        count(*) FILTER (exposed AND died) AS a, count(*) FILTER (exposed AND NOT died) AS b,
        count(*) FILTER (exposed IS NULL AND died) AS c, count(*) FILTER (exposed IS NULL AND NOT died) AS d
    FROM (SELECT *, unnest((SELECT list(DISTINCT category) FROM exposures)) AS category FROM stays)
    LEFT JOIN exposures USING (lopnr, category)
    GROUP BY category, stratum
),
tests AS (
    SELECT category, sum(a + b)::BIGINT AS n_exposed, sum(a)::BIGINT AS n_exposed_deaths,
        sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
        sum(a - (a + b) * (a + c) / n) ^ 2
            / nullif(sum((a + b) * (c + d) / n * (a + c) * (b + d) / n / (n - 1)), 0) AS chi_square
    FROM cells GROUP BY category HAVING n_exposed >= 10
),
chances AS (
    -- The tail of the distribution, by the series of the incomplete gamma function.
    SELECT chi_square, 1 - list_sum([exp((k + 0.5) * ln(z) - z - lgamma(k + 1.5)) FOR k IN range(200)]) AS p,
        0.05 * row_number() OVER (ORDER BY chi_square DESC) / count(*) OVER () AS allowed
    FROM (SELECT chi_square, least(greatest(chi_square / 2, 1e-9), 40) AS z FROM tests WHERE chi_square IS NOT NULL)
)
SELECT *, coalesce(chi_square >= (SELECT min(chi_square) FROM chances WHERE p <= allowed), false)::INTEGER AS discovery
FROM tests
