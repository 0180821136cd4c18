-- Yearly 30-day mortality per group, crude and standardised for sex and age.
-- uses: admission_dx_groups, admission_descriptives, study_admissions
WITH admissions AS (
    SELECT hadm_id, dx_group, year(DATE '1970-01-01' + indatum)::INTEGER AS adm_year, sex_female,
        CASE WHEN age < 50 THEN 1 WHEN age < 65 THEN 2 WHEN age < 80 THEN 3 ELSE 4 END AS band, max(d30) AS died
    FROM admission_dx_groups JOIN study_admissions USING (hadm_id) JOIN admission_descriptives USING (hadm_id)
    GROUP BY ALL
),
strata AS (SELECT dx_group, adm_year, sex_female, band, count(*) AS n, sum(died) AS died FROM admissions GROUP BY ALL),
standard AS (SELECT dx_group, sex_female, band, count(*) AS weight FROM admissions GROUP BY ALL)
SELECT dx_group, adm_year, sum(n)::BIGINT AS n_admissions, sum(died)::BIGINT AS n_deaths,
    sum(died) / sum(n) AS crude_rate, sum(weight * died / n) / sum(weight) AS standardised_rate
FROM strata JOIN standard USING (dx_group, sex_female, band) GROUP BY ALL
