-- Person-time and deaths, from a row for every followed day of every patient.
-- uses: all_site_cohort
WITH days AS (
    SELECT *, unnest(generate_series(0, least(days_alive, 20088 - par_adm_date)::BIGINT)) AS t
    FROM all_site_cohort WHERE age <= 120
)
SELECT dx_group, year(DATE '1970-01-01' + (par_adm_date + t)::INTEGER)::INTEGER AS calendar_year,
    floor((age + t / 365.25::DOUBLE) / 10)::INTEGER AS age_decade,
    CASE WHEN t >= 366 THEN 366 WHEN t >= 91 THEN 91 WHEN t >= 31 THEN 31 WHEN t >= 8 THEN 8 ELSE 0 END AS period_start,
    count(DISTINCT lopnr) AS n_patients, count(*) AS person_days, count(*) FILTER (t = days_alive) AS n_deaths,
    1000 * n_deaths / (person_days / 365.25::DOUBLE) AS death_rate
FROM days GROUP BY 1, 2, 3, 4
