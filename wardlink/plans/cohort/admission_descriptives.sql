-- Each admission, once per death row of its patient, with crude mortality.
-- uses: numbered_admissions, death_days
SELECT hadm_id, alder AS age, coalesce(center_name, sjukhus) AS par_tertiary_center,
    (kon IS DISTINCT FROM '1')::INTEGER AS sex_female,
    coalesce(death_day - indatum <= 7, false)::INTEGER AS d7,
    coalesce(death_day - indatum <= 30, false)::INTEGER AS d30,
    coalesce(death_day - indatum <= 90, false)::INTEGER AS d90,
    coalesce(death_day - indatum <= 365, false)::INTEGER AS d365,
    (death_day - indatum)::DOUBLE AS days_alive
FROM numbered_admissions LEFT JOIN death_days USING (lopnr) LEFT JOIN hospitals USING (sjukhus)
