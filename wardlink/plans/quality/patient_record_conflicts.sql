-- Each patient number with each kind of contradiction in its records.
-- uses: death_days, first_deaths
SELECT * FROM (
    SELECT lopnr, 'two_sexes' AS conflict_kind FROM par WHERE kon IN ('1', '2')
    GROUP BY lopnr HAVING count(DISTINCT kon) = 2
    UNION
    SELECT lopnr, 'birth_year' FROM (SELECT lopnr, year(DATE '1970-01-01' + indatum) - alder AS born FROM par)
    GROUP BY lopnr HAVING max(born) > min(born) + 1
    UNION
    SELECT lopnr, 'two_deaths' FROM death_days GROUP BY lopnr HAVING count(DISTINCT death_day) > 1
    UNION
    SELECT lopnr, 'admitted_after_death' FROM par JOIN first_deaths USING (lopnr) WHERE indatum > death_day
    UNION
    SELECT lopnr, 'icu_after_death' FROM sir_basdata JOIN first_deaths USING (lopnr)
    WHERE inskrtidpunkt >= (death_day + 1) * 86400
) WHERE lopnr IS NOT NULL
