-- Each patient's first stay with a classified link, and that stay's best link.
-- uses: links_ranked_time_first, study_admissions, first_deaths
SELECT l.lopnr, vtfid_lopnr, hadm_id, inskrtidpunkt AS sir_adm_time, l.indatum AS par_adm_date,
    l.utdatum AS par_dsc_date, alder AS age, (kon IS DISTINCT FROM '1')::INTEGER AS sex_female, dx_group,
    (death_day - l.indatum)::DOUBLE AS days_alive
FROM links_ranked_time_first l
JOIN study_admissions USING (hadm_id)
LEFT JOIN first_deaths d ON d.lopnr = l.lopnr
WHERE dx_order = 1
QUALIFY row_number() OVER (PARTITION BY l.lopnr ORDER BY inskrtidpunkt, vtfid_lopnr) = 1
