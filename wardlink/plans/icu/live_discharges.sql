-- The stays discharged alive, with their outcomes and variables.
-- uses: stay_outcomes, stay_variables, first_deaths
SELECT *, death_day - sir_dsc_time // 86400 AS days_after_discharge
FROM stay_outcomes JOIN stay_variables USING (vtfid_lopnr) LEFT JOIN first_deaths USING (lopnr)
WHERE sir_dsc_time >= sir_adm_time AND coalesce(days_after_discharge > 0, true)
