-- The study table. Of an admission's rows per death, the one with the earliest death counts.
-- uses: cohort_index_stays, admission_descriptives, stay_variables
SELECT lopnr, vtfid_lopnr, hadm_id, par_tertiary_center, par_adm_date, par_dsc_date, c.sex_female, c.age,
    dx_group, 1 AS dx_order, v.* EXCLUDE (vtfid_lopnr), d7, d30, d90, d365, a.days_alive
FROM cohort_index_stays c JOIN stay_variables v USING (vtfid_lopnr) JOIN admission_descriptives a USING (hadm_id)
QUALIFY row_number() OVER (PARTITION BY lopnr ORDER BY a.days_alive NULLS LAST) = 1
