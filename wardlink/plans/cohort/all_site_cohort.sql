-- The cohort when every stay and every numbered admission belongs to the study.
-- uses: cohort_index_stays, numbered_admissions
-- replaces: study_unit_stays by sir_basdata
-- replaces: study_admissions by numbered_admissions
SELECT c.lopnr, vtfid_lopnr, hadm_id, sir_adm_time, avdnamn, sjukhus, par_adm_date, par_dsc_date, age,
    sex_female, dx_group, days_alive
FROM cohort_index_stays c JOIN sir_basdata USING (vtfid_lopnr) JOIN numbered_admissions USING (hadm_id)
