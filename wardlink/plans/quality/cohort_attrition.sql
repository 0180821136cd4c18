-- Stays and patients after each selection step.
-- uses: study_unit_stays, eligible_admissions, stay_admission_links, links_ranked_time_first, cohort_index_stays
WITH steps(step_no, step_name, n_stays, n_patients) AS (
    SELECT 1, 'all_stays', count(*), count(DISTINCT lopnr) FROM sir_basdata
    UNION ALL SELECT 2, 'study_units', count(*), count(DISTINCT lopnr) FROM study_unit_stays
    UNION ALL SELECT 3, 'eligible_patient', count(*), count(DISTINCT lopnr)
        FROM study_unit_stays SEMI JOIN eligible_admissions USING (lopnr)
    UNION ALL SELECT 4, 'linked', count(DISTINCT vtfid_lopnr), count(DISTINCT lopnr) FROM stay_admission_links
    UNION ALL SELECT 5, 'classified', count(DISTINCT vtfid_lopnr), count(DISTINCT lopnr) FROM links_ranked_time_first
    UNION ALL SELECT 6, 'first_stay', count(*), count(DISTINCT lopnr) FROM cohort_index_stays
)
SELECT *, coalesce(lag(n_stays) OVER (ORDER BY step_no) - n_stays, 0) AS n_dropped FROM steps
