-- Rows, admissions and stays in each of the study's tables.
-- uses: numbered_admissions, stay_admission_links, admission_dx_groups, links_ranked_time_first
-- uses: links_ranked_dx_first, icu_stay_descriptives, admission_descriptives, cohort_summary
SELECT 'cohort_summary' AS table_name, count(*) AS n_rows, count(DISTINCT hadm_id) AS n_admissions,
    count(DISTINCT vtfid_lopnr) AS n_stays FROM cohort_summary
UNION ALL SELECT 'numbered_admissions', count(*), count(DISTINCT hadm_id), NULL FROM numbered_admissions
UNION ALL SELECT 'admission_dx_groups', count(*), count(DISTINCT hadm_id), NULL FROM admission_dx_groups
UNION ALL SELECT 'admission_descriptives', count(*), count(DISTINCT hadm_id), NULL FROM admission_descriptives
UNION ALL SELECT 'icu_stay_descriptives', count(*), NULL, count(DISTINCT vtfid_lopnr) FROM icu_stay_descriptives
UNION ALL SELECT 'stay_admission_links', count(*), count(DISTINCT hadm_id), count(DISTINCT vtfid_lopnr)
    FROM stay_admission_links
UNION ALL SELECT 'links_ranked_time_first', count(*), count(DISTINCT hadm_id), count(DISTINCT vtfid_lopnr)
    FROM links_ranked_time_first
UNION ALL SELECT 'links_ranked_dx_first', count(*), count(DISTINCT hadm_id), count(DISTINCT vtfid_lopnr)
    FROM links_ranked_dx_first
