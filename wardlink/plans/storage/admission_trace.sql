-- How far each numbered admission gets towards the cohort.
-- uses: numbered_admissions, admission_dx_groups, stay_admission_links, links_ranked_time_first, cohort_index_stays
SELECT *, CASE
    WHEN dx_group IS NULL THEN 'other_hospital' WHEN n_links = 0 THEN 'no_stay'
    WHEN dx_group = 'OTHER' THEN 'unclassified' WHEN n_best_links = 0 THEN 'outranked'
    WHEN hadm_id IN (SELECT hadm_id FROM cohort_index_stays) THEN 'index' ELSE 'later_stay'
END AS fate
FROM (
    SELECT hadm_id, lopnr,
        (SELECT dx_group FROM admission_dx_groups g WHERE g.hadm_id = a.hadm_id) AS dx_group,
        (SELECT count(*) FROM stay_admission_links l WHERE l.hadm_id = a.hadm_id) AS n_links,
        (SELECT count(*) FROM links_ranked_time_first l WHERE l.hadm_id = a.hadm_id AND dx_order = 1) AS n_best_links
    FROM numbered_admissions a
)
