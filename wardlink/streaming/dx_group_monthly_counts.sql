-- Admissions and 30-day deaths per month and diagnosis group.
-- uses: study_admissions, admission_dx_groups, admission_descriptives
SELECT date_trunc('month', DATE '1970-01-01' + indatum)::DATE AS adm_month, dx_group,
    count(DISTINCT hadm_id) AS n_admissions, count(DISTINCT hadm_id) FILTER (d30 = 1) AS n_died_30d
FROM study_admissions JOIN admission_dx_groups USING (hadm_id) JOIN admission_descriptives USING (hadm_id)
GROUP BY ALL
