-- Admissions by their group from the lists as delivered and as cleaned.
-- uses: cleaned_dx_groups, admission_dx_groups
SELECT dx_group AS literal_group, cleaned_group, count(*) AS n_admissions, count(DISTINCT lopnr) AS n_patients
FROM admission_dx_groups JOIN cleaned_dx_groups USING (hadm_id) GROUP BY ALL
