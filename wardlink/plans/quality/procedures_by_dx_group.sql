-- The ten commonest procedures of each diagnosis group.
-- uses: study_admissions, admission_dx_groups
WITH codes AS (
    SELECT dx_group, hadm_id, upper(unnest(regexp_extract_all(replace(op, '.', ''), '[A-Za-z0-9]+'))) AS code
    FROM study_admissions JOIN admission_dx_groups USING (hadm_id)
),
counts AS (SELECT dx_group, code, count(DISTINCT hadm_id) AS n_admissions FROM codes GROUP BY ALL),
sizes AS (SELECT dx_group, count(*) AS size FROM admission_dx_groups GROUP BY ALL)
SELECT dx_group, (row_number() OVER (PARTITION BY dx_group ORDER BY n_admissions DESC, code))::INTEGER AS code_rank,
    code, n_admissions, n_admissions / size AS share_of_group
FROM counts JOIN sizes USING (dx_group) QUALIFY code_rank <= 10
