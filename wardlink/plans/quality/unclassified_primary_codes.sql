-- The 50 commonest primary diagnoses of linked admissions in group OTHER.
-- uses: study_admissions, admission_dx_groups, stay_admission_links
WITH counts AS (
    SELECT coalesce(upper(regexp_extract_all(replace(a.diagnos, '.', ''), '[A-Za-z0-9]+')[1]), '(none)') AS primary_code,
        count(*) AS n_admissions, count(*) - count(op) AS n_null_op, count(DISTINCT a.lopnr) AS n_patients
    FROM study_admissions a JOIN admission_dx_groups USING (hadm_id) SEMI JOIN stay_admission_links USING (hadm_id)
    WHERE dx_group = 'OTHER' GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY n_admissions DESC, primary_code))::INTEGER AS code_rank, *
FROM counts QUALIFY code_rank <= 50
