-- Rows affected by each likely slip. With an empty procedure list for a null one, an admission can
-- only gain a rule that excludes treated aneurysms, and such a rule never precedes one it meets.
-- uses: respiratory_status, study_admissions, admission_dx_groups, numbered_admissions, admission_descriptives
WITH groups AS (
    SELECT op, dx_group, upper(regexp_replace(a.diagnos, '[^A-Za-z0-9]', ' ', 'g')) AS dx
    FROM study_admissions a JOIN admission_dx_groups USING (hadm_id)
)
SELECT 'morning_discharge' AS slip, count(*) AS n_rows,
    count(*) FILTER (hour(make_timestamp(utskrtidpunkt * 1000000)) IN (8, 9)) AS n_affected
FROM sir_basdata
UNION ALL SELECT 'hospital_type', count(*), count(*) FILTER (sjukhustyp = 'Länsdelssjukhus') FROM sir_basdata
UNION ALL SELECT 'ards_unknown', count(*), count(*) FILTER (
    ards = 0 AND saps_pfi IS NULL OR ards IS NULL AND saps_pfi IS NOT NULL AND saps_amv IS NOT NULL
) FROM respiratory_status
UNION ALL SELECT 'null_op', count(*), count(*) FILTER (op IS NULL AND dx_group = 'OTHER' AND (
    regexp_matches(dx, '^(I61|I63([^6]|$)|Q28|G91|D43|C71|C793|D33)')
    OR regexp_matches(dx, '^(G08|I676|I636|O225|O873)') AND NOT contains(dx, 'I60')
    OR starts_with(dx, 'I62') AND NOT contains(dx, 'S06')
)) FROM groups
UNION ALL SELECT 'unknown_sex', count(*), count(*) FILTER (kon IS NULL OR kon NOT IN ('1', '2')) FROM numbered_admissions
UNION ALL SELECT 'death_before_admission', count(*), count(*) FILTER (days_alive < 0) FROM admission_descriptives
