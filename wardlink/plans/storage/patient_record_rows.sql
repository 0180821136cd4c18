-- The rows of the three patient tables in one, each stay with its diagnosis codes.
SELECT 'par' AS source_table, * FROM par
UNION ALL BY NAME
SELECT 'dors' AS source_table, * FROM dors
UNION ALL BY NAME
SELECT 'sir_basdata' AS source_table, *,
    (SELECT coalesce(list(icd10 ORDER BY icd10 NULLS FIRST), []) FROM sir_diagnoser WHERE vtfid_lopnr = s.vtfid_lopnr) AS icd10_codes
FROM sir_basdata s
