-- The study admissions without dots in their lists or anything before the first diagnosis.
-- uses: numbered_admissions
SELECT * REPLACE (
    regexp_replace(replace(diagnos, '.', ''), '^[^A-Za-z0-9]+', '') AS diagnos, replace(op, '.', '') AS op
)
FROM numbered_admissions WHERE sjukhus IN ('11001', '11003')
