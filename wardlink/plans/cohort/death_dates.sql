-- Every death row with its decoded date and how it was read.
WITH parts AS (
    SELECT *,
        CASE WHEN regexp_matches(dodsdat, '^[0-9]{8}') THEN TRY_CAST(dodsdat[:8] AS INTEGER) END AS digits,
        digits // 10000 AS y, digits // 100 % 100 AS m, digits % 100 AS d
    FROM dors
)
SELECT lopnr, ulorsak, dodsdat,
    CASE WHEN m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 THEN make_date(y, m, 1) + (d - 1) END AS death_date,
    CASE WHEN dodsdat IS NULL OR dodsdat = '' THEN 'missing'
         WHEN death_date IS NULL THEN 'invalid'
         WHEN month(death_date) <> m THEN 'rolled_over'
         ELSE 'valid' END AS date_status
FROM parts
