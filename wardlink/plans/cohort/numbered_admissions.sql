-- The eligible admissions with a dense id in a total order.
-- uses: eligible_admissions
SELECT *, row_number() OVER (
    ORDER BY lopnr NULLS FIRST, indatum, utdatum NULLS FIRST,
        coalesce(sjukhus IN ('11001', '11003', '51001', '12001', '21001', '64001', '41001', '41002'), true),
        sjukhus NULLS FIRST, alder, mvo NULLS FIRST, diagnos NULLS FIRST, op NULLS FIRST, kon NULLS FIRST
) AS hadm_id
FROM eligible_admissions
