-- Why study-unit stays link nothing.
-- uses: study_unit_stays, stay_admission_offsets, stay_admission_links
WITH nearest AS (
    SELECT vtfid_lopnr, first(day_offset ORDER BY abs(day_offset), day_offset) AS day_offset
    FROM stay_admission_offsets GROUP BY ALL
),
explained AS (
    SELECT vtfid_lopnr, lopnr, day_offset,
        CASE WHEN lopnr IS NULL THEN 'no_patient'
             WHEN inskrtidpunkt IS NULL OR inskrtidpunkt <= 0 THEN 'no_start'
             WHEN NOT EXISTS (FROM par WHERE par.lopnr = stay.lopnr) THEN 'no_admission'
             WHEN day_offset IS NULL THEN 'no_candidate' ELSE 'outside_window' END AS reason
    FROM study_unit_stays stay LEFT JOIN nearest USING (vtfid_lopnr) ANTI JOIN stay_admission_links USING (vtfid_lopnr)
)
SELECT vtfid_lopnr, lopnr, reason, CASE WHEN reason = 'outside_window' THEN day_offset END AS nearest_offset
FROM explained
