-- Every study-unit stay with every study admission of its patient, and the days between them.
-- uses: study_unit_stays, study_admissions
SELECT *, indatum - floor(inskrtidpunkt / 86400)::BIGINT AS day_offset
FROM study_unit_stays JOIN study_admissions USING (lopnr)
