-- The numbered admissions at the two study hospitals.
-- uses: numbered_admissions
SELECT * FROM numbered_admissions WHERE sjukhus IN ('11001', '11003')
