-- Stays and admissions that start within 14 days of each other.
-- uses: stay_admission_offsets
SELECT vtfid_lopnr, hadm_id, lopnr, inskrtidpunkt, utskrtidpunkt, avdnamn, indatum, utdatum, mvo, sjukhus
FROM stay_admission_offsets WHERE abs(day_offset) <= 14
