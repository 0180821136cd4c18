-- Every link, with the days from the stay's start to the admission.
-- uses: stay_admission_offsets
SELECT vtfid_lopnr, lopnr, inskrtidpunkt, avdnamn, indatum, utdatum, sjukhus, day_offset::INTEGER AS day_offset
FROM stay_admission_offsets WHERE abs(day_offset) <= 14
