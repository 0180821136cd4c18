-- Unit, hospital type, times, body measures and treatment limitation of each stay.
SELECT vtfid_lopnr, avdnamn AS sir_icu_name,
    MAP {'Länssjukhus': 'Regional Hospital', 'Länsdelssjukhu': 'Community Hospital',
         'Regionsjukhus': 'University Hospital'}[sjukhustyp] AS sir_hospital_type,
    inskrtidpunkt AS sir_adm_time, utskrtidpunkt AS sir_dsc_time, vardtidminuter AS sir_total_time,
    lengd AS admission_height, ankivavikt AS admission_weight, ankivavikt / nullif(lengd * lengd, 0) AS bmi,
    (EXISTS (FROM sir_begransningar orders WHERE orders.vtfid_lopnr = stay.vtfid_lopnr))::INTEGER AS dnr
FROM sir_basdata stay
