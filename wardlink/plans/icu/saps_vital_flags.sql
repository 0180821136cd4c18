-- Vital signs on arrival and their thresholds.
-- uses: stays_on_arrival
SELECT vtfid_lopnr, saps3_systbtmin AS saps_min_sbp, saps3_hjartfrekvmax AS saps_max_hr,
    (saps_max_hr > 110)::INTEGER AS saps_tachycardia, (saps_max_hr < 50)::INTEGER AS saps_bradycardia,
    (saps_min_sbp < 90)::INTEGER AS saps_hypotension, (saps_min_sbp > 180)::INTEGER AS saps_hypertension,
    saps3_score AS saps_total_score, saps3_phmin AS saps_min_ph, saps3_kroppstempmax AS saps_max_temp,
    (saps_min_ph < 7.25)::INTEGER AS saps_acidosis, (saps_max_temp < 35)::INTEGER AS saps_hypothermia
FROM stays_on_arrival
