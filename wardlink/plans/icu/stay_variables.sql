-- Each stay once, with all its variables.
-- uses: stay_basics, discharge_time_flags, worst_consciousness_scores, consciousness_flags
-- uses: respiratory_status, saps_vital_flags, instability_markers
SELECT basics.*, times.* EXCLUDE (vtfid_lopnr), scores.* EXCLUDE (vtfid_lopnr), flags.* EXCLUDE (vtfid_lopnr),
    breathing.* EXCLUDE (vtfid_lopnr), respiratory_instability_markers, saps_min_sbp, saps_max_hr,
    saps_tachycardia, saps_bradycardia, saps_hypotension, saps_hypertension, hemodynamic_instability_markers,
    sofa_high_norepi_dose, saps_total_score, saps_min_ph, saps_max_temp, saps_acidosis, saps_hypothermia
FROM stay_basics basics
JOIN discharge_time_flags times USING (vtfid_lopnr)
JOIN worst_consciousness_scores scores USING (vtfid_lopnr)
JOIN consciousness_flags flags USING (vtfid_lopnr)
JOIN respiratory_status breathing USING (vtfid_lopnr)
JOIN saps_vital_flags USING (vtfid_lopnr)
JOIN instability_markers USING (vtfid_lopnr)
