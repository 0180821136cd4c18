-- Consciousness on arrival, at its worst in the daily assessments, and at its worst in both.
-- uses: stays_on_arrival, worst_daily_scores
SELECT vtfid_lopnr, saps3_gcs AS saps_gcs, saps3_gcs_motorik AS saps_gcsm, saps3_rls85 AS saps_rls85,
    sofa_worst_rls85, sofa_worst_gcs, sofa_worst_gcsm,
    list_max([saps_rls85, sofa_worst_rls85]) AS overall_worst_rls85,
    list_min([saps_gcs, sofa_worst_gcs]) AS overall_worst_gcs,
    list_min([saps_gcsm, sofa_worst_gcsm]) AS overall_worst_gcsm
FROM stays_on_arrival LEFT JOIN worst_daily_scores USING (vtfid_lopnr)
