-- Flags and levels over both scales. The two lists give the level of each RLS85 and GCS score.
-- uses: worst_consciousness_scores
WITH levels AS (
    SELECT *, least(
        [1, 1, 2, 2, 3, 4, 5, 5][greatest(saps_rls85, 0)],
        [NULL, NULL, 5, 5, 4, 3, 2, 2, 2, 2, 2, 2, 1, 1, 1][greatest(saps_gcs, 0)]
    ) AS level
    FROM worst_consciousness_scores
)
SELECT vtfid_lopnr,
    list_bool_or([saps_gcs <> 15, saps_rls85 <> 1])::INTEGER AS saps_obtunded,
    list_bool_or([saps_obtunded = 1, sofa_worst_gcs <> 15, sofa_worst_rls85 <> 1])::INTEGER AS overall_obtunded,
    list_bool_or([saps_gcs < 9, saps_rls85 > 3])::INTEGER AS saps_unconcious,
    list_bool_or([saps_unconcious = 1, sofa_worst_gcs < 9, sofa_worst_rls85 > 3])::INTEGER AS overall_unconcious,
    coalesce(
        ['I (GCS ≥13)', 'II (GCS 7-12)', 'III (GCS 6)', 'IV (GCS 5)', 'V (GCS ≤4)'][level],
        CASE WHEN coalesce(saps_gcs, saps_rls85) IS NOT NULL THEN '0' END
    ) AS sir_consciousness_level
FROM levels
