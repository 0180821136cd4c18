-- Unconsciousness on arrival by each scale, per unit.
-- uses: stays_on_arrival
SELECT avdnamn, count(*) AS n_scored,
    count(*) FILTER (saps3_gcs IS NOT NULL AND saps3_rls85 IS NOT NULL) AS n_both_scales,
    count(*) FILTER (saps3_gcs < 9) AS n_by_gcs, count(*) FILTER (saps3_rls85 > 3) AS n_by_rls,
    count(*) FILTER (saps3_gcs < 9 AND saps3_rls85 > 3) AS n_by_both,
    n_by_gcs + n_by_rls - n_by_both AS n_unconscious,
    count(*) FILTER ((saps3_gcs < 9) <> (saps3_rls85 > 3)) AS n_disagree
FROM stays_on_arrival
WHERE avdnamn IS NOT NULL AND coalesce(saps3_gcs, saps3_rls85) IS NOT NULL
GROUP BY avdnamn
