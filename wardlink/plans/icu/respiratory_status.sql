-- Ventilation, oxygenation, hypoxia and ARDS of each stay.
-- uses: stays_on_arrival
SELECT vtfid_lopnr, (saps3_ventilator = 'Ja')::INTEGER AS saps_amv,
    coalesce(list_contains(codes, 'DG021'), false)::INTEGER AS kva_imv,
    coalesce(list_contains(codes, 'DG023'), false)::INTEGER AS kva_niv,
    greatest(saps_amv, kva_imv, kva_niv) AS any_amv,
    saps3_pao2 / nullif(saps3_fio2 / 100, 0) AS saps_pfi,
    saps3_pao2 AS saps_pao2, (saps3_pao2 < 8)::INTEGER AS saps_hypoxia,
    CASE WHEN saps_pfi < 26.6::DOUBLE AND saps_amv = 1 THEN 1
         WHEN saps_pfi <> 0 OR saps_amv IS NULL THEN NULL ELSE 0 END AS ards
FROM stays_on_arrival
LEFT JOIN (SELECT vtfid_lopnr, list(kvakod) AS codes FROM sir_atgarder GROUP BY ALL) USING (vtfid_lopnr)
