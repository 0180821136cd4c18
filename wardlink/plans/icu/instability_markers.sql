-- Signs of unstable breathing and circulation in each stay's codes and doses.
-- uses: worst_daily_scores
WITH markers AS (
    SELECT vtfid_lopnr, code SIMILAR TO '(J96|J80).*' AS breathing,
        code SIMILAR TO '(I46|I490|I47|I21|R57|I71|I441|I442|I26|I31|I42|I50).*' AS circulation
    FROM (SELECT *, upper(regexp_replace(icd10, '[^A-Za-z0-9]', ' ', 'g')) AS code FROM sir_diagnoser)
    UNION ALL
    SELECT vtfid_lopnr, kvakod IN ('GAA10', 'TGA35', 'TGA30', 'UGC12'),
        kvakod IN ('SQ351', 'SS199', 'DF025', 'DF027', 'DF028', 'FPE96', 'TFE00')
    FROM sir_atgarder
)
SELECT vtfid_lopnr, coalesce(bool_or(breathing), false)::INTEGER AS respiratory_instability_markers,
    coalesce(bool_or(circulation), false)::INTEGER AS hemodynamic_instability_markers,
    coalesce(max(sofa_high_norepi_dose), 0) AS sofa_high_norepi_dose
FROM sir_basdata LEFT JOIN markers USING (vtfid_lopnr) LEFT JOIN worst_daily_scores USING (vtfid_lopnr)
GROUP BY vtfid_lopnr
