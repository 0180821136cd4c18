-- What the six intensive-care tables hold on each stay number.
WITH numbers AS (
    SELECT vtfid_lopnr FROM sir_basdata UNION SELECT vtfid_lopnr FROM sir_saps3
    UNION SELECT vtfid_lopnr FROM sir_sofa UNION SELECT vtfid_lopnr FROM sir_begransningar
    UNION SELECT vtfid_lopnr FROM sir_atgarder UNION SELECT vtfid_lopnr FROM sir_diagnoser
)
SELECT n.vtfid_lopnr, (b.vtfid_lopnr IS NOT NULL)::INTEGER AS is_registered, lopnr, avdnamn,
    (SELECT max(saps3_score) FROM sir_saps3 WHERE vtfid_lopnr = n.vtfid_lopnr) AS saps3_score,
    (SELECT count(*) FROM sir_saps3 WHERE vtfid_lopnr = n.vtfid_lopnr) AS n_saps3,
    (SELECT count(*) FROM sir_sofa WHERE vtfid_lopnr = n.vtfid_lopnr) AS n_sofa,
    (SELECT count(*) FROM sir_begransningar WHERE vtfid_lopnr = n.vtfid_lopnr) AS n_limitations,
    (SELECT count(*) FROM sir_atgarder WHERE vtfid_lopnr = n.vtfid_lopnr) AS n_procedures,
    (SELECT count(*) FROM sir_diagnoser WHERE vtfid_lopnr = n.vtfid_lopnr) AS n_diagnoses,
    (SELECT list_sort(list_distinct(coalesce(list(kvakod), []))) FROM sir_atgarder WHERE vtfid_lopnr = n.vtfid_lopnr) AS procedure_codes,
    (SELECT list_sort(list_distinct(coalesce(list(icd10), []))) FROM sir_diagnoser WHERE vtfid_lopnr = n.vtfid_lopnr) AS diagnosis_codes
FROM numbers n LEFT JOIN sir_basdata b ON b.vtfid_lopnr = n.vtfid_lopnr
WHERE n.vtfid_lopnr IS NOT NULL
