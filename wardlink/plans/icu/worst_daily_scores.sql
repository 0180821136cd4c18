-- The worst of each stay's daily assessments.
SELECT vtfid_lopnr, count(*) AS n_assessments, max(rls85) AS sofa_worst_rls85,
    min(gcs_motorik + gcs_ogon + gcs_verbal) AS sofa_worst_gcs, min(gcs_motorik) AS sofa_worst_gcsm,
    coalesce(bool_or(noradrenalin = '> 0,1'), false)::INTEGER AS sofa_high_norepi_dose
FROM sir_sofa GROUP BY ALL
