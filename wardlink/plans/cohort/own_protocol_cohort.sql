-- The cohort under the craniectomy protocol beside the usual one.
-- uses: stay_admission_links, craniectomy_dx_groups, cohort_index_stays
WITH own AS (
    SELECT lopnr, vtfid_lopnr, hadm_id, dx_group
    FROM stay_admission_links JOIN craniectomy_dx_groups USING (hadm_id)
    WHERE dx_group IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lopnr ORDER BY inskrtidpunkt, vtfid_lopnr, indatum, dx_rank, hadm_id) = 1
)
SELECT lopnr, own.vtfid_lopnr, own.hadm_id, own.dx_group, usual.vtfid_lopnr AS default_vtfid_lopnr,
    usual.hadm_id AS default_hadm_id, usual.dx_group AS default_dx_group
FROM own FULL JOIN cohort_index_stays usual USING (lopnr)
