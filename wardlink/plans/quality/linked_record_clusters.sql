-- Connected components of the links, by following shared admissions from stay to stay.
-- uses: stay_admission_links
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.vtfid_lopnr, b.vtfid_lopnr AS other
    FROM stay_admission_links a JOIN stay_admission_links b USING (hadm_id)
),
reachable AS (
    FROM neighbours
    UNION
    SELECT r.vtfid_lopnr, n.other FROM reachable r JOIN neighbours n ON n.vtfid_lopnr = r.other
),
members AS (SELECT vtfid_lopnr, min(other) AS cluster_id FROM reachable GROUP BY ALL),
clusters AS (
    SELECT lopnr, cluster_id, count(DISTINCT vtfid_lopnr) AS n_stays, count(DISTINCT hadm_id) AS n_admissions,
        min(indatum) AS first_day
    FROM members JOIN stay_admission_links USING (vtfid_lopnr) GROUP BY ALL
)
SELECT vtfid_lopnr, clusters.* FROM members JOIN clusters USING (cluster_id)
