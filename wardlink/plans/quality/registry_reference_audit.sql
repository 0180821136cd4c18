-- Coverage, orphans and fan-out of each join between the registers.
WITH children AS (
    SELECT 'sir_basdata' AS child_table, 'par' AS parent_table, lopnr AS id FROM sir_basdata
    UNION ALL SELECT 'dors', 'par', lopnr FROM dors
    UNION ALL SELECT 'sir_saps3', 'sir_basdata', vtfid_lopnr FROM sir_saps3
    UNION ALL SELECT 'sir_sofa', 'sir_basdata', vtfid_lopnr FROM sir_sofa
    UNION ALL SELECT 'sir_begransningar', 'sir_basdata', vtfid_lopnr FROM sir_begransningar
    UNION ALL SELECT 'sir_atgarder', 'sir_basdata', vtfid_lopnr FROM sir_atgarder
    UNION ALL SELECT 'sir_diagnoser', 'sir_basdata', vtfid_lopnr FROM sir_diagnoser
),
parents AS (
    SELECT 'par' AS parent_table, lopnr AS id FROM par UNION ALL SELECT 'sir_basdata', vtfid_lopnr FROM sir_basdata
),
joined AS (FROM children JOIN parents USING (parent_table, id)),
orphans AS (FROM children ANTI JOIN parents USING (parent_table, id)),
sizes AS (SELECT child_table, id, count(id) AS size FROM children GROUP BY ALL),
pairs(child, parent) AS (VALUES
    ('sir_basdata', 'par'), ('dors', 'par'), ('sir_saps3', 'sir_basdata'), ('sir_sofa', 'sir_basdata'),
    ('sir_begransningar', 'sir_basdata'), ('sir_atgarder', 'sir_basdata'), ('sir_diagnoser', 'sir_basdata')
)
SELECT child AS child_table, parent AS parent_table,
    (SELECT count(*) FROM children c WHERE c.child_table = child) AS n_rows,
    (SELECT count(*) FROM children c WHERE c.child_table = child AND id IS NULL) AS n_null_key,
    (SELECT count(id) FROM orphans o WHERE o.child_table = child) AS n_orphan_rows,
    (SELECT count(DISTINCT id) FROM parents p WHERE p.parent_table = parent) AS n_parent_keys,
    (SELECT count(DISTINCT id) FROM joined j WHERE j.child_table = child) AS n_covered_keys,
    (SELECT coalesce(max(size), 0) FROM sizes s WHERE s.child_table = child) AS max_rows_per_key,
    (SELECT count(*) FROM joined j WHERE j.child_table = child) AS n_joined_rows
FROM pairs
