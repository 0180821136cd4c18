-- Agreement between a stay's own diagnosis categories and those of its best link.
-- uses: links_ranked_time_first
WITH texts AS (
    SELECT dx_group, diagnos, coalesce(string_agg(icd10, ' '), '') AS own
    FROM links_ranked_time_first LEFT JOIN sir_diagnoser USING (vtfid_lopnr)
    WHERE dx_order = 1 GROUP BY vtfid_lopnr, dx_group, diagnos
),
categories AS (
    SELECT dx_group,
        [upper(code[:3]) FOR code IN regexp_extract_all(replace(diagnos, '.', ''), '[A-Za-z0-9]+')] AS hospital,
        [upper(code[:3]) FOR code IN regexp_extract_all(replace(own, '.', ''), '[A-Za-z0-9]+')] AS icu
    FROM texts
)
SELECT dx_group, count(*) AS n_stays, count(*) FILTER (len(icu) > 0) AS n_icu_coded,
    count(*) FILTER (list_contains(icu, hospital[1])) AS n_primary_found,
    avg(list_unique(list_intersect(hospital, icu)) / greatest(list_unique(hospital || icu), 1)) AS mean_jaccard
FROM categories GROUP BY ALL
