-- Each stay's classified links by the diagnosis hierarchy.
-- uses: classified_links
SELECT * EXCLUDE (dx_rank),
    (row_number() OVER (PARTITION BY vtfid_lopnr ORDER BY dx_rank, indatum, hadm_id))::INTEGER AS dx_order
FROM classified_links
