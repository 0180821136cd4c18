-- Each stay's classified links, earliest first.
-- uses: classified_links
SELECT * EXCLUDE (dx_rank),
    (row_number() OVER (PARTITION BY vtfid_lopnr ORDER BY indatum, dx_rank, hadm_id))::INTEGER AS dx_order
FROM classified_links
