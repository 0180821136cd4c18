-- Stays by the group that each tie policy gives them.
-- uses: links_ranked_time_first, links_ranked_dx_first
SELECT t.dx_group AS time_first_group, d.dx_group AS dx_first_group, count(*) AS n_stays,
    count(DISTINCT t.lopnr) AS n_patients, avg(d.indatum - t.indatum) AS mean_shift_days
FROM links_ranked_time_first t JOIN links_ranked_dx_first d USING (vtfid_lopnr, dx_order)
WHERE dx_order = 1
GROUP BY ALL
