-- Links, linked stays and ambiguous stays for each width of the window.
-- uses: stay_admission_offsets
WITH per_stay AS (
    SELECT window_days::INTEGER AS window_days, vtfid_lopnr, count(hadm_id) AS links
    FROM range(31) widths(window_days) LEFT JOIN stay_admission_offsets ON abs(day_offset) <= window_days
    GROUP BY ALL
)
SELECT window_days, sum(links)::BIGINT AS n_links, count(*) FILTER (links >= 1) AS n_linked_stays,
    count(*) FILTER (links >= 2) AS n_ambiguous_stays
FROM per_stay GROUP BY ALL
