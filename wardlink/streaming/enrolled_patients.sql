-- Each cohort patient's index stay and number of qualifying stays.
-- uses: cohort_index_stays, links_ranked_time_first
SELECT lopnr, c.vtfid_lopnr, sir_adm_time, par_adm_date, c.dx_group, count(*) AS n_qualifying_stays
FROM cohort_index_stays c JOIN links_ranked_time_first USING (lopnr) WHERE dx_order = 1 GROUP BY ALL
