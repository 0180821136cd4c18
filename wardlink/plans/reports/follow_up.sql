-- Each cohort patient's time to death or to the end of 2024.
-- uses: cohort_index_stays
SELECT lopnr, dx_group, coalesce(days_alive <= 20088 - par_adm_date, false) AS died,
    (CASE WHEN died THEN days_alive ELSE 20088 - par_adm_date END)::INTEGER AS time_days
FROM cohort_index_stays WHERE time_days >= 0
