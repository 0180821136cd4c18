-- The baseline table, per diagnosis group and for everyone.
-- uses: cohort_summary
SELECT coalesce(dx_group, 'ALL') AS dx_group, count(*) AS n_patients,
    avg(age) FILTER (age <= 120) AS age_mean, stddev_samp(age) FILTER (age <= 120) AS age_sd,
    quantile_cont(saps_total_score, 0.25) AS saps_q1, quantile_cont(saps_total_score, 0.5) AS saps_median,
    quantile_cont(saps_total_score, 0.75) AS saps_q3,
    quantile_cont(sir_total_time, 0.5) FILTER (sir_total_time >= 0) AS stay_minutes_median,
    avg(sex_female) AS share_female, avg(overall_unconcious) AS share_unconscious,
    avg(any_amv) AS share_ventilated, avg(dnr) AS share_dnr
FROM cohort_summary GROUP BY ROLLUP (dx_group) HAVING count(*) > 0
