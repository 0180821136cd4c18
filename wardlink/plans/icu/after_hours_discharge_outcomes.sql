-- Returns and deaths by hospital type, treatment limitation and time of discharge.
-- uses: live_discharges
SELECT coalesce(sir_hospital_type, 'unknown') AS hospital_type, dnr, icu_discharge_afterhours AS afterhours,
    count(*) AS n_stays, sum(returned_72h)::BIGINT AS n_returned,
    count(*) FILTER (days_after_discharge <= 30) AS n_died, avg(saps_total_score) AS mean_saps
FROM live_discharges GROUP BY ALL
