-- Discharges per unit in windows of 28 days that start on every seventh day.
-- uses: discharge_time_flags
SELECT avdnamn, DATE '1970-01-01' + first_day::INTEGER AS window_start, count(*) AS n_discharges,
    sum(icu_discharge_afterhours)::BIGINT AS n_afterhours, sum(icu_discharge_nighttime)::BIGINT AS n_night
FROM (SELECT *, utskrtidpunkt // 86400 - unnest(range(28)) AS first_day FROM sir_basdata)
JOIN discharge_time_flags USING (vtfid_lopnr)
WHERE avdnamn IS NOT NULL AND utskrtidpunkt > 0 AND first_day % 7 = 0
GROUP BY ALL
