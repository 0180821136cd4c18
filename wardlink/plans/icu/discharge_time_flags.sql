-- Daytime, night-time and after-hours discharge, in UTC.
SELECT vtfid_lopnr,
    coalesce(hour(ended) BETWEEN 10 AND 16, false)::INTEGER AS icu_discharge_daytime,
    coalesce(hour(ended) NOT BETWEEN 7 AND 21, false)::INTEGER AS icu_discharge_nighttime,
    coalesce(hour(ended) NOT BETWEEN 10 AND 16 OR isodow(ended) > 5, false)::INTEGER AS icu_discharge_afterhours
FROM (SELECT vtfid_lopnr, make_timestamp(utskrtidpunkt * 1000000) AS ended FROM sir_basdata)
