-- Each patient's earliest usable day of death.
-- uses: death_days
SELECT lopnr, min(death_day) AS death_day FROM death_days GROUP BY lopnr
