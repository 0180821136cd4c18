-- The stays with a patient and a real start.
SELECT *, inskrtidpunkt // 86400 AS start_day FROM sir_basdata WHERE lopnr IS NOT NULL AND inskrtidpunkt > 0
