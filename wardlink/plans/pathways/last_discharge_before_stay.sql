-- Each stay with the latest of all its patient's earlier discharges.
SELECT vtfid_lopnr, s.lopnr, indatum, utdatum, sjukhus, diagnos,
    inskrtidpunkt // 86400 - utdatum AS days_since_discharge
FROM sir_basdata s
LEFT JOIN par ON par.lopnr = s.lopnr AND utdatum < CASE WHEN inskrtidpunkt > 0 THEN inskrtidpunkt // 86400 END
QUALIFY row_number() OVER (
    PARTITION BY vtfid_lopnr
    ORDER BY utdatum DESC, indatum DESC NULLS LAST, sjukhus DESC NULLS LAST, diagnos DESC NULLS LAST
) = 1
