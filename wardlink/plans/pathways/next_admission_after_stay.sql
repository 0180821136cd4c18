SELECT s.vtfid_lopnr, s.lopnr, p.indatum, p.utdatum, p.sjukhus, p.diagnos,
    p.indatum - s.end_day AS days_to_admission
FROM (
    SELECT *, CASE WHEN utskrtidpunkt > 0 AND (utskrtidpunkt < inskrtidpunkt) IS NOT TRUE
        THEN utskrtidpunkt // 86400 END AS end_day
    FROM sir_basdata
) s
LEFT JOIN par p ON p.lopnr = s.lopnr AND p.indatum > s.end_day
QUALIFY row_number() OVER (
    PARTITION BY s.vtfid_lopnr
    ORDER BY p.indatum, p.utdatum DESC NULLS LAST, p.sjukhus DESC NULLS LAST,
        p.diagnos DESC NULLS LAST
) = 1
