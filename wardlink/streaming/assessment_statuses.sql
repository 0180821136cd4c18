-- Whether each stay's severity assessment has come, is overdue, or may still come in time.
SELECT vtfid_lopnr, avdnamn, inskrtidpunkt + 7 * 86400 AS due_time,
    CASE WHEN vtfid_lopnr IN (SELECT vtfid_lopnr FROM sir_saps3) THEN 'reported'
         WHEN max(inskrtidpunkt) OVER () > due_time THEN 'overdue'
         ELSE 'waiting' END AS status
FROM sir_basdata
WHERE inskrtidpunkt > 0
