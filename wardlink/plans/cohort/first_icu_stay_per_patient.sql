-- Each patient's first stay, unless its start is the placeholder 0.
SELECT lopnr, vtfid_lopnr, inskrtidpunkt, utskrtidpunkt, avdnamn
FROM sir_basdata
WHERE lopnr IS NOT NULL AND inskrtidpunkt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lopnr ORDER BY inskrtidpunkt, vtfid_lopnr) = 1 AND inskrtidpunkt <> 0
