-- The stays of the two study units.
SELECT vtfid_lopnr, lopnr, inskrtidpunkt, utskrtidpunkt, avdnamn
FROM sir_basdata WHERE avdnamn IN ('S-CIVA', 'S-NIVA')
