-- Each stay once, with its arrival assessment if it has one.
SELECT * FROM sir_basdata LEFT JOIN (SELECT DISTINCT * FROM sir_saps3) USING (vtfid_lopnr)
