-- Stays with the same patient and start as one with a lower number.
-- uses: traceable_stays
SELECT vtfid_lopnr, first(vtfid_lopnr) OVER same AS duplicate_of, lopnr,
    (avdnamn IS NOT DISTINCT FROM first(avdnamn) OVER same)::INTEGER AS same_unit,
    (utskrtidpunkt IS NOT DISTINCT FROM first(utskrtidpunkt) OVER same)::INTEGER AS same_end
FROM traceable_stays
WINDOW same AS (PARTITION BY lopnr, inskrtidpunkt ORDER BY vtfid_lopnr)
QUALIFY row_number() OVER same > 1
