-- Death and early return after each stay.
-- uses: traceable_stays, first_deaths
SELECT vtfid_lopnr, lopnr, year(make_timestamp(inskrtidpunkt * 1000000))::INTEGER AS start_year,
    (death_day - start_day)::INTEGER AS days_to_death,
    coalesce(days_to_death <= 30, false)::INTEGER AS died_30d,
    CASE WHEN utskrtidpunkt IS NOT NULL THEN (EXISTS (
        FROM traceable_stays later
        WHERE later.lopnr = stay.lopnr AND later.vtfid_lopnr <> stay.vtfid_lopnr
          AND later.inskrtidpunkt > stay.utskrtidpunkt + 4 * 3600
          AND later.inskrtidpunkt <= stay.utskrtidpunkt + 72 * 3600
    ))::INTEGER END AS returned_72h
FROM traceable_stays stay LEFT JOIN first_deaths USING (lopnr)
