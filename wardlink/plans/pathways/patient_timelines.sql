-- Each patient's distinct events in order.
-- uses: admission_codes, first_deaths
WITH stays AS (
    SELECT *, if(inskrtidpunkt > 0, inskrtidpunkt // 86400, NULL) AS first_day,
        if(utskrtidpunkt > 0, utskrtidpunkt // 86400, NULL) AS last_day
    FROM sir_basdata
),
events(lopnr, event_day, event_kind, detail) AS (
    SELECT lopnr, indatum, 'admission', sjukhus FROM par
    UNION SELECT lopnr, utdatum, 'discharge', sjukhus FROM par
    UNION SELECT lopnr, first_day, 'icu_start', avdnamn FROM stays
    UNION SELECT lopnr, last_day, 'icu_end', avdnamn FROM stays
    UNION SELECT lopnr, indatum, code_kind, code FROM admission_codes
    UNION SELECT lopnr, first_day, kind, upper(unnest(regexp_extract_all(replace(code, '.', ''), '[A-Za-z0-9]+')))
        FROM stays JOIN (
            SELECT vtfid_lopnr, 'diagnosis' AS kind, icd10 AS code FROM sir_diagnoser
            UNION SELECT vtfid_lopnr, 'procedure', kvakod FROM sir_atgarder
        ) USING (vtfid_lopnr)
    UNION SELECT lopnr, death_day, 'death', NULL FROM first_deaths
)
SELECT lopnr, row_number() OVER history AS event_no, event_day::INTEGER AS event_day, event_kind, detail,
    (event_day - lag(event_day) OVER history)::INTEGER AS gap_days
FROM events
WHERE lopnr IS NOT NULL AND event_day IS NOT NULL
WINDOW history AS (PARTITION BY lopnr ORDER BY event_day, list_position(
    ['admission', 'icu_start', 'diagnosis', 'procedure', 'icu_end', 'discharge', 'death'], event_kind
), detail NULLS FIRST)
