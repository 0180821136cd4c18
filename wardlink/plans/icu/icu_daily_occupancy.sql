-- Bed use per unit and day. The peak is reached at the moment some stay's part of the day begins.
WITH parts AS (
    SELECT vtfid_lopnr, avdnamn, day, greatest(inskrtidpunkt, day * 86400) AS opens,
        least(utskrtidpunkt, (day + 1) * 86400) AS closes
    FROM (
        SELECT *, unnest(generate_series(inskrtidpunkt // 86400, (utskrtidpunkt - 1) // 86400)) AS day
        FROM sir_basdata WHERE avdnamn IS NOT NULL AND inskrtidpunkt > 0 AND utskrtidpunkt > inskrtidpunkt
    )
),
company AS (
    SELECT part.*, count(*) AS present
    FROM parts part JOIN parts other USING (avdnamn, day)
    WHERE other.opens <= part.opens AND part.opens < other.closes
    GROUP BY ALL
)
SELECT avdnamn, DATE '1970-01-01' + day::INTEGER AS census_date, count(*) AS n_stays,
    sum(closes - opens)::BIGINT AS bed_seconds, max(present) AS peak_beds
FROM company GROUP BY ALL
