-- The number of rows that each register table has in each status.
-- uses: death_dates
WITH details AS (
    SELECT 'sir_saps3' AS table_name, vtfid_lopnr, row_number() OVER (PARTITION BY sir_saps3) AS copy_no FROM sir_saps3
    UNION ALL SELECT 'sir_sofa', vtfid_lopnr, 1 FROM sir_sofa
    UNION ALL SELECT 'sir_begransningar', vtfid_lopnr, 1 FROM sir_begransningar
    UNION ALL SELECT 'sir_atgarder', vtfid_lopnr, 1 FROM sir_atgarder
    UNION ALL SELECT 'sir_diagnoser', vtfid_lopnr, 1 FROM sir_diagnoser
),
checked(table_name, id, bad_date, orphan, copy_no) AS (
    SELECT 'par', lopnr, indatum IS NULL OR utdatum < indatum, false, row_number() OVER (PARTITION BY par) FROM par
    UNION ALL
    SELECT 'dors', lopnr, death_date IS NULL, false, row_number() OVER (PARTITION BY death_dates) FROM death_dates
    UNION ALL
    SELECT 'sir_basdata', lopnr, inskrtidpunkt IS NULL OR inskrtidpunkt <= 0 OR utskrtidpunkt < inskrtidpunkt, false, 1
    FROM sir_basdata
    UNION ALL
    SELECT table_name, vtfid_lopnr, false, vtfid_lopnr NOT IN (SELECT vtfid_lopnr FROM sir_basdata), copy_no FROM details
)
SELECT table_name,
    CASE WHEN id IS NULL THEN 'missing_key' WHEN bad_date THEN 'bad_date' WHEN orphan THEN 'orphan'
         WHEN copy_no > 1 THEN 'repeat' ELSE 'accepted' END AS status,
    count(*) AS n_rows
FROM checked GROUP BY ALL
