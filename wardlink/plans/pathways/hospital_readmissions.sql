-- Discharges followed by an admission 2 to 30 days later, per hospital and year.
WITH windows AS (
    SELECT DISTINCT lopnr, sjukhus, utdatum, utdatum + unnest(range(2, 31)) AS later_day
    FROM par WHERE lopnr IS NOT NULL AND sjukhus IS NOT NULL AND utdatum >= indatum
),
discharges AS (
    SELECT w.lopnr, sjukhus, utdatum, count(indatum) > 0 AS readmitted
    FROM windows w LEFT JOIN (SELECT DISTINCT lopnr, indatum FROM par) a ON a.lopnr = w.lopnr AND indatum = later_day
    GROUP BY ALL
)
SELECT sjukhus, year(DATE '1970-01-01' + utdatum)::INTEGER AS discharge_year, count(*) AS n_discharges,
    count(*) FILTER (readmitted) AS n_readmitted, avg(readmitted::INTEGER) AS readmission_rate
FROM discharges GROUP BY ALL
