-- Unit names that are another spelling of a commoner one.
WITH names AS (
    SELECT avdnamn, lower(nfc_normalize(trim(avdnamn, ' '))) AS folded, count(*) AS n_stays
    FROM sir_basdata WHERE avdnamn IS NOT NULL GROUP BY ALL
),
units AS (
    SELECT folded, first(avdnamn ORDER BY n_stays DESC, avdnamn) AS usual_name, sum(n_stays) AS total
    FROM names GROUP BY ALL
)
SELECT avdnamn, usual_name, n_stays, n_stays / total AS share_of_unit
FROM names JOIN units USING (folded) WHERE avdnamn <> usual_name
