WITH stays AS (
    SELECT *, CASE WHEN inskrtidpunkt > 0 THEN inskrtidpunkt // 86400 END AS start_day
    FROM sir_basdata WHERE avdnamn IS NOT NULL
), nearest AS (
    SELECT s.avdnamn, p.sjukhus
    FROM stays s
    LEFT JOIN (FROM par WHERE sjukhus IS NOT NULL) p
        ON p.lopnr = s.lopnr AND p.indatum BETWEEN s.start_day - 14 AND s.start_day + 14
    QUALIFY row_number() OVER (
        PARTITION BY s.vtfid_lopnr ORDER BY abs(p.indatum - s.start_day), p.indatum, p.sjukhus DESC
    ) = 1
)
SELECT avdnamn, sjukhus,
    (sum(count(*)) OVER unit)::BIGINT AS n_stays,
    (sum(count(sjukhus)) OVER unit)::BIGINT AS n_matched,
    count(sjukhus) AS n_votes,
    n_votes / nullif(n_matched, 0) AS vote_share
FROM nearest
GROUP BY avdnamn, sjukhus
WINDOW unit AS (PARTITION BY avdnamn)
QUALIFY row_number() OVER (PARTITION BY avdnamn ORDER BY count(sjukhus) DESC, sjukhus) = 1
