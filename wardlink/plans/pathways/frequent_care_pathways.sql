-- Ordered sequences of primary diagnosis categories that enough patients follow.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT DISTINCT lopnr, indatum, upper(regexp_extract(replace(diagnos, '.', ''), '[A-Za-z0-9]{1,3}')) AS category
    FROM par WHERE lopnr IS NOT NULL AND indatum IS NOT NULL AND category <> ''
),
needed AS MATERIALIZED (SELECT greatest(10, count(DISTINCT lopnr) / 1000) FROM steps),
followers(pathway, n_steps, lopnr, reached, n_patients, n_before) AS (
    SELECT category, 1, lopnr, min(indatum), count(*) OVER (PARTITION BY category), 0::BIGINT
    FROM steps GROUP BY category, lopnr
    UNION ALL
    SELECT pathway || ' ' || category, n_steps + 1, lopnr, min(indatum),
        count(*) OVER (PARTITION BY pathway, category), n_patients
    FROM followers JOIN steps USING (lopnr)
    WHERE indatum > reached AND n_patients >= (FROM needed)
    GROUP BY pathway, category, n_steps, lopnr, n_patients
)
SELECT DISTINCT pathway, n_steps, n_patients, n_patients / n_before AS confidence
FROM followers WHERE n_steps > 1 AND n_patients >= (FROM needed)
