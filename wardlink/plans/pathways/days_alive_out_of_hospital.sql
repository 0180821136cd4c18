-- Where each cohort patient was on each of 90 days.
-- uses: cohort_index_stays
WITH calendar AS (SELECT *, par_adm_date + unnest(range(90)) AS day FROM cohort_index_stays),
places AS (
    SELECT lopnr, dx_group,
        CASE WHEN day >= par_adm_date + days_alive THEN 'dead'
             WHEN EXISTS (FROM par WHERE par.lopnr = c.lopnr AND (day = indatum OR day BETWEEN indatum AND utdatum))
             THEN 'hospital' ELSE 'home' END AS place
    FROM calendar c
)
SELECT lopnr, dx_group, (count(*) FILTER (place = 'dead'))::INTEGER AS days_dead,
    (count(*) FILTER (place = 'hospital'))::INTEGER AS days_in_hospital,
    (count(*) FILTER (place = 'home'))::INTEGER AS days_at_home
FROM places GROUP BY ALL
