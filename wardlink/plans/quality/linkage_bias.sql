-- Means and standardised differences between linked and unlinked study-unit stays.
-- uses: study_unit_stays, stay_admission_links, stay_variables
WITH measured AS (
    SELECT vtfid_lopnr IN (SELECT vtfid_lopnr FROM stay_admission_links) AS linked,
        unnest(['saps_total_score', 'sir_total_time', 'overall_unconcious', 'any_amv', 'dnr']) AS variable_name,
        unnest([saps_total_score, sir_total_time, overall_unconcious, any_amv, dnr]) AS x
    FROM study_unit_stays JOIN stay_variables USING (vtfid_lopnr)
),
split AS (SELECT variable_name, if(linked, x, NULL) AS a, if(linked, NULL, x) AS b FROM measured)
SELECT variable_name, count(a) AS n_linked, count(b) AS n_unlinked, avg(a) AS mean_linked, avg(b) AS mean_unlinked,
    (avg(a) - avg(b)) / nullif(sqrt((var_samp(a) + var_samp(b)) / 2), 0) AS standardised_difference
FROM split GROUP BY ALL
