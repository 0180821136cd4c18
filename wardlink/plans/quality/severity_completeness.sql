-- How often each severity variable is known, per unit and year.
-- uses: stay_variables
WITH known AS (
    SELECT sir_icu_name AS avdnamn, year(make_timestamp(sir_adm_time * 1000000))::INTEGER AS start_year,
        COLUMNS([
            'bmi', 'sir_consciousness_level', 'overall_worst_gcs', 'overall_worst_rls85', 'saps_amv',
            'saps_pfi', 'saps_min_ph', 'saps_total_score'
        ]) IS NOT NULL
    FROM stay_variables WHERE sir_icu_name IS NOT NULL AND sir_adm_time > 0
)
SELECT avdnamn, start_year, variable_name, count(*) AS n_stays, count(*) FILTER (is_known) AS n_known,
    avg(is_known::INTEGER) AS share_known
FROM (UNPIVOT known ON COLUMNS(* EXCLUDE (avdnamn, start_year)) INTO NAME variable_name VALUE is_known)
GROUP BY ALL
