-- The area under the ROC curve of each score and year, from the deaths' sum of mid-ranks.
-- uses: stay_outcomes, stay_variables
WITH scores AS (
    SELECT start_year, died_30d,
        unnest(['saps_total_score', 'overall_worst_rls85', 'overall_worst_gcs', 'overall_worst_gcsm']) AS score_name,
        unnest([saps_total_score, overall_worst_rls85, -overall_worst_gcs, -overall_worst_gcsm]) AS badness
    FROM stay_outcomes JOIN stay_variables USING (vtfid_lopnr)
),
ranks AS (
    SELECT *, rank() OVER (PARTITION BY score_name, start_year ORDER BY badness)
        + (count(*) OVER (PARTITION BY score_name, start_year, badness) - 1) / 2 AS mid_rank
    FROM scores WHERE badness IS NOT NULL
)
SELECT score_name, start_year, count(*) AS n_stays, sum(died_30d)::BIGINT AS n_deaths,
    (sum(mid_rank * died_30d) - n_deaths * (n_deaths + 1) / 2) / nullif(n_deaths * (n_stays - n_deaths), 0) AS auc
FROM ranks GROUP BY score_name, start_year
