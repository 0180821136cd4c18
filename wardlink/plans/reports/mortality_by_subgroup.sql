-- Crude mortality by group, consciousness and sex, with every subtotal.
-- uses: cohort_summary
WITH patients AS (
    SELECT *, coalesce(sir_consciousness_level, 'unknown') AS level, ['male', 'female'][sex_female + 1] AS word
    FROM cohort_summary
)
SELECT coalesce(dx_group, 'ALL') AS dx_group, coalesce(level, 'ALL') AS consciousness_level,
    coalesce(word, 'ALL') AS sex, count(*) AS n_patients, sum(d7)::BIGINT AS deaths_7, sum(d30)::BIGINT AS deaths_30,
    sum(d90)::BIGINT AS deaths_90, sum(d365)::BIGINT AS deaths_365, deaths_30 / n_patients AS rate_30
FROM patients GROUP BY CUBE (dx_group, level, word) HAVING count(*) > 0
