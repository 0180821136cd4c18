-- Admissions per combination of rules met.
-- uses: dx_rule_members, admission_dx_groups
SELECT rule_set, n_rules, dx_group, count(*) AS n_admissions, count(DISTINCT lopnr) AS n_patients
FROM admission_dx_groups JOIN (
    SELECT hadm_id, string_agg(dx_rule, '+' ORDER BY dx_rule) AS rule_set, count(*)::INTEGER AS n_rules
    FROM dx_rule_members GROUP BY ALL
) USING (hadm_id)
GROUP BY ALL
