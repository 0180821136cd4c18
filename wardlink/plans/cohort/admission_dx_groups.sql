-- Each study admission with the first rule it meets.
-- uses: study_admissions, dx_rule_members
SELECT hadm_id, a.lopnr, diagnos,
    coalesce(arg_min(dx_rule, list_position(
        ['ASAH', 'ICH', 'TBI', 'AIS', 'ABM', 'CVT', 'ENC', 'SEP', 'AVM', 'CFX', 'SDH', 'HC', 'TUM'], dx_rule
    )), 'OTHER') AS dx_group
FROM study_admissions a LEFT JOIN dx_rule_members USING (hadm_id)
GROUP BY ALL
