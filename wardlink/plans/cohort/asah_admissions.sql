-- Admissions for aneurysmal subarachnoid haemorrhage.
-- uses: study_admissions, dx_rule_members
SELECT hadm_id, a.lopnr, alder FROM study_admissions a JOIN dx_rule_members USING (hadm_id) WHERE dx_rule = 'ASAH'
