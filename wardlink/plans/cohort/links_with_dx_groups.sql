-- Every link with its admission's codes and group.
-- uses: stay_admission_links, study_admissions, admission_dx_groups
SELECT links.*, a.diagnos, a.op, dx_group
FROM stay_admission_links links JOIN study_admissions a USING (hadm_id) JOIN admission_dx_groups USING (hadm_id)
