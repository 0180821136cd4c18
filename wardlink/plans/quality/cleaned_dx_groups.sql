-- Each study admission's group when its code lists are cleaned first.
-- uses: cleaned_admissions, admission_dx_groups
-- replaces: study_admissions by cleaned_admissions
SELECT hadm_id, dx_group AS cleaned_group FROM admission_dx_groups
