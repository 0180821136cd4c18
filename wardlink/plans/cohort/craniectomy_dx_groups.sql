-- Each study admission's group and tie rank under the craniectomy protocol.
-- uses: study_admissions, admission_dx_groups
WITH folded AS (
    SELECT hadm_id, dx_group AS usual, upper(regexp_replace(a.diagnos, '[^A-Za-z0-9]', ' ', 'g')) AS dx,
        upper(regexp_replace(op, '[^A-Za-z0-9]', ' ', 'g')) AS done
    FROM study_admissions a JOIN admission_dx_groups USING (hadm_id)
)
SELECT hadm_id, CASE
    WHEN contains(done, 'AAK80') AND regexp_matches(dx, 'S06|I63') THEN 'DC'
    WHEN usual NOT IN ('HC', 'OTHER') THEN usual
    WHEN dx LIKE 'R568%' THEN 'SEP'
    WHEN dx LIKE 'I64%' AND NOT regexp_matches(done, 'AAC00|AAL00') THEN 'AIS'
    WHEN dx LIKE 'D32%' AND NOT regexp_matches(done, 'AAC00|AAL00') THEN 'TUM'
END AS dx_group, coalesce(list_position(['DC', 'ASAH', 'ICH', 'TBI'], dx_group), 5) AS dx_rank
FROM folded
