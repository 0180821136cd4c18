-- Each admission with every rule it meets. A rule is a pattern that the diagnosis list must match,
-- one that it must not match, and what else is required.
-- uses: study_admissions, death_days
WITH rules(dx_rule, wanted, unwanted, requires) AS (VALUES
    ('ASAH', '^(I60|I671)', 'S06', NULL),
    ('ASAH', '', 'S06', 'treated'),
    ('ASAH', '^I60.*S06', NULL, 'treated'),
    ('ASAH', '', 'S06|Q28|^I671', 'bleed death'),
    ('ICH', '^I61', NULL, 'untreated'),
    ('TBI', '^S06|^(S020|S021|S028|S029|S071|S04|S12).*S06', NULL, NULL),
    ('AIS', '^I63', '^I636', 'untreated'),
    ('ABM', '^(G00|A390|G06|G039)', NULL, NULL),
    ('CVT', '^(G08|I676|I636|O225|O873)', 'I60', 'untreated'),
    ('ENC', '^(G04|G05|B004|B020|A841)', NULL, NULL),
    ('SEP', '^(G40|G41)', NULL, NULL),
    ('AVM', '^Q28', NULL, 'untreated'),
    ('CFX', '^(S12|S13|S14)', 'S06', NULL),
    ('SDH', '^I62', 'S06', 'untreated'),
    ('HC', '^G91', NULL, 'untreated'),
    ('TUM', '^(D43|C71|C793|D33)', NULL, 'untreated')
),
admissions AS (
    SELECT hadm_id, lopnr,
        upper(regexp_replace(diagnos, '[^A-Za-z0-9]', ' ', 'g')) AS dx,
        regexp_matches(upper(regexp_replace(op, '[^A-Za-z0-9]', ' ', 'g')), 'AAC00|AAL00') AS treated,
        EXISTS (
            FROM death_days d
            WHERE d.lopnr = a.lopnr AND d.ulorsak[:3] IN ('I60', 'i60') AND d.death_day - a.indatum <= 30
        ) AS bleed_death
    FROM study_admissions a
)
SELECT DISTINCT dx_rule, hadm_id, lopnr
FROM admissions JOIN rules ON regexp_matches(dx, wanted)
WHERE NOT coalesce(regexp_matches(dx, unwanted), false)
  AND CASE requires WHEN 'treated' THEN treated WHEN 'untreated' THEN NOT treated
                    WHEN 'bleed death' THEN bleed_death ELSE true END
