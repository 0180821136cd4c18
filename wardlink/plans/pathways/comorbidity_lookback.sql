-- Conditions coded in hospital in the five years before each stay.
-- uses: traceable_stays, admission_codes
WITH found AS (
    SELECT vtfid_lopnr, list_name, max(points) AS points
    FROM traceable_stays JOIN admission_codes USING (lopnr) JOIN code_lists ON starts_with(code, code_prefix)
    WHERE code_kind = 'diagnosis' AND start_day - indatum BETWEEN 1 AND 1825
    GROUP BY ALL
)
SELECT vtfid_lopnr, coalesce(list(list_name ORDER BY list_name) FILTER (list_name IS NOT NULL), []) AS conditions,
    coalesce(sum(points), 0)::BIGINT AS score
FROM traceable_stays LEFT JOIN found USING (vtfid_lopnr) GROUP BY ALL
