-- One row per code in an admission's two lists.
WITH lists AS (
    SELECT lopnr, indatum, sjukhus, unnest(['diagnosis', 'procedure']) AS code_kind,
        regexp_extract_all(replace(unnest([diagnos, op]), '.', ''), '[A-Za-z0-9]+') AS codes
    FROM par
)
SELECT lopnr, indatum, sjukhus, code_kind, generate_subscripts(codes, 1)::INTEGER AS code_no,
    upper(unnest(codes)) AS code
FROM lists
