WITH sites(site_verdict, site_host, site_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_replace(regexp_replace(split_part(host, '@', -1), ':[0-9]*$', ''), '\.$', '') AS plain_host,
        array_to_string([
            if(regexp_full_match(piece, '(?i)%(2D|2E|3[0-9]|4[1-9A-F]|5[0-9AF]|6[1-9A-F]|7[0-9AE])'), url_decode(piece), piece)
            FOR piece IN regexp_extract_all(if(path = '', '/', path), '(?s)%[0-9A-Fa-f]{2}|.')
        ], '') AS plain_path
    FROM pages
), judged AS (
    SELECT page_id, host, path, site_host || site_path AS rule, site_verdict,
        CASE WHEN site_host IS NULL THEN [
            pattern FOR pattern IN [
                '*casino*/*', '*-bets.*/*', '*porn*/*', 'adult-*/*', '*.adult-*/*', '*.xxx/*', '*-pills.*/*',
                '*spam-*/*', 'ads.*/*', 'ads-*/*', '*.ads-*/*', '*/wp-admin/*', '*/wp-login.php', '*/*.exe', '*/*.zip']
            IF plain_host GLOB split_part(pattern, '/', 1) AND plain_path GLOB pattern[instr(pattern, '/'):]
        ][1] END AS pattern
    FROM urls LEFT JOIN sites ON ends_with('.' || host, '.' || site_host) AND starts_with(path, site_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site_host || site_path) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(site_verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM judged
