-- Each page's longest fitting rule. Without one, the verdict is that for its URL's plain spelling.
WITH rules (verdict, host, path) AS (
    VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
),
urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
spellings AS (
    SELECT page_id, true AS as_written, host, path FROM urls
    UNION ALL
    SELECT
        page_id,
        false,
        rtrim(split_part(split_part(host, '@', -1), ':', 1), '.'),
        if(path = '', '/', path)
    FROM urls
),
best AS (
    SELECT page_id, if(as_written, r.host || r.path, NULL) AS rule, verdict
    FROM spellings AS s
    JOIN rules AS r ON ends_with('.' || s.host, '.' || r.host) AND starts_with(s.path, r.path)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY page_id ORDER BY as_written DESC, length(r.host || r.path) DESC
    )
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN best USING (page_id)
