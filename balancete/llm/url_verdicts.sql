SELECT page_id,
       translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
       CASE WHEN ends_with('.' || host, '.example.com') AND starts_with(path, '/de/') THEN 'example.com/de/'
            WHEN ends_with('.' || host, '.example.net') AND starts_with(path, '/en/') THEN 'example.net/en/'
            WHEN ends_with('.' || host, '.org') AND starts_with(path, '/fr/') THEN 'org/fr/'
            WHEN ends_with('.' || host, '.net') AND starts_with(path, '/') THEN 'net/' END AS rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block'
            WHEN rule IS NOT NULL THEN 'allow'
            WHEN regexp_matches(regexp_replace(string_split(host, '@')[-1], ':[0-9]*$', ''),
                                '(^|[.-])(adult|porn|xxx|casino|poker|bets|ads|pills|spam)([.-]|$)') THEN 'block'
            ELSE 'allow' END AS verdict
FROM pages
