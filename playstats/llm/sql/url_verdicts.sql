WITH addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), site_rules(site, section, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), by_site AS (
    SELECT page_id, site || section AS rule, verdict
    FROM addresses JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, section)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_word AS (
    SELECT page_id, '*^' || word || '^*' AS pattern
    FROM addresses
    JOIN unnest(['ads', 'adult', 'bets', 'casino', 'pills', 'porn', 'spam', 'xxx']) AS blocked(word)
      ON list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(word) DESC, word DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       coalesce(rule, pattern) AS pattern
FROM addresses LEFT JOIN by_site USING (page_id) LEFT JOIN by_word USING (page_id)
