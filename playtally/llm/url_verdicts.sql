WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT *,
        (
            SELECT max_by(rules, length(rules.host || rules.path)) FROM rules
            WHERE ends_with('.' || located.host, '.' || rules.host)
                AND starts_with(located.path, rules.path)
        ) AS fit,
        list_filter(regexp_extract_all(host, '[a-z]+'), lambda word: word IN (
            'adult', 'escort', 'escorts', 'hentai', 'porn', 'porno', 'xxx', 'bets', 'betting',
            'casino', 'casinos', 'jackpot', 'poker', 'roulette', 'slots', 'cialis', 'pills',
            'viagra', 'ads', 'adserver', 'clickbait', 'popunder', 'spam', 'keygen', 'warez'
        ))[1] AS blocked_word
    FROM located
)
SELECT page_id, host, path, fit.host || fit.path AS rule,
    coalesce(fit.verdict, if(blocked_word IS NULL, 'allow', 'block')) AS verdict, blocked_word
FROM judged
