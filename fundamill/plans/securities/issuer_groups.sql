WITH RECURSIVE marks AS ({{ security_marks }}),
links AS (
    SELECT a.stock_id AS one, b.stock_id AS other FROM marks a JOIN marks b USING (form)
    UNION ALL
    SELECT a.stock_id, b.stock_id FROM marks a JOIN marks b USING (isin)
    WHERE regexp_full_match(isin, '[A-Z\d]{12}')
), reachable AS (
    SELECT stock_id, stock_id AS one FROM stock_base
    UNION
    SELECT stock_id, other FROM reachable JOIN links USING (one)
)
SELECT stock_id, issuer_id, count(*) OVER issuer AS n_securities,
    count(DISTINCT index_id) OVER issuer AS n_sources
FROM (SELECT stock_id, min(one) AS issuer_id FROM reachable GROUP BY ALL)
JOIN stock_base USING (stock_id)
WINDOW issuer AS (PARTITION BY issuer_id)
