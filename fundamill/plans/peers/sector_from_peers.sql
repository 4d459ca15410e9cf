WITH RECURSIVE edges AS ({{ peer_edges }}),
links AS (SELECT unnest([src, dst]) AS symbol, unnest([dst, src]) AS peer FROM edges),
symbols AS (
    SELECT symbol, min(nullif(trim(sector, {{ white_space }}), '')) AS sector
    FROM stock_base GROUP BY symbol
), nearest (symbol, hops, seed) USING KEY (symbol) AS (
    SELECT symbol, 0, symbol FROM symbols WHERE sector IS NOT NULL
    UNION ALL
    SELECT peer, min(hops) + 1, min(seed)
    FROM nearest JOIN links USING (symbol)
    WHERE peer NOT IN (SELECT symbol FROM recurring.nearest)
    GROUP BY peer
)
SELECT open.symbol, hops, seed AS nearest_symbol, classified.sector AS suggested_sector
FROM symbols open
LEFT JOIN nearest ON nearest.symbol = open.symbol
LEFT JOIN symbols classified ON classified.symbol = seed
WHERE open.sector IS NULL
