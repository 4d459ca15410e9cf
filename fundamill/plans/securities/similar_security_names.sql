-- DuckDB counts edits in bytes, so other letters are first replaced by unused ASCII capitals.
WITH marks AS ({{ security_marks }}),
pairs AS (
    SELECT a.stock_id AS stock_id_a, b.stock_id AS stock_id_b,
        regexp_replace(a.form || b.form, '[ -~]', '', 'g') AS others,
        levenshtein(
            translate(a.form, others, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(b.form, others, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance,
        coalesce(a.isin_number = b.isin_number, false) AS same_isin
    FROM marks a
    JOIN marks b ON a.stock_id < b.stock_id AND a.index_id <> b.index_id
        AND abs(length(a.form) - length(b.form)) <= 2
)
SELECT * EXCLUDE (others) FROM pairs WHERE distance <= 2
