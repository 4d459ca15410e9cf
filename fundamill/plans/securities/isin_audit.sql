WITH checked AS (
    SELECT stock_id, index_id, isin,
        reverse(array_to_string([
            instr('123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', sign) FOR sign IN string_split(isin, '')
        ], '')) AS digits,
        list_sum(list_transform(string_split(digits, ''), lambda digit, place:
            if(place % 2 = 1, digit::INT, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit::INT + 1]))) AS luhn,
        CASE WHEN isin IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(isin, '[A-Z]{2}[A-Z\d]{9}\d') THEN 'bad_format'
            WHEN luhn % 10 <> 0 THEN 'bad_check' ELSE 'valid' END AS state
    FROM ({{ security_marks }})
)
SELECT stock_id, isin, state,
    if(state = 'valid', count(*) OVER (PARTITION BY isin), NULL) AS n_securities,
    if(state = 'valid', count(DISTINCT index_id) OVER (PARTITION BY isin), NULL) AS n_sources
FROM checked
