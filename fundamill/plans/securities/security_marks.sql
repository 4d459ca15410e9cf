-- Each security with its name and its code as they are compared.
SELECT *,
    nullif(array_to_string([
        word FOR word IN regexp_split_to_array(lower(name), '[^\pL\p{Nd}]')
        IF word NOT IN ('', 'limited', 'ltd')
    ], ' '), '') AS form,
    nullif(upper(trim(isin_number, {{ white_space }})), '') AS isin
FROM stock_base
