-- DuckDB's lower() lacks Unicode's two special cases: the dotted I and the sigma that ends a word.
SELECT
    disp_id,
    client_id,
    account_id,
    lower(regexp_replace(replace(type_code, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS disp_type
FROM bank_disp
