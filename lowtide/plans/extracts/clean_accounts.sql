SELECT
    account_id,
    district_id,
    CASE frequency
        WHEN 'POPLATEK MESICNE' THEN 'monthly'
        WHEN 'POPLATEK TYDNE' THEN 'weekly'
        WHEN 'POPLATEK PO OBRATU' THEN 'transaction'
        ELSE 'unknown'
    END AS account_statement_frequency,
    CASE WHEN regexp_full_match(date_code, '[0-9]{6}')
        THEN try_strptime(if(date_code >= '69', '19', '20') || date_code, '%Y%m%d')::DATE
    END AS account_creation_date
FROM bank_account
