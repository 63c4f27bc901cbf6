SELECT
    card_id,
    disp_id,
    type_code AS card_type,
    CASE WHEN regexp_full_match(issued[:6], '[0-9]{6}')
        THEN try_strptime(if(issued[:6] >= '69', '19', '20') || issued[:6], '%Y%m%d')::DATE
    END AS card_issued_date
FROM bank_card
