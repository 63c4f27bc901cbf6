-- uses: payment_purposes
SELECT DISTINCT
    trans_id,
    account_id,
    CASE WHEN regexp_full_match(date_code, '[0-9]{6}')
        THEN try_strptime(if(date_code >= '69', '19', '20') || date_code, '%Y%m%d')::DATE
    END AS transaction_date,
    CASE type_code
        WHEN 'PRIJEM' THEN 'inflow'
        WHEN 'VYDAJ' THEN 'outflow'
        WHEN 'VYBER' THEN 'withdrawal'
        ELSE 'unknown'
    END AS transaction_type,
    CASE operation
        WHEN 'VYBER KARTOU' THEN 'credit_card_withdrawal'
        WHEN 'VYBER' THEN 'withdrawal'
        WHEN 'VKLAD' THEN 'deposit'
        WHEN 'PREVOD Z UCTU' THEN 'outgoing_transfer_to_bank'
        WHEN 'PREVOD NA UCET' THEN 'incoming_transfer_from_bank'
        ELSE 'unknown'
    END AS transaction_operation,
    amount AS transaction_amount,
    balance AS account_balance_after_transaction,
    coalesce(purpose, 'unknown') AS k_symbol
FROM bank_trans
LEFT JOIN payment_purposes USING (k_symbol)
