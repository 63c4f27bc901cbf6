SELECT
    loan_id,
    account_id,
    CASE WHEN regexp_full_match(date_code, '[0-9]{6}')
        THEN try_strptime(if(date_code >= '69', '19', '20') || date_code, '%Y%m%d')::DATE
    END AS loan_date,
    amount AS loan_principal,
    duration AS loan_tenor_months,
    payments AS loan_monthly_installment,
    CASE status
        WHEN 'A' THEN 'paid_no_arrears'
        WHEN 'B' THEN 'defaulted'
        WHEN 'C' THEN 'running_no_arrears'
        WHEN 'D' THEN 'running_with_arrears'
    END AS loan_status,
    CASE
        WHEN 31 * duration::BIGINT
            BETWEEN DATE '1900-01-01' - loan_date AND DATE '9999-12-31' - loan_date
        THEN loan_date + 31 * duration
    END AS estimated_loan_end_date
FROM bank_loan
