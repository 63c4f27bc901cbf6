-- Purpose codes and their meaning.
SELECT * FROM (VALUES
    ('POJISTNE', 'insurance_payment'),
    ('SLUZBY', 'payment_for_statement'),
    ('UROK', 'interest_credited'),
    ('SANKC. UROK', 'sanction_interest'),
    ('SIPO', 'household_payment'),
    ('DUCHOD', 'old_age_pension'),
    ('UVER', 'loan_payment'),
    ('LEASING', 'leasing_payment')
) AS purposes (k_symbol, purpose)
