SELECT
    id,
    bad AS is_charged_off,
    if(loan_status = 'Fully Paid', 1, bad) AS is_closed,
    total_payment::BIGINT - loan_amount AS net_margin,
    dti_band, loan_size_band, income_quintile
FROM banded
