SELECT
    *,
    unnest([
        'grade', 'sub_grade', 'term', 'purpose', 'home_ownership', 'verification_status',
        'emp_length', 'address_state', 'dti_band', 'loan_size_band', 'income_quintile',
        'loan_status', 'issue_month'
    ]) AS dimension,
    unnest([
        grade, sub_grade, term, purpose, home_ownership, verification_status,
        emp_length, address_state, dti_band, loan_size_band, income_quintile,
        loan_status, monthname(issue_date)
    ]) AS segment
FROM banded
