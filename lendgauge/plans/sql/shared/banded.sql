SELECT
    * EXCLUDE (edges),
    CASE
        WHEN 100 * dti <= -0.01 THEN NULL
        WHEN 100 * dti <= 10 THEN '0-10%'
        WHEN 100 * dti <= 15 THEN '10-15%'
        WHEN 100 * dti <= 20 THEN '15-20%'
        WHEN 100 * dti <= 25 THEN '20-25%'
        WHEN 100 * dti <= 100 THEN '25%+'
    END AS dti_band,
    CASE
        WHEN loan_amount <= 0 THEN NULL
        WHEN loan_amount <= 5000 THEN '<$5K'
        WHEN loan_amount <= 10000 THEN '$5-10K'
        WHEN loan_amount <= 15000 THEN '$10-15K'
        WHEN loan_amount <= 20000 THEN '$15-20K'
        WHEN loan_amount <= 25000 THEN '$20-25K'
        WHEN loan_amount <= 1000000 THEN '$25K+'
    END AS loan_size_band,
    CASE
        WHEN annual_income <= edges[1] THEN 'Q1 (lowest)'
        WHEN annual_income <= edges[2] THEN 'Q2'
        WHEN annual_income <= edges[3] THEN 'Q3'
        WHEN annual_income <= edges[4] THEN 'Q4'
        WHEN annual_income > edges[4] THEN 'Q5 (highest)'
    END AS income_quintile
FROM (SELECT *, (SELECT quantile_cont(annual_income, [0.2, 0.4, 0.6, 0.8]) FROM book) AS edges FROM book)
