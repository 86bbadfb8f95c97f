SELECT * FROM segments WHERE dimension IN ('dti_band', 'loan_size_band')
