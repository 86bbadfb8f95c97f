SELECT * FROM segments WHERE dimension IN ('grade', 'sub_grade', 'term', 'purpose', 'address_state')
