SELECT s.selection_id, s.measure_name, b.*
FROM slicer_selections s
JOIN book b
    ON (coalesce(len(grade_in), 0) = 0 OR list_contains(grade_in, grade))
    AND (coalesce(len(sub_grade_in), 0) = 0 OR list_contains(sub_grade_in, sub_grade))
    AND (coalesce(len(purpose_in), 0) = 0 OR list_contains(purpose_in, purpose))
    AND (coalesce(len(term_in), 0) = 0 OR list_contains(term_in, term))
    AND (coalesce(len(home_ownership_in), 0) = 0 OR list_contains(home_ownership_in, home_ownership))
    AND (
        coalesce(len(verification_status_in), 0) = 0
        OR list_contains(verification_status_in, verification_status)
    )
    AND (coalesce(len(address_state_in), 0) = 0 OR list_contains(address_state_in, address_state))
    AND (issued_from IS NULL OR issue_date >= issued_from)
    AND (issued_to IS NULL OR issue_date <= issued_to)
