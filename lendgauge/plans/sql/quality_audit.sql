SELECT * FROM audit_checks
