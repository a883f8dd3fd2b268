SELECT * FROM $resolve_business
