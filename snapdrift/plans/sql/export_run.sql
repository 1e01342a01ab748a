SELECT * FROM scope_outcomes
