"""DataFrame → DataFrame operators: parsing, rules, history, metrics, reports, checks."""
