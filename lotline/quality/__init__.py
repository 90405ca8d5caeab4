"""Data quality rules, rule evaluation, quality events, and reports on data and event history."""
