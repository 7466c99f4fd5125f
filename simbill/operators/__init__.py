"""DataFrame-to-DataFrame operators: usage reports, duplicates, pricing, plan history, audits."""
