"""Transform raw exports into the cleaned sales table and the published ledger, and audit the changes."""
