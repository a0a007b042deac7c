"""DataFrame operators: cleaning, summaries, audits, ledger, publishing, serving."""
