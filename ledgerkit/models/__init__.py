"""Models fitted to ledger data: revenue trend and forecast, cost behaviour, and account role classification."""
