"""DataFrame-to-DataFrame transformations.

Most take *facts*: rows of `entity`, `date` (the first day of the month), `business_unit`, `account` and a
decimal `value`. Facts have no unique key, so ledger lines and spreadsheet cells need no pre-aggregation.
A month is *present* for a company if it has at least one fact, regardless of account or amount.
"""
