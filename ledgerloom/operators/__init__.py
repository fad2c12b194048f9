"""DataFrame -> DataFrame operators: cleansing, quality rules, type 2 history,
fact loading, marts and ledger reports."""
