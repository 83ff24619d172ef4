"""DataFrame transformations that build the ledger, project model, report and timesheets."""
