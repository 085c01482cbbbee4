"""DataFrame operators: loaders, keyed updates, rates, profitability and reports."""
