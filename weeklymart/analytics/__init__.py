"""Analytics on the data mart: returns, trend, risk, sectors and issuers."""
