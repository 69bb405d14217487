"""Models trained on the data mart: sectors, volumes, volatility, trading styles, anomalies and splits."""
