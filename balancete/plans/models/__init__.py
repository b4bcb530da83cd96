"""Models trained on the statements: classifiers, peer groups, forecasts and anomaly scores."""
