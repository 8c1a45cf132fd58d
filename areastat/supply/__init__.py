"""The supply of support facilities over time: history, turnover and forecasts."""
