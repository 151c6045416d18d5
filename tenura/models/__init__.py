"""Statistical models of customer behaviour: scores, forecasts, effects and segments."""
