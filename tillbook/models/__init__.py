"""Models trained on the fact table: customer value and retention, segments, forecasts, recommendations, categories.

Each ``predict`` function makes predictions for the period after its input lines. Its ``backtest`` counterpart runs it
on the earlier lines only and returns the predictions alongside the actuals for the holdout months.
"""
