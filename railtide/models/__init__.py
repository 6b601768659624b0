"""Demand forecasting models.

Linear, smoothing, ARIMA and boosted models are fitted per corridor in one pass and stored as a
parameter table. Each random forest is shared by a pool of corridors. The quantile model is trained
with MLlib across all corridors.
"""
