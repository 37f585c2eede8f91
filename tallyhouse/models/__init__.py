"""Models trained on order data, using MLlib or DataFrame aggregations."""
