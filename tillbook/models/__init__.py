"""Models fitted to order data: refund risk, sales forecasting, outlier detection and VAT zones."""
