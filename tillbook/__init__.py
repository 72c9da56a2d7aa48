"""Sales, refund and tax reporting for an online shop, built on Spark."""
