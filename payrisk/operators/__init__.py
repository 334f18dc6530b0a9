"""operators of the payment-risk engine."""
