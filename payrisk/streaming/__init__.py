"""streaming of the payment-risk engine."""
