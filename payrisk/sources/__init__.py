"""sources of the payment-risk engine."""
