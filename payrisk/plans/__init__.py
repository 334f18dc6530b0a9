"""plans of the payment-risk engine."""
