"""payrisk: a Spark-native payment-fraud analytics engine.

Conforms raw payment feeds to one labelled transaction table, profiles each
customer's history, scores transactions on behavioral, temporal, geographic
and device risk, and turns the signals into explained allow / review / block
decisions, over batch tables and streams.
"""

__version__ = "0.1.0"
