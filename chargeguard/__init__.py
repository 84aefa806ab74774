"""chargeguard: card-fraud analytics on Spark DataFrames.

Per-card history features, weight-of-evidence encoding, profiling, model
training and scoring, and accept/reject threshold tables, expressed as
DataFrame transformations so that Catalyst plans them and the work scales
with the cluster.
"""

__version__ = "0.1.0"
