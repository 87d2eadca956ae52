"""Model evaluation: ranking and threshold metrics, curves, bootstrap intervals and fairness."""
