"""Model monitoring: baselines, drift tests, reports and retraining decisions."""
