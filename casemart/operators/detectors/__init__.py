"""Fraud, waste and abuse detectors. Each runs independently on the active cases."""
