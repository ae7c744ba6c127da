"""Example-based tests with small inputs and expected results derived by hand from each job's spec."""
